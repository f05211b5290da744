import random
from datetime import date, timedelta
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, spark_partition_id

from foliomart.operators.joins import asof_join, lookup_join, with_totals
from foliomart.operators.parallelism import run_concurrently, spread
from foliomart.operators.rows import keep, latest, create_literal_df, upsert
from foliomart.operators.scratch import (
    materialize,
    materialize_sized,
    get_checkpoint_dir,
)
from foliomart.operators.sequences import OrderedGroups
from tests.compare import assert_same_rows, collect_tuples


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with broadcast joins disabled and a 10 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def create_skewed_df(session) -> DataFrame:
    return session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key",
        "DATE '2024-01-10' AS day",
        "xxhash64(id) AS noise",
    )


@pytest.mark.parametrize(
    "horizon", [None, date(1900, 1, 1), date(2024, 1, 20), date.max]
)
def test_asof_join_matches_brute_force_lookup(spark, horizon):
    rng = random.Random(1)
    days = [str(date(2024, 1, 1) + timedelta(days=n)) for n in range(60)]
    days += [
        None,
        "0001-01-01",
        "1969-12-31",
        str(date.today()),
        "9999-12-30",
        "9999-12-31",
    ]
    keys = ["a", "b", "", None]
    history = [(rng.choice(keys), rng.choice(days), n) for n in range(70)]
    history += [
        ("a", "0001-01-01", 70),
        ("b", "9999-12-30", 71),
        ("b", "9999-12-30", 72),
    ]
    rows = [(key, day) for key in [*keys, "unknown"] for day in days] * 2

    def lookup_asof(key, day):
        matches = [
            (since, n)
            for k, since, n in history
            if k == key and None not in (k, since, day)
        ]
        candidates = [(since, n) for since, n in matches if since <= day]
        return max(candidates, default=(None, None))[1]

    joined_df = asof_join(
        create_literal_df(spark, rows, "key STRING, day DATE"),
        create_literal_df(spark, history, "key STRING, since DATE, n INT"),
        ["key"],
        "day",
        "since",
        ranking=["n"],
        horizon=horizon,
    )
    expected = [(key, day, lookup_asof(key, day)) for key, day in rows]
    assert_same_rows(
        collect_tuples(joined_df.selectExpr("key", "string(day)", "n")), expected
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(shuffling):
    skewed_df = create_skewed_df(shuffling)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df.agg(F.max("noise"), F.max("count")))


def test_asof_join_splits_partition_skewed_on_key_and_day(shuffling):
    history_df = shuffling.range(5000).selectExpr(
        "id AS key", "DATE '2024-01-01' AS since"
    )
    joined_df = asof_join(
        create_skewed_df(shuffling), history_df, ["key"], "day", "since"
    )
    assert "skew=true" in final_plan(joined_df.agg(F.max("noise"), count("since")))


def test_null_join_keys_match_in_with_totals_but_not_lookup_join(spark):
    df = create_literal_df(spark, [["a"], [None]], "key STRING")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key STRING, n INT")
    assert_same_rows(
        collect_tuples(lookup_join(df, lookup_df, ["key"])), [("a", 1), (None, None)]
    )
    assert_same_rows(
        collect_tuples(with_totals(df, lookup_df, ["key"])), [("a", 1), (None, 2)]
    )
    total_df = lookup_df.agg(F.sum("n").alias("n"))
    assert_same_rows(
        collect_tuples(with_totals(df, total_df, [])), [("a", 3), (None, 3)]
    )


def test_latest_orders_nulls_last_and_keeps_null_keys(spark):
    versions = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 1),
        ("a", None, 5),
        (None, 1, 1),
    ] * 2
    df = create_literal_df(spark, versions, "key STRING, time INT, n INT")
    assert_same_rows(
        collect_tuples(latest(df, ["key"], ["time", "n"])), [("a", 2, 1), (None, 1, 1)]
    )


def test_upsert(spark):
    target_df = create_literal_df(spark, [("a", 1), (None, 1)], "key STRING, n INT")
    updates_df = create_literal_df(spark, [("b", 2), (None, 2)], "key STRING, n INT")
    assert_same_rows(
        collect_tuples(upsert(target_df, updates_df, ["key"])),
        [("a", 1), ("b", 2), (None, 2)],
    )


def test_keep_evaluates_filtered_expression_once(spark):
    hashed_df = spark.range(20).selectExpr(
        "if(id < 10, md5(string(id)), NULL) AS digest"
    )
    filtered_df = keep(hashed_df, length("digest") == 32)
    assert final_plan(filtered_df).count("md5(") == 1
    assert filtered_df.count() == 10


def test_spread_repartitions_only_small_inputs_including_identical_rows(
    spark, tmp_path
):
    large_df = spark.range(10**10)
    assert spread(large_df) is large_df
    duplicates_df = spark.range(4000, numPartitions=1).selectExpr("'same' AS text")
    duplicates_df.write.parquet(str(tmp_path / "copies"))
    for small_df in (duplicates_df, spark.read.parquet(str(tmp_path / "copies"))):
        partition_ids = spread(small_df).select(spark_partition_id()).distinct()
        assert partition_ids.count() == spark.sparkContext.defaultParallelism
        assert spread(small_df).columns == ["text"]


def test_running_totals_stay_ordered_when_large_group_is_split(spark):
    amounts = [n * 7 % 11 - 5 for n in range(300)]
    rows = [("hot", n, amount) for n, amount in enumerate(amounts)] + [("cold", 0, 3)]
    groups = OrderedGroups(["key"], ["n"])
    df = create_literal_df(spark, rows, "key STRING, n INT, x INT")
    blocks_df = groups.split(df, groups.large(df, limit=100), sums=["x"], blocks=6)
    assert (
        max(size for _, size in collect_tuples(blocks_df.groupBy("block").count()))
        < 100
    )

    totals_df = groups.running_totals(blocks_df, {"y": col("x")})
    prefix_sums = list(accumulate(amounts, initial=0))
    expected = [("hot", n, prefix_sums[n], prefix_sums[-1]) for n in range(300)] + [
        ("cold", 0, 0, 3)
    ]
    assert_same_rows(
        collect_tuples(totals_df.select("key", "n", "y_before", "y_total")), expected
    )


@pytest.mark.parametrize("store", [materialize, materialize_sized])
def test_materialized_results_are_written_to_checkpoint_dir(spark, store):
    materialized_df = store(spark.range(5))
    if store is materialize:
        location = materialized_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    else:
        location = materialized_df.inputFiles()[0]
    assert Path(urlparse(location).path).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )
    assert materialized_df.count() == 5


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
