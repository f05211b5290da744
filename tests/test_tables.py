import pytest
from pyspark.sql import functions as F

from foliomart.operators.rows import create_literal_df
from foliomart.sources.files import Folder
from foliomart.sources.tables import AccumulatingTable, PartitionedTable, Partitioning
from tests.compare import collect_tuples
from tests.crashes import crash

SCHEMA = "day INT, n BIGINT"
BY_DAY = Partitioning("day", "day")


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def add(table: PartitionedTable, step: str, counts: dict) -> None:
    updates_df = create_literal_df(table.spark, counts.items(), SCHEMA)
    table.merge(
        step,
        updates_df,
        lambda existing_df, new_df: add_up(existing_df.unionByName(new_df)),
    )


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    counts_table = PartitionedTable(spark, str(tmp_path), SCHEMA, BY_DAY)
    add(counts_table, "first", {1: 10, 2: 20, None: 30})
    return counts_table


def test_merge_is_idempotent_and_writes_affected_partitions_once(table, tmp_path):
    initial_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        add(table, "second", {1: 1, 3: 3, None: 4})
    assert dict(collect_tuples(table.read())) == {1: 11, 2: 20, 3: 3, None: 34}
    assert len(set(tmp_path.rglob("*.parquet")) - initial_files) == 3
    assert table.last_step() == "second"
    assert len(table.superseded()) == 2


@pytest.mark.parametrize("is_logged", [False, True])
def test_interrupted_merge_is_applied_exactly_once_after_retry(table, is_logged):
    with crash(Folder, "add_entry", after=is_logged):
        add(table, "second", {1: 1, 2: 1})
    assert dict(collect_tuples(table.read({1, 2}))) == {
        1: 10 + is_logged,
        2: 20 + is_logged,
    }
    add(table, "second", {1: 1, 2: 1})
    assert dict(collect_tuples(table.read())) == {1: 11, 2: 21, None: 30}


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read({1})
    add(table, "second", {1: 1})
    assert (collect_tuples(snapshot_df), collect_tuples(table.read({1}))) == (
        [(1, 10)],
        [(1, 11)],
    )


def test_replace_can_clear_partitions_and_writes_plain_parquet(table, spark):
    table.replace(
        "second", create_literal_df(spark, [(2, 5)], SCHEMA), partitions={1, None}
    )
    assert collect_tuples(spark.read.parquet(*table.folders(table.layout()))) == [(5,)]


def test_small_batches_are_appended_until_partition_is_compacted(spark, tmp_path):
    table = AccumulatingTable(spark, str(tmp_path), SCHEMA, BY_DAY, add_up, max_parts=2)
    part_counts = []
    for step, counts in enumerate([{1: 10, 2: 20}, {1: 1}, {1: 1}, {1: 1, None: 5}]):
        for _ in range(2):
            table.append(str(step), create_literal_df(spark, counts.items(), SCHEMA))
        part_counts.append(len(table.layout()["1"]))
    assert part_counts == [1, 2, 1, 2]
    assert dict(collect_tuples(table.read())) == {1: 13, 2: 20, None: 5}
