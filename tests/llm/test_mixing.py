from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from foliomart.llm.mixing import resample_documents, with_copy_counts, word_count
from foliomart.llm.queries import source_mix, source_rates
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id


def create_source_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def compute_target_sizes(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: n % 3 + 1 for n, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            name for name, target in targets.items() if target > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | targets
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def test_sample_mix_matches_target_sizes(spark, sample_dir, sample):
    result = index_by_id(source_mix(spark, sample_dir))
    sizes = Counter()
    for doc in sample("documents"):
        assert result[doc["doc_id"]].size == len(doc["text"].encode().split())
        sizes[doc["source"]] += result[doc["doc_id"]].size
    assert {row.source: row.target for row in result.values()} == pytest.approx(
        compute_target_sizes(sizes)
    )
    assert all(
        abs(row.copies - row.target / row.source_size) < 1 for row in result.values()
    )
    assert all(row.taken <= 3 * row.size for row in result.values())


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {f"s{n}": n**3 % 997 for n in range(200)} | {
        None: 90_000,
        "": 1,
        "É": 70,
        "😀": 5,
    }
    docs = create_source_df(
        spark, [(1, "w\x0b" * size or None, name) for name, size in sizes.items()]
    )
    rates = index_by_id(source_rates(docs, word_count("text")))
    assert {name: row.target for name, row in rates.items()} == pytest.approx(
        compute_target_sizes(sizes)
    )


def test_resampling_meets_targets_and_is_deterministic(spark):
    sources = ["hot"] * 14 + ["mid"] * 4 + [None, "rare"]
    rows = [(n, "two words", sources[n % 20]) for n in range(20_000)] + [
        (None, "", "rare")
    ] * 2
    docs = create_source_df(spark, rows).selectExpr(
        "*", "7 rate", "8 row", "9 _source", "0 copy"
    )
    rates_df = source_rates(docs, word_count("text"))
    resampled_df = resample_documents(docs, rates_df)
    source_counts = dict(resampled_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {row.source: row.target / 2 for row in rates_df.collect()}, rel=0.03
    )
    assert resampled_df.exceptAll(
        resample_documents(docs.repartition(5), rates_df)
    ).isEmpty()
    assert sorted(
        row.copy for row in resampled_df.filter("doc_id IS NULL").collect()
    ) == [0, 0, 1, 1, 2, 2]
    assert resampled_df.columns == docs.columns and resampled_df.first().rate == 7
    assert with_copy_counts(docs, rates_df).groupBy().sum("copies").first()[0] == sum(
        source_counts.values()
    )
    assert "Python" not in resampled_df._jdf.queryExecution().executedPlan().toString()


def test_small_sources_with_long_documents_approximate_targets(spark):
    docs = spark.range(1500).selectExpr(
        "id AS doc_id",
        "string(id % 30) AS source",
        "1 + 2000 DIV (4 + id DIV 30) AS size",
    )
    copies_df = with_copy_counts(docs, source_rates(docs, docs.size))
    totals_df = copies_df.groupBy("source", "target").agg(
        F.sum(copies_df.size * copies_df.copies).alias("words")
    )
    assert all(
        row.words == pytest.approx(row.target, rel=0.03) for row in totals_df.collect()
    )


def test_stochastic_rounding_of_copy_counts_is_unbiased(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 5 < 2, 'a', 'b') AS source",
        "if(id % 2 = 0, 1, 99) AS size",
    )
    copies_df = with_copy_counts(docs, source_rates(docs, docs.size))
    means = (
        copies_df.groupBy("rate", "size").agg(avg("copies").alias("copies")).collect()
    )
    assert len(means) == 4
    assert all(row.copies == pytest.approx(row.rate, abs=0.015) for row in means)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_resampling_returns_no_rows_when_input_has_no_words(spark, rows):
    docs = create_source_df(spark, rows)
    assert resample_documents(docs, source_rates(docs, word_count("text"))).isEmpty()
