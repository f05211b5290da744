"""Upsample and downsample sources to target mixture weights, using only Spark SQL functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from foliomart.llm.corpus import stored
from foliomart.llm.ranges import KeyRanges
from foliomart.operators.joins import lookup_join


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized to avoid recounting."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size")))


def source_sizes(docs: DataFrame, token_count: Column) -> DataFrame:
    """Sum ``token_count`` per ``source`` as ``source_size``.

    Null sources form their own group, and duplicate rows are all counted.
    """
    total = coalesce(F.sum(token_count), lit(0)).alias("source_size")
    return stored(docs.groupBy("source").agg(total))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""
    keyed = sources.withColumn("key", coalesce(concat(lit("0"), "source"), lit("1")))
    weight = get(lit(list(weights)), (col("number") % len(weights)).cast("int"))
    return (
        KeyRanges(keyed)
        .numbered(keyed)
        .select(*sources.columns, weight.alias("weight"))
    )


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0, seed: int = 0
) -> DataFrame:
    """Add each source's ``target`` token count, sampling ``rate`` and ``seed``.

    ``budget`` times the total ``source_size`` is allocated in proportion to ``weight``. Each target
    is capped at ``max_rate`` times its source's size, and the excess is redistributed until no
    source exceeds its cap. A source with no tokens or no weight gets a target of zero.
    """
    sources = stored(
        sources.withColumn("weight", coalesce("weight", lit(0)).cast("double"))
    )
    cap = col("source_size") * float(max_rate)
    weight = col("weight")
    tokens_per_weight, num_capped = 0.0, None
    while True:
        is_capped = cap < tokens_per_weight * weight
        totals = sources.agg(
            count_if(is_capped).alias("stopped"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("taken"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.stopped == num_capped or not totals.weight:
            break
        num_capped = totals.stopped
        tokens_per_weight = max(
            tokens_per_weight, (budget * totals.size - totals.taken) / totals.weight
        )
    target = least(cap, tokens_per_weight * weight)
    rate = least(coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_rate))
    return sources.withColumns({"target": target, "rate": rate, "seed": lit(seed)})


def with_best_seeds(
    rates: DataFrame, docs: DataFrame, token_count: Column, num_seeds: int = 32
) -> DataFrame:
    """Try ``num_seeds`` seeds per source and keep the one whose sample is closest to the target.

    A single sample can be far off when a few long documents dominate a source. Taking the best of
    *n* seeds cuts the error by a factor of about *n*. All seeds are evaluated in one pass, and only
    their partial sums are shuffled.
    """
    first_seed = col("seed") * num_seeds
    abs_error = F.abs(F.sum(col("row.tokens") * _copy_count()) - F.max("target"))
    best_seeds = (
        _with_rates(docs.select("doc_id", "source", token_count.alias("tokens")), rates)
        .withColumn("seed", explode(sequence(first_seed, first_seed + num_seeds - 1)))
        .groupBy("source", "seed")
        .agg(abs_error.alias("miss"))
        .groupBy("source")
        .agg(F.min(struct("miss", "seed")).seed.alias("closest"))
    )
    joined = lookup_join(rates, best_seeds, ["source"], match_nulls=True)
    return stored(
        joined.withColumn("seed", coalesce("closest", "seed")).drop("closest")
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add or replace the columns of ``rates`` and each document's number of ``copies``.

    The count is the rate rounded stochastically: its integer part, plus one with probability equal
    to its fractional part. The random value is a hash of the source's ``seed`` and ``doc_id``, so
    it is stable across reruns and across rows with equal or null ids. A source missing from
    ``rates`` gets zero copies.
    """
    rate_columns = [name for name in rates.columns if name != "source"]
    joined = _with_rates(docs.drop(*rate_columns, "copies"), rates)
    return joined.select("row.*", *rate_columns, _copy_count().alias("copies"))


def resample_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row by its :func:`with_copy_counts` count, adding a 0-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    with_counts = _with_rates(docs.drop("copy"), rates).withColumn(
        "copies", _copy_count()
    )
    return with_counts.select("row.*", explode(copy_indices).alias("copy"))


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    rows = docs.select(struct("*").alias("row"), "source")
    return lookup_join(rows, rates, ["source"], match_nulls=True)


def _copy_count() -> Column:
    random_value = shiftrightunsigned(xxhash64("seed", "row.doc_id"), 11) / float(2**53)
    rate = coalesce("rate", lit(0.0))
    return floor(rate) + (random_value < rate - floor(rate)).cast("long")
