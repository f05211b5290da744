"""Utilities for deduplicating, filtering, combining and creating DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**20


def latest(rows: DataFrame, keys: Sequence[str], ranking: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``ranking`` values (nulls last).

    Spark keeps only the top row per key in each task before the shuffle, so keys with many
    versions do not cause skew.
    """
    ranked_df = rows.selectExpr("*", f"{recency_rank_sql(keys, ranking)} AS _recency")
    return ranked_df.filter("_recency = 1").drop("_recency")


def recency_rank_sql(keys: Sequence[str], ranking: Sequence[str]) -> str:
    """Return SQL that ranks the rows of each key; rank 1 is the row :func:`latest` keeps."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in ranking)
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching on ``keys`` with null-safe equality."""
    return filter_by_keys(stored, changes, keys, "left_anti").unionByName(
        changes.select(stored.columns)
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return rows whose key is in ``keys_df`` (or not, for ``left_anti``) via a null-safe join."""
    aliased_df = keys_df.select(*(col(key).alias(f"_{key}") for key in keys))
    return rows.join(
        aliased_df, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
    )


def sieve(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return rows whose key may be in ``keys_df`` or, for ``left_anti``, is definitely absent.

    Broadcasts a Bloom filter of bounded size, so ``rows`` is never shuffled. Rows with the same key
    are kept or dropped together. Matching is null-safe, and key types must match on both sides.
    """
    hashed = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hashed} >> 12, {_SIEVE_WORDS})")
    mask = expr(
        f"shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(({hashed} >> 6) & 63))"
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, how)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows found in exactly one of the inputs. Neither input may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def keep(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` without predicate pushdown, for conditions on expensive derived columns.

    Spark pushes a plain filter towards the scan and duplicates its parsing expressions, so each
    value is parsed twice. A generator that emits zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([1])))).drop("_kept")


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(row_type)))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)
