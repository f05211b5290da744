"""Synthetic text and small corpus DataFrames for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from foliomart.operators.rows import create_literal_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu va wü xi yo zu".split()
_WORDS = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st", "ring")
]


def words(seed: int, count: int) -> list[str]:
    """Return ``count`` synthetic words, deterministic for a given ``seed``."""
    return random.Random(seed).choices(_WORDS, k=count)


def generate_text(seed: int, count: int) -> str:
    """Return ``count`` synthetic words joined by spaces."""
    return " ".join(words(seed, count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with multiple partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
