"""Surrogate keys and identifiers derived from file paths.

Every key is derived from the natural key, so fact tables get their keys without dimension joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    shiftrightunsigned,
    substring_index,
    unhex,
    when,
    xxhash64,
)

# Placeholder for null values in a composite key.
_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

DATE_FROM_KEY_SQL = (
    "make_date(date_key DIV 10000, date_key DIV 100 % 100, date_key % 100)"
)


def composite_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns joined by '-'; never null."""
    parts = ", ".join(
        f"coalesce(string({name}), '{_NULL_PLACEHOLDER}')" for name in columns
    )
    return expr(f"md5(concat_ws('-', {parts}))")


def numeric_key(*columns: str) -> Column:
    """Return a non-negative 63-bit hash of the columns; never null."""
    return shiftrightunsigned(xxhash64(*columns), 1)


def packed(df: DataFrame, *keys: str) -> DataFrame:
    """Convert the MD5 ``keys`` from hex strings to 16-byte binary, halving their shuffle size."""
    return df.withColumns({key: unhex(key) for key in keys})


def unpack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Convert binary keys produced by :func:`packed` back to hex strings."""
    return df.withColumns({key: lower(F.hex(key)) for key in keys})


def to_compact_bytes(column: str) -> Column:
    """Encode strings as equality-preserving binary, at half the size for hex digests and numbers."""
    # The first byte distinguishes the two encodings and preserves leading zeros.
    packed_bytes = unhex(concat(lit("1"), column))
    raw_bytes = concat(lit(b"\0"), col(column).cast("binary"))
    return when(col(column).rlike(r"\A[0-9a-f]++\z"), packed_bytes).otherwise(raw_bytes)


def date_key(date_column: str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return expr(
        f"year({date_column}) * 10000 + month({date_column}) * 100 + day({date_column})"
    )


def to_date_key(value: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key."""
    return value.year * 10000 + value.month * 100 + value.day


def date_from_key() -> Column:
    """Convert the ``date_key`` column to a date."""
    return expr(DATE_FROM_KEY_SQL)


def file_stem(path_column: str = "file_name") -> Column:
    """Extract the file name from a path, up to its first dot."""
    return substring_index(substring_index(path_column, "/", -1), ".", 1)
