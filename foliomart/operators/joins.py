"""Left joins that tolerate skewed join keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, using null-safe equality if ``match_nulls`` is set.

    Spark broadcasts the lookup table if it is small enough; otherwise AQE splits skewed partitions.
    AQE can do so only when both sides come directly from a shuffle, which is not the case for a
    table just grouped by the same keys. Adding the hash of the keys to the join condition forces a
    separate shuffle for that table. The keys must have the same types on both sides.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    keys_match = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    condition = f"{keys_match} AND hash({', '.join(key_aliases)}) = hash({', '.join(key_aliases.values())})"
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), "left"
    )
    return joined_df.drop(*key_aliases.values())


def with_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join aggregated ``totals`` to each row on ``keys``. With no keys, add the grand total."""
    if keys:
        return lookup_join(df, totals, keys, match_nulls=True)
    grand_total = totals.select(struct(*totals.columns)).scalar()
    return (
        df.withColumn("_totals", grand_total).select("*", "_totals.*").drop("_totals")
    )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    since: str,
    ranking: Sequence[str] = (),
    horizon: date | None = None,
) -> DataFrame:
    """Join each row to the latest history row for its key with ``since`` on or before ``date_col``.

    Unmatched rows get nulls. Ties between history rows with the same date are broken by taking the
    greatest ``ranking`` values.

    Each history row is valid until the next one and is exploded into one row per week it covers.
    This allows a single equi-join on key and week: ``df`` is read once, is never sorted by date and
    may be a stream. Each row has at most seven candidate matches, regardless of history length.

    The last row of each key is exploded only up to ``horizon``, the history's end date, which
    defaults to today. Any horizon gives the same result; setting it too early only adds candidates.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    horizon = min(horizon or date.max, date.today())
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join([since, *ranking])}"
    )
    intervals = (
        history_df.selectExpr(
            "*", f"lead({since}) OVER ({window_spec}) - 1 AS _last_day"
        )
        .selectExpr(
            "*",
            f"""explode(CASE WHEN {since} <= coalesce(_last_day, {since})
                THEN sequence({_week(since, horizon)}, {_week("_last_day", horizon)})
            END) AS _week""",
        )
        .withColumnsRenamed(key_aliases)
    )
    condition = f"""
        {" AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())}
        AND {_week(date_col, horizon)} = _week
        AND {date_col} >= {since} AND {date_col} <= coalesce(_last_day, {date_col})"""
    return df.join(intervals, expr(condition), "left").drop(
        "_last_day", "_week", *key_aliases.values()
    )


def _week(date_col: str, horizon: date) -> str:
    """Return SQL for a date's week bucket, treating null (an open-ended interval) as the horizon.

    Dates are clamped between 1970-01-01 and the horizon. This bounds the rows per interval even for
    extreme dates and does not affect the result, because the join also compares the actual dates.
    """
    return f"greatest(unix_date(least({date_col}, DATE '{horizon}')), 0) DIV 7"
