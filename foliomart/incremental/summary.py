"""Incrementally update the daily portfolio summary from the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    inline,
    lag,
    last,
    lit,
    size,
    struct,
    when,
)

from foliomart.functions.arithmetic import amount_sum
from foliomart.functions.keys import to_date_key, packed
from foliomart.functions.times import time_literal
from foliomart.incremental.progress import next_window
from foliomart.models import facts, staging
from foliomart.models.catalog import Models
from foliomart.models.facts import CLIENT_DAY_KEYS, TOTAL_COLUMNS
from foliomart.operators.rows import filter_by_keys, sieve, union_all, upsert
from foliomart.operators.scratch import materialize
from foliomart.sources.raw import filter_by_arrival_time
from foliomart.sources.schemas import LEDGER
from foliomart.sources.tables import NULL_PARTITION, PartitionedTable

# Rounded totals are not additive, so the unrounded values are stored alongside them.
EXACT_SUMMARY_SCHEMA = (
    f"{facts.DAILY_SUMMARY_SCHEMA}, exact_investment DOUBLE, exact_value DOUBLE"
)


class IncrementalSummary:
    """Maintain the daily summary at ``path``.

    ``first_loaded_before`` is the upper bound of the load window that created the row.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EXACT_SUMMARY_SCHEMA}, first_loaded_before TIMESTAMP_NTZ"
        self.table = PartitionedTable(spark, path, schema, facts.PARTITIONING)

    def advance(self, models: Models, before: datetime | None) -> None:
        """Merge the ledger rows loaded between the last step and ``before`` (exclusive).

        Earlier loads are never reread, however far back a late-arriving trade is dated. They keep
        the rates, prices and client register they were originally valued with.
        """
        if (window := next_window(self.table, before)) is None:
            return
        incoming = filter_by_arrival_time(
            LEDGER, models.raw(LEDGER), window.since, window.before
        )
        trades = facts.with_trade_value_sar(staging.ledger(incoming), models.sar_rates)
        quotes = models.quotes.hint("shuffle_hash")
        horizon = window.before.date()
        totals = facts.aggregate_client_days(
            trades, quotes, models.dim_client, horizon
        ).withColumn("first_loaded_before", time_literal(window.before))
        if window.since is None:
            self.table.replace(
                window.step, facts.build_daily_summary(totals), gather=False
            )
            return
        totals = materialize(totals)
        stored = sieve(
            self.table.read(self.table.partitions_of(totals)), totals, CLIENT_DAY_KEYS
        )
        sums = (amount_sum(name).alias(name) for name in TOTAL_COLUMNS)
        first_load = F.min("first_loaded_before").alias("first_loaded_before")
        merged_totals = (
            union_all([stored, totals]).groupBy(*CLIENT_DAY_KEYS).agg(*sums, first_load)
        )
        restate_summary(
            self.table, window.step, totals.select(*CLIENT_DAY_KEYS), merged_totals
        )


def restate_summary(
    summary: PartitionedTable, step: str, days: DataFrame, totals: DataFrame
) -> None:
    """Upsert ``totals`` for the client-days in ``days``, deleting those that have no totals.

    The client's next row is also restated, since its daily return depends on the previous row.
    Totals for other days are ignored.
    """
    partitions = summary.partitions_of(days)
    stored = _read_context_rows(summary, days, partitions, totals.columns)
    # Each restated day gets a marker row that sorts before its new and stored rows, if any, and the
    # next day's. A single shuffle by client can then drop superseded rows and flag changed ones.
    client_window = facts.client_history_window().orderBy(
        asc_nulls_last("date_key"), "kind"
    )
    dfs_by_kind = {"marker": days, "new": totals, "stored": stored}
    labelled = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    follows_change = lag("kind", default="stored").over(client_window) != "stored"
    day = struct("date_key")
    last_marker_day = last(when(col("kind") == "marker", day), ignorenulls=True)
    running_window = client_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = (
        packed(labelled, "client_key")
        .withColumn("is_restated", last_marker_day.over(running_window).eqNullSafe(day))
        .filter("if(is_restated, kind != 'stored', kind = 'stored')")
        .withColumn("is_changed", follows_change)
        .filter("kind != 'marker'")
    )
    changed = facts.build_daily_summary_from_packed(history).filter("is_changed")
    changed = materialize(changed.select(summary.columns))
    partitions |= summary.partitions_of(changed)
    stale_keys = union_all(df.select(*CLIENT_DAY_KEYS) for df in (days, changed))
    existing = summary.read(partitions)
    unaffected = sieve(existing, stale_keys, CLIENT_DAY_KEYS, "left_anti")
    upsert_target = filter_by_keys(
        sieve(existing, stale_keys, CLIENT_DAY_KEYS), days, CLIENT_DAY_KEYS, "left_anti"
    )
    merged = unaffected.unionByName(upsert(upsert_target, changed, CLIENT_DAY_KEYS))
    summary.replace(step, merged, partitions, gather=False)


def _read_context_rows(
    summary: PartitionedTable, days: DataFrame, weeks: set, columns: list[str]
) -> DataFrame:
    """Read the affected clients' rows in ``weeks``, plus their first and last row in each gap.

    Gaps are the date ranges around and between those weeks. The client filter may return a few
    false positives, which have no entries in ``days`` and so are left unchanged.
    """

    def read_client_rows(partitions: set) -> DataFrame:
        return sieve(summary.read(partitions).select(columns), days, ["client_key"])

    affected_partitions = {NULL_PARTITION, *(str(week) for week in weeks if week)}
    week_starts = lit([to_date_key(week) for week in weeks if week]).cast("array<int>")
    gap_index = size(
        F.filter(week_starts, lambda week_start: week_start < col("date_key"))
    )
    row = struct("date_key", *(name for name in columns if name != "date_key"))
    boundary_rows = (
        read_client_rows(summary.layout().keys() - affected_partitions)
        .groupBy("client_key", gap_index)
        .agg(array_distinct(array(F.min(row), F.max(row))).alias("rows"))
        .select(inline("rows"))
    )
    return read_client_rows(affected_partitions).unionByName(boundary_rows)
