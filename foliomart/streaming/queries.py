"""Run the streaming jobs over all available data in a directory of input tables.

When rerun with the same ``target``, a job processes only the files added since its last run.
Without a ``target``, it starts from an empty table in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from foliomart.models.catalog import Models
from foliomart.operators.parallelism import run_concurrently, spread
from foliomart.operators.scratch import materialize_sized, scratch_path
from foliomart.sources.raw import read_table, stream_table
from foliomart.sources.schemas import EQUITY_PRICES, LEDGER, LEDGER_LINES
from foliomart.streaming import jobs


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a stream repartitioned by table size, since append jobs cannot see a batch's size."""
    return spread(
        stream_table(spark, data_dir, name),
        sized_like=read_table(spark, data_dir, name),
    )


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest available ledger lines and return all well-formed ones as typed rows."""
    lines_df = _read_repartitioned_stream(spark, data_dir, LEDGER_LINES)
    ingested_df = jobs.ingest_ledger_lines(
        lines_df, target or scratch_path(spark, "stream")
    ).catch_up()
    return ingested_df.filter("NOT quarantined").drop("quarantined", "csv_line")


def stream_holdings_enrich(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the holdings fact table incrementally by appending incoming ledger rows."""
    ledger_df = _read_repartitioned_stream(spark, data_dir, LEDGER)
    models = Models.over(spark, data_dir)
    target = target or scratch_path(spark, "stream")
    rates_df, clients_df = run_concurrently(
        spark, materialize_sized, [models.sar_rates, models.dim_client]
    )
    return jobs.enrich_holdings(ledger_df, rates_df, clients_df, target).catch_up()


def stream_daily_positions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return running totals per client, trade date and asset, including late-arriving rows."""
    ledger_df = stream_table(spark, data_dir, LEDGER)
    models = Models.over(spark, data_dir)
    target = target or scratch_path(spark, "stream")
    return jobs.aggregate_daily_positions(
        ledger_df, materialize_sized(models.sar_rates), target
    ).catch_up()


def stream_equity_price_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current bar per ticker and day, regardless of document arrival order."""
    responses_df = stream_table(spark, data_dir, EQUITY_PRICES)
    target = target or scratch_path(spark, "stream")
    return jobs.upsert_equity_bars(responses_df, target).catch_up()


def stream_interval_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return trading activity per 45-minute interval and asset, deduplicating resent lines."""
    ledger_df = stream_table(spark, data_dir, LEDGER)
    target = target or scratch_path(spark, "stream")
    return jobs.aggregate_interval_activity(ledger_df, target).catch_up()
