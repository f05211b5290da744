"""Replay the incremental jobs over a directory of input tables.

Each job writes a snapshot as of a past load time to the shared directory, then merges the rest.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomart.functions.times import time_literal
from foliomart.incremental.corrections import CurrentTransactions
from foliomart.incremental.prices import IncrementalPrices
from foliomart.incremental.progress import get_high_watermark
from foliomart.incremental.register import ClientTables, with_inferred_clients
from foliomart.incremental.repricing import reprice_holdings, repricings
from foliomart.incremental.revaluation import RevaluedSummary
from foliomart.incremental.summary import IncrementalSummary
from foliomart.models import facts
from foliomart.models.catalog import Models
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import sieve
from foliomart.operators.scratch import scratch_path
from foliomart.sources.raw import filter_tables_by_load_time, open_tables
from foliomart.sources.schemas import CLIENTS, FEED_TABLES, LEDGER, LOAD_TIME_COLUMNS
from foliomart.sources.tables import PartitionedTable

_DEFAULT_START = datetime(2024, 3, 1)


def fx_backfill_reprice(
    spark: SparkSession, data_dir: str, start: datetime = _DEFAULT_START
) -> DataFrame:
    """Return the transactions repriced by backfilling the FX documents loaded since ``start``."""
    current = Models.over(spark, data_dir)
    baseline_rates = Models(
        spark, filter_tables_by_load_time(current.raw, None, start)
    ).sar_rates
    baseline = Models(spark, current.raw)
    baseline.substitute("sar_rates", baseline_rates)
    path = scratch_path(spark, "holdings")
    holdings = PartitionedTable(spark, path, facts.HOLDINGS_SCHEMA, facts.PARTITIONING)
    holdings.overwrite(baseline.fact_holdings)
    reprice_holdings(holdings, current.pin("sar_rates").sar_rates, step="backfill")
    return repricings(holdings).read().drop("step")


def summary_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _DEFAULT_START,
    cutoffs: Sequence[datetime] = (datetime(2024, 3, 16),),
) -> DataFrame:
    """Build the daily summary incrementally; ``is_new`` flags rows added after the initial load."""
    models = Models.over(spark, data_dir).pin("sar_rates").pin("quotes")
    summary = IncrementalSummary(spark, scratch_path(spark, "summary"))
    for before in (start, *cutoffs, get_high_watermark(models.raw, LEDGER)):
        summary.advance(models, before)
    is_new = col("first_loaded_before") > time_literal(start)
    return (
        summary.table.read()
        .withColumn("is_new", is_new)
        .drop(
            "portfolio_summary_key",
            "exact_investment",
            "exact_value",
            "first_loaded_before",
        )
    )


def summary_reprice_merge(
    spark: SparkSession, data_dir: str, start: datetime = _DEFAULT_START
) -> DataFrame:
    """Return the daily summary after merging the trades, rates and prices loaded since ``start``."""
    raw = open_tables(spark, data_dir)
    summary = RevaluedSummary(spark, scratch_path(spark, "summary"))
    for before in (start, get_high_watermark(raw, *LOAD_TIME_COLUMNS)):
        summary.advance(raw, before)
    return facts.published(summary.table.read(), facts.DAILY_SUMMARY_SCHEMA).drop(
        "portfolio_summary_key"
    )


def market_prices_incremental_merge(
    spark: SparkSession, data_dir: str, start: datetime = _DEFAULT_START
) -> DataFrame:
    """Return the price inserts, updates and deletes caused by documents loaded since ``start``."""
    raw = open_tables(spark, data_dir)
    prices = IncrementalPrices(spark, scratch_path(spark, "prices"))
    for before in (start, get_high_watermark(raw, *FEED_TABLES.values())):
        prices.advance(raw, before)
    return prices.changes.read().drop("step")


def ledger_corrections_merge(
    spark: SparkSession, data_dir: str, start: datetime = _DEFAULT_START
) -> DataFrame:
    """Return the latest version of each transaction and whether it was resent or amended."""
    raw = open_tables(spark, data_dir)
    transactions = CurrentTransactions(spark, scratch_path(spark, "transactions"))
    for before in (start, get_high_watermark(raw, LEDGER)):
        transactions.advance(raw(LEDGER), before)
    return transactions.table.read()


def client_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register late-arriving clients inferred from trades and return the affected client-days."""
    models = Models.over(spark, data_dir).pin("sar_rates").pin("fact_market_prices")
    tables = ClientTables(spark, scratch_path(spark, "clients"))
    tables.build(models)
    register = with_inferred_clients(models.raw(CLIENTS), models.raw(LEDGER))
    tables.apply(register, models.fact_market_prices, step="mended")
    metrics = (
        "total_investment",
        "portfolio_value_sar",
        "total_fees",
        "daily_return",
        "pnl_sar",
    )
    changes = tables.moves.read().drop("step")
    summary = tables.summary.read().select(*facts.CLIENT_DAY_KEYS, *metrics)
    summary = sieve(summary, changes, facts.CLIENT_DAY_KEYS)
    return lookup_join(changes, summary, facts.CLIENT_DAY_KEYS, match_nulls=True)
