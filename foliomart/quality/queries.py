"""Queries that run validations, data tests and audits on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foliomart.models import facts, staging
from foliomart.models.catalog import Models
from foliomart.operators.rows import union_all
from foliomart.quality import audits, data_tests, ledger_gate, payload_gates, registers
from foliomart.quality.ledger_keys import LedgerKeys
from foliomart.sources.raw import open_tables, read_table
from foliomart.sources.schemas import (
    CLIENTS,
    EQUITY_PRICES,
    FX_RATES,
    INSTRUMENTS,
    LEDGER,
    LEDGER_LINES,
    METAL_PRICES,
)


def ledger_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed ledger line that fails validation, with the first rule it violates."""
    tables = open_tables(spark, data_dir)
    return ledger_gate.find_failing_lines(
        tables(LEDGER_LINES), tables(CLIENTS), tables(INSTRUMENTS)
    )


def ledger_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed ledger file version is complete and has no invalid lines."""
    tables = open_tables(spark, data_dir)
    return ledger_gate.check_files(
        tables(LEDGER_LINES), tables(CLIENTS), tables(INSTRUMENTS)
    )


def fx_payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each exchange-rate response and report its invalid rates."""
    return payload_gates.check_fx(read_table(spark, data_dir, FX_RATES)).drop("raw")


def metals_payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each metals response and report its invalid quotes."""
    return payload_gates.check_metals(read_table(spark, data_dir, METAL_PRICES)).drop(
        "raw"
    )


def equity_payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each equity response and count missing tickers, empty series and incomplete bars."""
    tables = open_tables(spark, data_dir)
    return payload_gates.check_equity(tables(EQUITY_PRICES), tables(INSTRUMENTS)).drop(
        "raw"
    )


def _tested_columns(spark: SparkSession, data_dir: str) -> Models:
    """Return models that scan the ledger twice: once for holdings and once for all other keys."""
    full_models = Models.over(spark, data_dir)
    models = LedgerKeys(full_models).models().pin("stg_equity_prices", "sar_rates")
    models.fact_holdings = facts.with_holding_keys(
        full_models.stg_ledger_transactions, full_models.dim_client
    )
    return models


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return data_tests.not_null(_tested_columns(spark, data_dir).table)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated key values in each model."""
    return data_tests.unique(_tested_columns(spark, data_dir).table)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unaccepted values in each categorical column."""
    return data_tests.accepted_values(Models.over(spark, data_dir).table)


def dq_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unaccepted value in a categorical column with its row count."""
    return data_tests.find_unaccepted_values(Models.over(spark, data_dir).table)


def dq_relationships(
    spark: SparkSession, data_dir: str, stale_since: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Count orphaned fact rows against the current dimensions and those as of ``stale_since``."""
    keys = LedgerKeys(Models.over(spark, data_dir))
    models = keys.models().pin("equity_closes", "sar_rates")
    stale_models = keys.models(stale_since).pin("equity_closes")
    return data_tests.relationships(models.table, stale_failures=stale_models.table)


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests without writing a warehouse, as a dry run before a strict build."""
    models = Models.over(spark, data_dir).pin("stg_equity_prices", "sar_rates")
    models.pin(
        "dim_asset", "dim_currency", "dim_date", "fact_holdings", "fact_market_prices"
    )
    models.pin("fact_daily_portfolio_summary")
    return union_all(data_tests.run_tests_by_kind(models.table)).drop("model_rows")


def source_to_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valued rows of each ledger batch, and the unvalued rows by cause."""
    models = Models.over(spark, data_dir)
    return audits.reconcile_batches(
        models.raw(LEDGER), models.sar_rates, models.dim_client
    )


def valuation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staleness of the rates and prices used to value trades, per currency and day."""
    models = Models.over(spark, data_dir)
    return audits.valuation_coverage(models.trades, models.quotes)


def market_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than a weekend in rate and price series, including series that stopped."""
    models = Models.over(spark, data_dir)
    return audits.find_feed_gaps(models.sar_rates, models.quotes)


def ledger_batch_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ledger interval was on time, late or missing."""
    return audits.audit_batch_timeliness(read_table(spark, data_dir, LEDGER))


def equity_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily closes that the provider revised between pulls."""
    responses = read_table(spark, data_dir, EQUITY_PRICES)
    return audits.find_price_revisions(
        staging.flatten_equity_bars(responses, staging.CLOSE_ONLY)
    )


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USD trades booked below the daily low or above the daily high."""
    models = Models.over(spark, data_dir)
    return audits.off_market_trades(
        models.stg_ledger_transactions, models.stg_equity_prices
    )


def client_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger clients that are unregistered or registered under a different name."""
    models = Models.over(spark, data_dir)
    return registers.audit_clients(models.trades, models.raw(CLIENTS))


def instrument_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each asset is listed, traded in its listed currency and quoted by a feed."""
    models = Models.over(spark, data_dir).pin("equity_closes")
    return registers.audit_instruments(
        models.trades, models.quotes, models.equity_closes, models.raw(INSTRUMENTS)
    )
