"""Warehouse models computed directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from foliomart.models import same_day
from foliomart.models.catalog import Models


def stg_ledger_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger rows with typed amounts and timestamps; unparseable values become null."""
    return Models.over(spark, data_dir).stg_ledger_transactions


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded rate for each date, base and target currency."""
    return Models.over(spark, data_dir).stg_exchange_rates


def stg_precious_metals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded USD prices of the four metals for each quote timestamp."""
    return Models.over(spark, data_dir).stg_precious_metals


def stg_equity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded daily bar for each ticker and date."""
    return Models.over(spark, data_dir).stg_equity_prices


def fx_rates_to_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate in SAR per unit of each currency for each quoted date."""
    return Models.over(spark, data_dir).sar_rates


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quoted or traded ticker with its asset type and sector."""
    return Models.over(spark, data_dir).dim_asset


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered clients, deduplicated to one name per ID."""
    return Models.over(spark, data_dir).dim_client


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currency codes in the ledger and the rate feed."""
    return Models.over(spark, data_dir).dim_currency


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the ledger and the feeds."""
    return Models.over(spark, data_dir).dim_date


def fact_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its dimension keys and its value in SAR."""
    return Models.over(spark, data_dir).fact_holdings


def fact_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily equity and metal prices by source, in USD and SAR."""
    return Models.over(spark, data_dir).fact_market_prices


def fact_daily_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, market value, fees, P&L and daily return per client and trading day."""
    return Models.over(spark, data_dir).fact_daily_portfolio_summary


def fact_holdings_same_day_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy holdings fact, which uses the same-day USD-based rate, or 1 if missing."""
    models = Models.over(spark, data_dir)
    return same_day.holdings(
        models.stg_ledger_transactions, models.stg_exchange_rates, models.dim_client
    )


def fact_summary_same_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy daily summary, which does not forward-fill prices."""
    models = Models.over(spark, data_dir)
    return same_day.build_daily_summary(models.fact_holdings, models.fact_market_prices)
