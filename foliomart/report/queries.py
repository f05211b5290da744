"""Report queries computed directly from a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliomart.models.catalog import Models
from foliomart.report import pages, visuals
from foliomart.report.measures import MEASURES, evaluate_measures
from foliomart.report.star import NO_SLICERS, Slicers, StarSchema

# Default date range for the sliced pages.
_START, _END = date(2024, 1, 1), date(2024, 2, 29)


def _load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema.live(Models.over(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value, investment, P&L and return for the last trading day, with their colours."""
    return visuals.OVERVIEW_KPIS.data(_load_star_schema(spark, data_dir))


def portfolio_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value and cost of each day's trades."""
    return visuals.VALUE_TREND.data(_load_star_schema(spark, data_dir))


def pnl_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily P&L, defined as market value minus cost."""
    return visuals.PNL_TREND.data(_load_star_schema(spark, data_dir))


def value_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client names by portfolio value on their own last trading day."""
    return visuals.VALUE_BY_CLIENT.data(_load_star_schema(spark, data_dir))


def trading_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy value, sell value, volume, transaction count and fees for the whole ledger."""
    return visuals.TRADING_KPIS.data(_load_star_schema(spark, data_dir))


def allocation_by_asset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset type's traded volume and share of the total."""
    return visuals.VOLUME_BY_ASSET_TYPE.data(_load_star_schema(spark, data_dir))


def currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy and sell values per currency, converted to SAR."""
    return visuals.CURRENCY_FLOWS.data(_load_star_schema(spark, data_dir))


def fx_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's exposure (signed buys minus sells) and share of the total."""
    return visuals.FX_EXPOSURE.data(_load_star_schema(spark, data_dir))


def net_invested_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by net investment (buys minus sells)."""
    return visuals.NET_BY_SECTOR.data(_load_star_schema(spark, data_dir))


def holdings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading totals for each traded asset."""
    return visuals.HOLDINGS_TABLE.data(_load_star_schema(spark, data_dir))


def price_change_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by relative SAR price change over their full history."""
    return visuals.CHANGE_BY_TICKER.data(_load_star_schema(spark, data_dir))


def price_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily SAR prices, rebased to 100 so that assets can be compared on one chart."""
    return visuals.PRICE_INDEX_TREND.data(_load_star_schema(spark, data_dir))


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted asset's latest SAR price and overall price change."""
    return visuals.PRICE_TABLE.data(_load_star_schema(spark, data_dir))


def overview_page_sliced(
    spark: SparkSession,
    data_dir: str,
    start: date | None = _START,
    end: date | None = _END,
    client_names: Sequence[str] = ("Zorvanth Omnibus Nominees", "Telmiqa Voskaru"),
) -> DataFrame:
    """Return the overview page filtered by date range and client. An empty list applies no filter."""
    slicers = Slicers(start, end, {"client_name": client_names})
    return pages.overview(_load_star_schema(spark, data_dir), slicers)


def allocation_page_sliced(
    spark: SparkSession,
    data_dir: str,
    start: date | None = _START,
    end: date | None = _END,
    client_names: Sequence[str] = (),
    asset_types: Sequence[str] = ("EQUITY",),
) -> DataFrame:
    """Return the allocation page filtered by date range, client and asset type.

    An empty list applies no filter.
    """
    slicers = Slicers(
        start, end, {"client_name": client_names, "asset_type": asset_types}
    )
    return pages.allocation(_load_star_schema(spark, data_dir), slicers)


def market_page_sliced(
    spark: SparkSession,
    data_dir: str,
    start: date | None = _START,
    end: date | None = _END,
    sources: Sequence[str] = ("EQUITY_API",),
    asset_types: Sequence[str] = ("EQUITY",),
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Return the market page filtered by date range, source, asset type and ticker.

    An empty list applies no filter.
    """
    slicer_values = {
        "source_name": sources,
        "asset_type": asset_types,
        "ticker": tickers,
    }
    return pages.market(
        _load_star_schema(spark, data_dir), Slicers(start, end, slicer_values)
    )


def trading_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading totals for every grouping set of month, sector and currency, for drill-down."""
    return pages.build_trading_cube(_load_star_schema(spark, data_dir))


def holdings_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mark-to-market value of open positions by sector."""
    models = Models.over(spark, data_dir).pin("equity_closes", "sar_rates")
    return evaluate_measures(
        StarSchema.live(models), ["holdings_value_sar"], by=["full_date", "sector"]
    )


def report_adhoc_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("year", "month", "sector"),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Evaluate any measures with any grouping and slicers; by default, all by month and sector."""
    models = Models.over(spark, data_dir).pin("equity_closes", "sar_rates")
    return evaluate_measures(
        StarSchema.live(models.pin("dim_date", "quotes")), measures, by, slicers
    )
