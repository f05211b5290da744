"""Query definitions for the report's cards, charts and tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, try_divide

from foliomart.operators.joins import with_totals
from foliomart.report.measures import evaluate_measures
from foliomart.report.star import NO_SLICERS, Slicers, StarSchema


@dataclass(frozen=True)
class Visual:
    """Measures grouped by attributes, sorted by ``ranked_by`` descending or else by date."""

    measures: tuple[str, ...]
    by: tuple[str, ...] = ()
    ranked_by: str | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None

    def data(self, star: StarSchema, slicers: Slicers = NO_SLICERS) -> DataFrame:
        """Return the visual's data, filtered by the given slicers."""
        df = evaluate_measures(star, self.measures, self.by, slicers)
        if self.finish:
            df = self.finish(df)
        if self.ranked_by:
            return df.orderBy(desc_nulls_last(self.ranked_by), *self.by)
        return df.orderBy("full_date") if "full_date" in self.by else df


def _with_volume_share(rows: DataFrame) -> DataFrame:
    total_df = rows.agg(F.sum("traded_volume_sar").alias("total"))
    share = try_divide("traded_volume_sar", "total")
    return (
        with_totals(rows, total_df, []).withColumn("volume_share", share).drop("total")
    )


OVERVIEW_KPIS = Visual(
    (
        "as_of_date",
        "portfolio_value_sar",
        "total_investment_sar",
        "currency_exposure_sar",
        "pnl_sar",
        "return_ratio",
        "avg_daily_return",
        "value_color",
        "pnl_color",
        "return_color",
        "avg_return_color",
    )
)
VALUE_TREND = Visual(("portfolio_value_sar", "total_investment_sar"), by=("full_date",))
PNL_TREND = Visual(("pnl_sar", "pnl_color"), by=("full_date",))
VALUE_BY_CLIENT = Visual(
    ("as_of_date", "portfolio_value_sar"),
    by=("client_name",),
    ranked_by="portfolio_value_sar",
)

TRADING_KPIS = Visual(
    (
        "buy_value_sar",
        "sell_value_sar",
        "net_invested_sar",
        "traded_volume_sar",
        "transactions",
        "transaction_fees",
        "net_color",
    )
)
VOLUME_BY_ASSET_TYPE = Visual(
    ("traded_volume_sar",), by=("asset_type",), finish=_with_volume_share
)
CURRENCY_FLOWS = Visual(
    ("buy_value_sar", "sell_value_sar"),
    by=("currency_code",),
    ranked_by="buy_value_sar",
)
FX_EXPOSURE = Visual(
    ("exposure_sar", "exposure_share", "exposure_color"),
    by=("currency_code",),
    ranked_by="exposure_sar",
)
NET_BY_SECTOR = Visual(
    ("net_invested_sar", "net_color"), by=("sector",), ranked_by="net_invested_sar"
)
HOLDINGS_TABLE = Visual(
    (
        "buy_value_sar",
        "sell_value_sar",
        "net_invested_sar",
        "transactions",
        "transaction_fees",
    ),
    by=("ticker", "asset_name", "asset_type", "sector"),
    ranked_by="net_invested_sar",
)

CHANGE_BY_TICKER = Visual(
    ("first_date", "last_date", "price_change", "change_color"),
    by=("ticker",),
    ranked_by="price_change",
)
PRICE_INDEX_TREND = Visual(("avg_price_sar", "price_index"), by=("ticker", "full_date"))
PRICE_TABLE = Visual(
    ("latest_date", "latest_price_sar", "price_change"),
    by=("ticker", "asset_type"),
    ranked_by="price_change",
)

PAGES = {
    "overview": {
        "overview_kpis": OVERVIEW_KPIS,
        "portfolio_value_trend": VALUE_TREND,
        "pnl_trend": PNL_TREND,
        "value_by_client": VALUE_BY_CLIENT,
    },
    "allocation": {
        "trading_kpis": TRADING_KPIS,
        "allocation_by_asset_type": VOLUME_BY_ASSET_TYPE,
        "currency_flows": CURRENCY_FLOWS,
        "fx_exposure": FX_EXPOSURE,
        "net_invested_by_sector": NET_BY_SECTOR,
        "holdings_table": HOLDINGS_TABLE,
    },
    "market": {
        "price_change_by_ticker": CHANGE_BY_TICKER,
        "price_index_trend": PRICE_INDEX_TREND,
        "price_table": PRICE_TABLE,
    },
}
