"""Report pages filtered by slicers, each computed in a single pass over its fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from foliomart.operators.rows import create_literal_df, union_all
from foliomart.report import measures
from foliomart.report.star import (
    HOLDINGS,
    NO_SLICERS,
    PRICES,
    SUMMARY,
    Slicers,
    StarSchema,
)

_GROUP_COLUMNS = ("visual", "label")
_CARDS_GROUP = ("cards", "all")
_TRADING_COLUMNS = (
    "buy_value_sar",
    "sell_value_sar",
    "net_invested_sar",
    "traded_volume_sar",
    "transactions",
    "transaction_fees",
)


def _explode_by_visual(df: DataFrame, label_cols: Mapping[str, str]) -> DataFrame:
    """Explode each row into one for the cards and one per visual, labelled by its attribute.

    A placeholder row is added so that the cards appear even if the slicers filter out every row.
    """
    label_pairs = [tuple(map(lit, _CARDS_GROUP))]
    label_pairs += [
        (lit(visual), col(name).cast("string")) for visual, name in label_cols.items()
    ]
    group_structs = [
        struct(visual.alias("visual"), label.alias("label"))
        for visual, label in label_pairs
    ]
    placeholder_df = create_literal_df(
        df.sparkSession, [_CARDS_GROUP], "visual STRING, label STRING"
    )
    return union_all([df.select("*", inline(array(*group_structs))), placeholder_df])


def overview(star: StarSchema, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compute the portfolio measures for the cards, by date and by client name."""
    label_cols = {"trend": "full_date", "client": "client_name"}
    summary_df = star.rows(SUMMARY, label_cols.values(), slicers)
    return measures.portfolio_measures(
        _explode_by_visual(summary_df, label_cols), _GROUP_COLUMNS
    ).select(
        *_GROUP_COLUMNS,
        "as_of_date",
        "portfolio_value_sar",
        "total_investment_sar",
        "pnl_sar",
        "return_ratio",
        "avg_daily_return",
    )


def allocation(star: StarSchema, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compute the trading measures for the cards and by asset type, currency, sector and ticker."""
    label_cols = {
        "asset_type": "asset_type",
        "currency": "currency_code",
        "sector": "sector",
        "ticker": "ticker",
    }
    grain = list(label_cols.values())
    amounts_df = measures.with_trade_measures(star.rows(HOLDINGS, grain, slicers))
    preaggregated_df = measures.trading_measures(amounts_df, grain)
    is_currency = col("visual") == "currency"
    # Only the currency rows share a window partition; every other row gets its own.
    share_window = Window.partitionBy("visual", when(~is_currency, col("label")))
    share = try_divide("exposure_sar", F.sum("exposure_sar").over(share_window))
    return measures.trading_measures(
        _explode_by_visual(preaggregated_df, label_cols), _GROUP_COLUMNS
    ).select(
        *_GROUP_COLUMNS,
        *_TRADING_COLUMNS,
        "exposure_sar",
        when(is_currency, share).alias("exposure_share"),
    )


def market(star: StarSchema, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return each ticker's daily price and index, with its change and latest price in the range."""
    ticker_window = Window.partitionBy("ticker")
    endpoint_cols = {
        name: expr.over(ticker_window)
        for name, expr in measures.price_endpoint_aggregates().items()
    }
    grain = ["ticker", "full_date"]
    return (
        measures.daily_prices(star.rows(PRICES, grain, slicers), grain)
        .withColumns(endpoint_cols)
        .filter("price_sar IS NOT NULL")
        .select(
            *grain,
            col("price_sar").alias("avg_price_sar"),
            measures.price_index("price_sar", "first_price").alias("price_index"),
            measures.price_change().alias("price_change"),
            "latest_price_sar",
        )
    )


def build_trading_cube(star: StarSchema, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Build a cube of the trading measures and active clients by month, sector and currency.

    The cube replicates each input row per grouping set, so the ledger is first aggregated to one
    row per client and cube cell.
    """
    cube_cols = ["month", "sector", "currency_code"]
    holdings_df = star.rows(HOLDINGS, cube_cols, slicers).withColumn(
        "month", trunc("full_date", "month")
    )
    preaggregated_df = measures.trading_measures(
        measures.with_trade_measures(holdings_df), [*cube_cols, "client_key"]
    )
    # A placeholder row keeps the grand total in the result even if there are no trades.
    placeholder_df = create_literal_df(
        preaggregated_df.sparkSession, [[None]], "client_key STRING"
    )
    return (
        measures.trading_measures(
            union_all([preaggregated_df, placeholder_df]), cube_cols, subtotals=True
        )
        .filter(f"transactions IS NOT NULL OR level = {2 ** len(cube_cols) - 1}")
        .select("level", *cube_cols, *_TRADING_COLUMNS, "active_clients")
    )
