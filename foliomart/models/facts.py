"""The three fact tables: transactions, market prices and daily client summaries.

The functions return DataFrames that still include their natural keys. The published tables are
projections of these onto the schemas below.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lit,
    md5,
    when,
)
from pyspark.sql.types import StructType

from foliomart.domain import (
    BUY,
    EQUITY_SOURCE,
    METAL_SOURCE,
    METALS,
    QUOTE_CURRENCY,
    SELL,
)
from foliomart.functions.arithmetic import amount_sum, relative_change, round_half_up
from foliomart.functions.keys import (
    DATE_FROM_KEY_SQL,
    composite_key,
    date_key,
    date_from_key,
    numeric_key,
    packed,
    unpack_keys,
)
from foliomart.functions.times import date_literal
from foliomart.models.fx import with_sar_rate
from foliomart.operators.joins import asof_join, lookup_join
from foliomart.operators.rows import all_not_null, keep, latest, union_all
from foliomart.operators.scratch import materialize_sized
from foliomart.sources.tables import Partitioning

HOLDINGS_SCHEMA = """
    holding_key STRING, date_key INT, asset_key STRING, client_key STRING, currency_key STRING,
    transaction_type STRING, quantity DECIMAL(38,4), signed_quantity DECIMAL(38,4),
    price DECIMAL(38,4), exchange_rate DOUBLE, fx_rate_date DATE, fees DECIMAL(38,4),
    transaction_value DOUBLE, value_sar DOUBLE"""
MARKET_PRICES_SCHEMA = """
    market_price_key STRING, asset_key STRING, date_key INT, currency_key STRING,
    source_key STRING, price DOUBLE, exchange_rate DOUBLE, fx_rate_date DATE, price_sar DOUBLE,
    loaded_at TIMESTAMP_NTZ"""
DAILY_SUMMARY_SCHEMA = """
    portfolio_summary_key BIGINT, client_key STRING, date_key INT, total_investment DOUBLE,
    portfolio_value_sar DOUBLE, total_fees DECIMAL(38,4), daily_return DOUBLE, pnl_sar DOUBLE,
    currency_exposure_sar DOUBLE"""
SCHEMAS = {
    "fact_holdings": HOLDINGS_SCHEMA,
    "fact_market_prices": MARKET_PRICES_SCHEMA,
    "fact_daily_portfolio_summary": DAILY_SUMMARY_SCHEMA,
}
PARTITIONING = Partitioning.by_week(DATE_FROM_KEY_SQL)

CLIENT_DAY_KEYS = ("client_key", "date_key")
TOTAL_COLUMNS = ("exact_investment", "exact_value", "total_fees")

_ASSET_AND_CURRENCY_KEYS = (
    "md5(ticker) AS asset_key",
    "md5(currency_code) AS currency_key",
)
# Maximum number of assets and price rows to broadcast. Trades in other assets use a shuffle join.
_BROADCAST_ASSETS = 5_000
_BROADCAST_PRICES = 200_000


def published(rows: DataFrame, schema: str) -> DataFrame:
    """Select only the schema's columns, in schema order."""
    return rows.selectExpr(*StructType.fromDDL(schema).names)


def signed_amount_sql(amount: str) -> str:
    """Return SQL for an amount that is unchanged for buys, negated for sells and otherwise null."""
    # Spark's unary minus keeps only 34 digits of a decimal; subtraction preserves full precision.
    return f"CASE transaction_type WHEN '{BUY}' THEN {amount} WHEN '{SELL}' THEN 0 - {amount} END"


def with_trade_amounts(ledger: DataFrame) -> DataFrame:
    """Add ``signed_quantity`` and ``transaction_value``. The value is not negated for sells."""
    return ledger.selectExpr(
        "*",
        f"{signed_amount_sql('quantity')} AS signed_quantity",
        "double(quantity) * double(price) AS transaction_value",
    )


def convert_to_sar(amount: str) -> Column:
    """Convert an amount to SAR using the row's exchange rate."""
    return expr(f"double({amount}) * exchange_rate")


def with_trade_value_sar(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``value_sar`` to each staged ledger row, using the latest rate as of its trade date."""
    with_rates_df = with_sar_rate(with_trade_amounts(ledger), rates, "transaction_date")
    return with_rates_df.withColumn("value_sar", convert_to_sar("transaction_value"))


def with_holding_keys(trades: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the dimension keys. Only the client can be unknown, so only its key needs a lookup."""
    keyed_df = lookup_join(
        trades, clients.select("client_id", "client_key"), ["client_id"]
    )
    return with_derived_keys(keyed_df)


def find_unregistered_clients(trades: DataFrame, clients: DataFrame) -> DataFrame:
    """Eagerly find client IDs that appear in trades but are missing from the client dimension."""
    client_ids = trades.select("client_id").dropna().distinct()
    return materialize_sized(client_ids.join(clients, "client_id", "left_anti"))


def with_client_key(rows: DataFrame, unregistered_df: DataFrame) -> DataFrame:
    """Add ``client_key``, which is null for IDs returned by :func:`find_unregistered_clients`.

    Those IDs can still be broadcast when the full dimension is too large, which avoids a shuffle.
    """
    flagged_df = lookup_join(
        rows, unregistered_df.withColumn("_unregistered", lit(True)), ["client_id"]
    )
    client_key = when(col("_unregistered").isNull(), md5("client_id"))
    return flagged_df.withColumn("client_key", client_key).drop("_unregistered")


def with_derived_keys(trades: DataFrame) -> DataFrame:
    """Add the surrogate keys that need no lookup, which is all of them except ``client_key``."""
    return trades.selectExpr(
        "*", "md5(transaction_id) AS holding_key", *_ASSET_AND_CURRENCY_KEYS
    ).withColumn("date_key", date_key("transaction_date"))


def build_market_quotes(
    equity_prices: DataFrame, metals: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one price per ticker, ``full_date`` and source in USD and SAR, with surrogate keys."""
    closes = keep(equity_prices, all_not_null("trade_date")).selectExpr(
        "ticker",
        "trade_date AS full_date",
        "close_price AS price",
        "loaded_at",
        f"'{EQUITY_SOURCE}' AS source_name",
    )
    quotes = closes.unionByName(_daily_metal_prices(metals))
    return (
        with_sar_rate(
            quotes.withColumn("currency_code", lit(QUOTE_CURRENCY)), rates, "full_date"
        )
        .selectExpr("*", "md5(source_name) AS source_key", *_ASSET_AND_CURRENCY_KEYS)
        .withColumns(
            {"price_sar": convert_to_sar("price"), "date_key": date_key("full_date")}
        )
        .withColumn(
            "market_price_key", composite_key("asset_key", "date_key", "source_key")
        )
    )


def _daily_metal_prices(metals: DataFrame) -> DataFrame:
    """Unpivot the four price columns and keep the most recently loaded quote per metal and day."""
    price_exprs = [f"double({column}) AS {ticker}" for ticker, column in METALS.items()]
    quotes = (
        keep(metals, expr("success AND api_timestamp IS NOT NULL"))
        .selectExpr(
            "api_timestamp",
            "loaded_at",
            "date(api_timestamp) AS full_date",
            *price_exprs,
        )
        .unpivot(["api_timestamp", "loaded_at", "full_date"], None, "ticker", "price")
        .filter("price IS NOT NULL")
    )
    return latest(
        quotes, ["ticker", "full_date"], ["loaded_at", "api_timestamp"]
    ).selectExpr(
        "ticker", "full_date", "price", "loaded_at", f"'{METAL_SOURCE}' AS source_name"
    )


def with_market_price(
    trades: DataFrame,
    quotes: DataFrame,
    asset_col: str = "ticker",
    horizon: date | None = None,
) -> DataFrame:
    """Add ``price_sar`` and ``price_date`` from the asset's latest quote as of the trade date.

    A null price in that quote does not fall back to an older one. If both feeds quote an asset on
    the same date, the metals feed takes precedence. Passing the last quote date as ``horizon``
    reduces the size of the join.
    """
    price_history = quotes.selectExpr(
        asset_col,
        "full_date AS price_date",
        "price_sar",
        f"source_key = md5('{METAL_SOURCE}') AS _preferred",
    )
    priced_df = asof_join(
        trades,
        price_history,
        [asset_col],
        "transaction_date",
        "price_date",
        ["_preferred"],
        horizon,
    )
    return priced_df.drop("_preferred")


def aggregate_client_days(
    trades: DataFrame,
    quotes: DataFrame,
    clients: DataFrame,
    horizon: date | None = None,
) -> DataFrame:
    """Sum cost, market value and fees per client and day. Totals are additive across batches.

    Client keys are joined after aggregation, so the ledger itself is never shuffled by client.
    """
    totals_by_id = _totals(
        _with_market_value(trades, quotes, "ticker", horizon), "client_id"
    )
    keyed_df = lookup_join(
        totals_by_id, clients.select("client_id", "client_key"), ["client_id"]
    )
    keyed_df = keyed_df.withColumn("date_key", date_key("transaction_date"))
    return keyed_df.groupBy(*CLIENT_DAY_KEYS).agg(
        *(amount_sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def find_hot_assets(
    holdings: DataFrame, prices: DataFrame, horizon: date | None = None
) -> DataFrame:
    """Eagerly find the most traded assets whose combined price rows fit the broadcast limit."""
    trades = holdings.selectExpr("asset_key", "1 AS trade")
    quotes = prices.select("asset_key", date_from_key().alias("day"))
    end_date = date_literal(horizon or date.today())
    # The as-of join adds up to one copy of a price for each week.
    num_weeks = greatest(datediff(end_date, F.min("day")), lit(0)) / 7
    asset_counts = (
        packed(union_all([trades, quotes]), "asset_key")
        .groupBy("asset_key")
        .agg(count("trade").alias("trades"), (count("day") + num_weeks).alias("prices"))
    )
    sort_cols = desc("trades"), "asset_key"
    ranked_df = (
        asset_counts.filter("trades > 0").orderBy(*sort_cols).limit(_BROADCAST_ASSETS)
    )
    cumulative_df = ranked_df.withColumn(
        "prices", F.sum("prices").over(Window.orderBy(*sort_cols))
    )
    hot_assets = cumulative_df.filter(col("prices") <= _BROADCAST_PRICES).select(
        "asset_key"
    )
    return materialize_sized(unpack_keys(hot_assets, "asset_key"))


def aggregate_client_days_from_facts(
    holdings: DataFrame,
    prices: DataFrame,
    horizon: date | None = None,
    hot_assets: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`aggregate_client_days` from published facts, which have surrogate keys only.

    Trades in ``hot_assets`` (see :func:`find_hot_assets`) are priced with a broadcast join and the
    rest with a shuffle join. This scans both facts twice; any set of assets gives the same result.
    """
    trades = packed(holdings, "asset_key", "client_key").withColumn(
        "transaction_date", date_from_key()
    )
    quotes = packed(prices, "asset_key").withColumn("full_date", date_from_key())

    def filter_by_hot_assets(join_type: str) -> list[DataFrame]:
        hot_keys = broadcast(packed(hot_assets, "asset_key"))
        return [df.join(hot_keys, "asset_key", join_type) for df in (trades, quotes)]

    def price_trades(
        rows: DataFrame, price_history: DataFrame, join_hint: str
    ) -> DataFrame:
        return _with_market_value(
            rows, price_history.hint(join_hint), "asset_key", horizon
        )

    # A shuffle hash join avoids sorting the trades, which would spill to disk.
    if hot_assets is None:
        priced_df = price_trades(trades, quotes, "shuffle_hash")
    else:
        cold_trades = price_trades(*filter_by_hot_assets("left_anti"), "shuffle_hash")
        priced_df = price_trades(
            *filter_by_hot_assets("left_semi"), "broadcast"
        ).unionByName(cold_trades)
    totals = _totals(priced_df, "client_key")
    totals = unpack_keys(totals, "client_key").withColumn(
        "date_key", date_key("transaction_date")
    )
    return totals.select(*CLIENT_DAY_KEYS, *TOTAL_COLUMNS)


def _with_market_value(
    trades: DataFrame, quotes: DataFrame, asset_col: str, horizon: date | None
) -> DataFrame:
    trades = trades.selectExpr("*", "double(quantity) AS units")
    priced_df = with_market_price(trades, quotes, asset_col, horizon)
    return priced_df.selectExpr("*", "units * coalesce(price_sar, 0) AS market_value")


def _totals(priced_df: DataFrame, client: str) -> DataFrame:
    return priced_df.groupBy(client, "transaction_date").agg(
        F.sum("value_sar").alias("exact_investment"),
        F.sum("market_value").alias("exact_value"),
        amount_sum("fees").alias("total_fees"),
    )


def client_history_window() -> WindowSpec:
    """Return a date-ordered window per client, with one row per day regardless of trade volume."""
    return Window.partitionBy("client_key").orderBy(asc_nulls_last("date_key"))


def build_daily_summary(totals: DataFrame) -> DataFrame:
    """Add the reporting metrics to the output of :func:`aggregate_client_days`.

    Value and investment cover only that day's trades, both buys and sells. The daily return is the
    relative change in value from the client's previous trading day.
    """
    return build_daily_summary_from_packed(packed(totals, "client_key"))


def build_daily_summary_from_packed(totals: DataFrame) -> DataFrame:
    """Compute :func:`build_daily_summary` for totals whose ``client_key`` is already packed."""
    value = col("exact_value")
    previous_value = lag(value).over(client_history_window())
    returns_df = totals.withColumn(
        "daily_return", relative_change(value, previous_value)
    )
    return unpack_keys(returns_df, "client_key").withColumns(
        {
            "portfolio_summary_key": numeric_key(*CLIENT_DAY_KEYS),
            "total_investment": round_half_up("exact_investment", 4),
            "portfolio_value_sar": round_half_up("exact_value", 4),
            "daily_return": round_half_up("coalesce(daily_return, 0)", 6),
            "pnl_sar": round_half_up("exact_value - exact_investment", 4),
            "currency_exposure_sar": round_half_up("exact_value", 4),
        }
    )
