"""Current, daily and month-end valuation of holdings at market prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from foliomart.analytics.positions import (
    POSITION,
    final_positions,
    position_spans,
    filter_position_trades,
)
from foliomart.analytics.prices import latest_prices
from foliomart.domain import BUY, SELL
from foliomart.functions.arithmetic import amount_sum, or_zero
from foliomart.functions.times import date_literal
from foliomart.models.facts import convert_to_sar
from foliomart.operators.joins import asof_join, lookup_join
from foliomart.operators.parallelism import cluster_by
from foliomart.operators.rows import all_not_null, keep
from foliomart.operators.scratch import materialize

STATEMENTS_SCHEMA = """
    client_id STRING, month DATE, opening_value_sar DOUBLE, bought_sar DOUBLE, sold_sar DOUBLE,
    fees_sar DOUBLE, closing_value_sar DOUBLE, trades BIGINT, unvalued_trades BIGINT"""

_DATE_BUCKET_DAYS = 32


def market_value(quantity_column: str) -> Column:
    """Multiply the quantity column by the row's ``price_sar``."""
    return col(quantity_column).cast("double") * col("price_sar")


def signed_cost() -> Column:
    """Return a trade's cost in its own currency, excluding fees; negative for a sale."""
    return col("signed_quantity").cast("double") * col("price").cast("double")


def asset_holdings(
    trades: DataFrame, closes: DataFrame, valuation_date: date | None
) -> DataFrame:
    """Value each asset's non-zero net quantity across all clients at its latest closing price."""
    holdings = (
        keep(trades, all_not_null("ticker", "transaction_date", "signed_quantity"))
        .groupBy("ticker")
        .agg(amount_sum("signed_quantity").alias("net_quantity"))
        .filter("net_quantity != 0")
        .select(
            "ticker",
            date_literal(valuation_date).alias("valuation_date"),
            "net_quantity",
        )
    )
    priced_holdings = lookup_join(holdings, latest_prices(closes), ["ticker"])
    return priced_holdings.withColumn("value_sar", market_value("net_quantity"))


def client_holdings(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Return open positions with ``value_sar`` for assets whose latest close is positive."""
    open_positions = final_positions(trades).filter("net_quantity != 0")
    return (
        lookup_join(open_positions, latest_prices(closes), ["ticker"])
        .filter("price_sar > 0")
        .select(
            *POSITION, "net_quantity", market_value("net_quantity").alias("value_sar")
        )
    )


def top_holdings(holdings: DataFrame, top_n: int) -> DataFrame:
    """Return each client's ``top_n`` largest long positions and their share of total long value."""
    long_positions = materialize(holdings.filter("net_quantity > 0"))
    totals = long_positions.groupBy("client_id").agg(F.sum("value_sar").alias("total"))
    rank_window = Window.partitionBy("client_id").orderBy(desc("value_sar"), "ticker")
    # Computing totals outside the window lets each task shuffle only its top rows per client.
    top_positions = long_positions.withColumn(
        "holding_rank", row_number().over(rank_window)
    ).filter(col("holding_rank") <= top_n)
    return lookup_join(top_positions, totals, ["client_id"]).select(
        "client_id",
        "holding_rank",
        "ticker",
        "net_quantity",
        "value_sar",
        try_divide("value_sar", "total").alias("weight"),
    )


def currency_pnl(trades: DataFrame, closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute P&L to date per client and currency, split into FX and price effects."""
    group_keys = ["client_id", "currency_code"]
    positions = (
        keep(filter_position_trades(trades), all_not_null("value_sar"))
        .groupBy(*group_keys, "ticker")
        .agg(
            count("*").alias("trades"),
            amount_sum("signed_quantity").alias("quantity"),
            F.sum(signed_cost()).alias("cost"),
            F.sum(signed_cost() * col("exchange_rate")).alias("exposure_sar"),
        )
    )
    currency_totals = (
        lookup_join(positions, latest_prices(closes), ["ticker"])
        .filter(all_not_null("price_sar"))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("trades", "cost", "exposure_sar")),
            F.sum(market_value("quantity")).alias("market_value_sar"),
        )
    )
    latest_rates = rates.groupBy("currency_code").agg(
        max_by("rate_to_sar", "rate_date").alias("rate")
    )
    pnl = col("market_value_sar") - col("exposure_sar")
    fx_effect = col("cost") * col("rate") - col("exposure_sar")
    pnl_columns = {
        "pnl_sar": pnl,
        "fx_effect_sar": fx_effect,
        "price_effect_sar": pnl - fx_effect,
    }
    return (
        lookup_join(currency_totals, latest_rates, ["currency_code"])
        .withColumns(pnl_columns)
        .drop("cost", "rate")
    )


def explode_daily_holdings(
    spans: DataFrame, closes: DataFrame, end_date: Column
) -> DataFrame:
    """Return a row per span and ``full_date`` with ``quantity``, ``price_sar`` and ``next_price``.

    Exploding multiplies the row count by the number of days held, so it is done last. Spans are
    first joined to prices by date bucket, then repartitioned by client and bucket. A downstream
    aggregation by client and day reduces the rows again before the next shuffle.
    """
    bucket_start = col("page") * _DATE_BUCKET_DAYS
    bucketed_spans = (
        spans.withColumn(
            "page",
            explode(sequence(_date_bucket("first_day"), _date_bucket("last_day"))),
        )
        .withColumn("start", greatest(unix_date("first_day"), bucket_start))
        .withColumn(
            "end", least(unix_date("last_day"), bucket_start + _DATE_BUCKET_DAYS - 1)
        )
    )
    start = col("start")
    end = col("end")
    offset = col("offset")
    priced_spans = lookup_join(
        bucketed_spans, _build_price_buckets(closes, end_date), ["ticker", "page"]
    ).select(
        "client_id",
        "page",
        "quantity",
        start,
        end,
        F.slice("prices", start - bucket_start + 1, end - start + 2).alias("prices"),
    )
    return (
        cluster_by(priced_spans, "client_id", "page")
        .withColumn("offset", explode(sequence(lit(0), end - start)))
        .select(
            "client_id",
            date_from_unix_date(start + offset).alias("full_date"),
            "quantity",
            get("prices", offset).alias("price_sar"),
            get("prices", offset + 1).alias("next_price"),
        )
    )


def _date_bucket(date_column: Column | str) -> Column:
    return floor(unix_date(date_column) / _DATE_BUCKET_DAYS).cast("int")


def _build_price_buckets(closes: DataFrame, end_date: Column) -> DataFrame:
    """Collect forward-filled daily ``prices`` per ticker and date bucket, plus the next day's."""
    ticker_window = Window.partitionBy("ticker").orderBy("full_date")
    valid_until = coalesce(date_sub(lead("full_date").over(ticker_window), 1), end_date)
    date_buckets = sequence(_date_bucket(date_sub("day", 1)), _date_bucket("day"))
    offset = unix_date("day") - col("page") * _DATE_BUCKET_DAYS
    null_padding = array_repeat(lit(None).cast("double"), F.min(offset))
    ordered_prices = sort_array(collect_list(struct("day", "price_sar"))).price_sar
    return (
        closes.withColumn("until", valid_until)
        .withColumn("day", explode(sequence("full_date", "until")))
        .withColumn("page", explode(date_buckets))
        .groupBy("ticker", "page")
        .agg(concat(null_padding, ordered_prices).alias("prices"))
    )


def mark_to_market(
    trades: DataFrame, closes: DataFrame, valuation_date: date | None
) -> DataFrame:
    """Value each client's holdings per calendar day, from first trade to the valuation date."""
    end_date = date_literal(valuation_date)
    is_open = col("quantity") != 0
    return (
        explode_daily_holdings(position_spans(trades, end_date), closes, end_date)
        .groupBy("client_id", "full_date")
        .agg(
            count_if(is_open).alias("open_positions"),
            count_if(is_open & ~all_not_null("price_sar")).alias("unpriced_positions"),
            or_zero(F.sum(market_value("quantity"))).alias("market_value_sar"),
        )
    )


def monthly_statements(
    trades: DataFrame, closes: DataFrame, valuation_date: date | None
) -> DataFrame:
    """Compute opening and closing values, trade totals and fees per client and month.

    Only the last day of each month is valued. The current month ends on the valuation date.
    """
    transaction_type = col("transaction_type")
    trade_value = col("value_sar")
    trade_aggregates = {
        "bought_sar": F.sum(when(transaction_type == BUY, trade_value)),
        "sold_sar": F.sum(when(transaction_type == SELL, trade_value)),
        "fees_sar": F.sum(convert_to_sar("fees")),
        "trades": count("*"),
        "unvalued_trades": count_if(trade_value.isNull()),
    }
    monthly_activity = (
        filter_position_trades(trades)
        .groupBy(*POSITION, trunc("transaction_date", "month").alias("month"))
        .agg(
            amount_sum("signed_quantity").alias("change"),
            *(aggregate.alias(name) for name, aggregate in trade_aggregates.items()),
        )
    )
    monthly_positions = _forward_fill_months(
        monthly_activity, date_literal(valuation_date)
    )
    is_trade_month = col("idle_months") == 0
    previous_closing_value = lag("closing_value_sar").over(
        Window.partitionBy("client_id").orderBy("month")
    )
    return (
        asof_join(
            monthly_positions,
            closes,
            ["ticker"],
            "month_end",
            since="full_date",
            horizon=valuation_date,
        )
        .groupBy("client_id", "month")
        .agg(
            or_zero(F.sum(market_value("quantity"))).alias("closing_value_sar"),
            *(
                or_zero(F.sum(when(is_trade_month, col(name)))).alias(name)
                for name in trade_aggregates
            ),
        )
        .withColumn("opening_value_sar", or_zero(previous_closing_value))
    )


def _forward_fill_months(monthly_activity: DataFrame, end_date: Column) -> DataFrame:
    """Forward-fill each position's row and closing ``quantity`` into months without trades."""
    position_window = Window.partitionBy(*POSITION).orderBy("month")
    end_month_exclusive = add_months(trunc(end_date, "month"), 1)
    gap_months = (
        months_between(
            coalesce(lead("month").over(position_window), end_month_exclusive), "month"
        )
        - 1
    )
    return (
        monthly_activity.withColumns(
            {
                "quantity": amount_sum("change").over(position_window),
                "pause": gap_months,
            }
        )
        .withColumn("idle_months", explode(sequence(lit(0), col("pause").cast("int"))))
        .withColumn("month", add_months("month", "idle_months"))
        .withColumn("month_end", least(last_day("month"), end_date))
    )
