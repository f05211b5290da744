"""Client positions, aggregated across portfolios and currencies. A position may be short."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, lead

from foliomart.domain import BUY, SELL
from foliomart.functions.arithmetic import amount_sum
from foliomart.operators.rows import all_not_null, keep

POSITION = ("client_id", "ticker")


def filter_position_trades(trades: DataFrame) -> DataFrame:
    """Keep BUY and SELL trades with a non-null client, ticker, date and quantity."""
    position_trades = trades.filter(
        all_not_null(*POSITION) & col("transaction_type").isin(BUY, SELL)
    )
    return keep(position_trades, all_not_null("transaction_date", "quantity"))


def running_positions(trades: DataFrame) -> DataFrame:
    """Return each position's net change and running balance for every day it was traded.

    Trades are netted per day first, so the window holds one row per day rather than per trade.
    """
    cumulative_window = Window.partitionBy(*POSITION).orderBy("transaction_date")
    return (
        filter_position_trades(trades)
        .groupBy(*POSITION, "transaction_date")
        .agg(amount_sum("signed_quantity").alias("net_quantity"))
        .withColumn(
            "cumulative_quantity", amount_sum("net_quantity").over(cumulative_window)
        )
    )


def final_positions(trades: DataFrame) -> DataFrame:
    """Return each position's ``net_quantity`` after all trades."""
    by_position = filter_position_trades(trades).groupBy(*POSITION)
    return by_position.agg(amount_sum("signed_quantity").alias("net_quantity"))


def position_spans(trades: DataFrame, last_day: Column) -> DataFrame:
    """Return the date ranges (``first_day`` to ``last_day``) over which ``quantity`` is constant.

    The ranges cover every day from a position's first trade onward, including days it is 0.
    """
    position_window = Window.partitionBy(*POSITION).orderBy("transaction_date")
    span_end = date_sub(lead("transaction_date").over(position_window), 1)
    return running_positions(trades).select(
        *POSITION,
        col("cumulative_quantity").cast("double").alias("quantity"),
        col("transaction_date").alias("first_day"),
        coalesce(span_end, last_day).alias("last_day"),
    )
