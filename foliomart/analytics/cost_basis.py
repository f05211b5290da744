"""FIFO and moving-average cost basis of positions, excluding fees.

Both methods are usually written as a loop over a position's trades. Here they are closed forms over
running totals, so that even a position holding most of the ledger is distributed over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    signum,
    try_add,
    when,
)

from foliomart.analytics.positions import POSITION, filter_position_trades
from foliomart.domain import BUY
from foliomart.functions.arithmetic import or_zero
from foliomart.models.facts import (
    convert_to_sar,
    signed_amount_sql,
    with_trade_value_sar,
)
from foliomart.operators.rows import all_not_null, keep
from foliomart.operators.sequences import LARGE_GROUP_ROWS, OrderedGroups


def _group_by_position() -> OrderedGroups:
    sort_keys = [
        "transaction_ts",
        asc_nulls_last("transaction_id"),
        "transaction_type",
        "unit_value",
    ]
    return OrderedGroups(POSITION, sort_keys)


def _is_purchase() -> Column:
    return col("transaction_type") == BUY


def lots(
    ledger: DataFrame,
    rates: DataFrame,
    limit: int = LARGE_GROUP_ROWS,
    blocks: int | None = None,
) -> DataFrame:
    """Return trades with a ``unit_value`` in SAR, splitting positions of over ``limit`` trades."""
    is_valid = (
        (col("quantity") > 0) & (col("price") > 0) & all_not_null("exchange_rate")
    )
    priced_trades = keep(
        filter_position_trades(with_trade_value_sar(ledger, rates)), is_valid
    ).select(
        *POSITION,
        "transaction_ts",
        "transaction_id",
        "transaction_type",
        convert_to_sar("price").alias("unit_value"),
        "quantity",
        lit(1).alias("trades"),
    )
    positions = _group_by_position()
    return positions.split(
        priced_trades, positions.large(ledger, limit), ["quantity", "trades"], blocks
    )


def fifo_pnl(ordered_lots: DataFrame) -> DataFrame:
    """Compute FIFO realized P&L and open cost, matching the nth unit sold to the nth unit bought.

    The matched quantity is the smaller of total bought and total sold. A lot's units are matched
    while the cumulative quantity on its side is within that total, so lots need not be paired.
    """
    is_buy = _is_purchase()
    quantity = col("quantity")
    quantity_by_side = {
        "bought": when(is_buy, quantity).otherwise(0),
        "sold": when(~is_buy, quantity).otherwise(0),
    }
    total_matched = least("bought_total", "sold_total")
    quantity_before = when(is_buy, col("bought_before")).otherwise(col("sold_before"))
    sign = when(is_buy, 1).otherwise(-1)

    def value_in_sar(units: Column) -> Column:
        return units.cast("double") * col("unit_value")

    matched = col("matched")
    proceeds = or_zero(F.sum(when(~is_buy, value_in_sar(matched))))
    cost = or_zero(F.sum(when(is_buy, value_in_sar(matched))))
    return (
        _group_by_position()
        .running_totals(ordered_lots, quantity_by_side)
        .withColumn(
            "matched",
            greatest(least(total_matched - quantity_before, quantity), lit(0)),
        )
        .groupBy(*POSITION)
        .agg(
            F.max(total_matched).alias("matched_quantity"),
            proceeds.alias("proceeds_sar"),
            cost.alias("cost_sar"),
            (proceeds - cost).alias("realized_pnl_sar"),
            F.max(col("bought_total") - col("sold_total")).alias("open_quantity"),
            F.sum(sign * value_in_sar(quantity - matched)).alias("open_cost_sar"),
        )
    )


def average_cost(ordered_lots: DataFrame) -> DataFrame:
    """Compute each position's moving-average cost after its last trade; null if it is closed.

    Each trade updates the cost to a weighted mean of the previous average and its own unit value.
    The previous average's weight depends only on quantities: 1 when the position is reduced, 0
    when it opens or changes sign, and old quantity / new quantity when it increases.
    """
    quantity_before = col("change_before")
    change = col("change")
    quantity_after = try_add(quantity_before, change)
    previous_weight = (
        when(signum(quantity_after) != signum(quantity_before), 0.0)
        .when(signum(change) != signum(quantity_before), 1.0)
        .otherwise(quantity_before.cast("double") / quantity_after.cast("double"))
    )
    positions = _group_by_position()
    recurrence_terms = (
        positions.running_totals(
            ordered_lots, {"change": expr(signed_amount_sql("quantity"))}
        )
        .withColumn("factor", previous_weight)
        .withColumn("addend", (1 - col("factor")) * col("unit_value"))
    )
    return positions.final_state(recurrence_terms, sums=["trades", "change"]).select(
        *POSITION,
        "trades",
        col("change").alias("open_quantity"),
        when(col("change") != 0, col("state")).alias("average_cost_sar"),
    )
