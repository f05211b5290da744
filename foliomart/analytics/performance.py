"""Returns and risk of each client's portfolio."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log,
    map_from_entries,
    map_keys,
    signum,
    struct,
    trunc,
    try_divide,
    when,
)

from foliomart.analytics.positions import position_spans, filter_position_trades
from foliomart.analytics.prices import latest_prices
from foliomart.analytics.valuation import (
    market_value,
    explode_daily_holdings,
    signed_cost,
)
from foliomart.functions.times import date_literal
from foliomart.operators.joins import lookup_join
from foliomart.operators.parallelism import cluster_by
from foliomart.operators.rows import all_not_null, keep
from foliomart.operators.scratch import materialize, materialize_sized

# Search interval for the money-weighted return; 38 bisection steps narrow it to 4e-11.
LOWEST_RETURN, HIGHEST_RETURN = -0.99, 10.0
_BISECTION_ITERATIONS = 38


def time_weighted_returns(
    trades: DataFrame, closes: DataFrame, valuation_date: date | None
) -> DataFrame:
    """Compute each client's compounded daily return and max drawdown on long, priced holdings."""
    last_day = date_literal(valuation_date)
    long_spans = position_spans(trades, last_day).filter("quantity > 0")
    growth_factor = F.sum(col("quantity") * col("next_price")) / F.sum(
        market_value("quantity")
    )
    cumulative_window = Window.partitionBy("client_id").orderBy("full_date")
    return (
        explode_daily_holdings(long_spans, closes, last_day)
        .filter("price_sar > 0 AND next_price > 0")
        .groupBy("client_id", "full_date")
        .agg(log(growth_factor).alias("growth"))
        .withColumn("log_index", F.sum("growth").over(cumulative_window))
        .withColumn(
            "log_peak", greatest(F.max("log_index").over(cumulative_window), lit(0.0))
        )
        .groupBy("client_id")
        .agg(
            count("*").alias("measured_days"),
            expm1(F.sum("growth")).alias("total_return"),
            (0 - expm1(F.min(col("log_index") - col("log_peak")))).alias(
                "max_drawdown"
            ),
        )
    )


def money_weighted_returns(
    trades: DataFrame, closes: DataFrame, valuation_date: date | None
) -> DataFrame:
    """Solve for the whole-period rate that compounds each client's cash flows to the final value.

    Cash flows are netted per day, so the equation has one term per day the client traded.
    """
    priced_trades = lookup_join(
        filter_position_trades(trades),
        materialize_sized(latest_prices(closes)),
        ["ticker"],
    )
    age = datediff(date_literal(valuation_date), "transaction_date")
    client_flows = (
        keep(priced_trades, all_not_null("value_sar", "price_sar"))
        .groupBy("client_id", age.alias("age"))
        .agg(
            F.sum(signed_cost() * col("exchange_rate")).alias("flow"),
            F.sum(market_value("signed_quantity")).alias("value"),
        )
        .groupBy("client_id")
        .agg(
            F.max("age").alias("period_days"),
            F.sum("flow").alias("net_flow_sar"),
            F.sum("value").alias("final_value_sar"),
            collect_list(struct("age", "flow")).alias("flows"),
        )
    )
    low_sign = signum(_future_value_residual(lit(LOWEST_RETURN)))
    high_sign = signum(_future_value_residual(lit(HIGHEST_RETURN)))
    return (
        client_flows.withColumn("low_sign", low_sign)
        .withColumn("solved", (col("low_sign") * high_sign).eqNullSafe(-1))
        .withColumn("period_return", when(col("solved"), _bisect(col("low_sign"))))
        .drop("flows", "low_sign")
    )


def _future_value_residual(rate: Column) -> Column:
    """Return the flows' future value at ``rate`` minus the final value; null for a 0-day period."""

    def add_future_value(acc: Column, entry: Column) -> Column:
        return acc + entry.flow * F.pow(1 + rate, try_divide(entry.age, "period_days"))

    return aggregate("flows", -col("final_value_sar"), add_future_value)


def _bisect(low_sign: Column) -> Column:
    """Find the residual's root by bisection, starting from the midpoint of the search interval."""
    width = HIGHEST_RETURN - LOWEST_RETURN
    steps = lit([width / 2**power for power in range(2, _BISECTION_ITERATIONS + 1)])

    def refine_rate(rate: Column, step: Column) -> Column:
        return rate + step * low_sign * signum(_future_value_residual(rate))

    return aggregate(steps, lit(LOWEST_RETURN + width / 2), refine_rate)


def value_at_risk(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute 95% VaR and expected shortfall of current holdings by historical simulation."""
    month = trunc("full_date", "month").alias("month")
    returns_by_date = map_from_entries(
        collect_list(struct("full_date", "daily_return"))
    )
    returns_by_month = materialize(
        returns.groupBy("ticker", month).agg(returns_by_date.alias("returns"))
    )
    num_scenarios = (
        returns_by_month.select(explode(map_keys("returns"))).distinct().count()
    )
    tail_size = ceil(num_scenarios / 20)
    holdings = materialize(holdings.filter(lit(num_scenarios > 0)))

    # Shuffle each month of returns as one map, then explode it in the task that sums by client.
    exposures = holdings.join(returns_by_month, "ticker").select(
        "client_id", "month", "value_sar", "returns"
    )
    losses = (
        cluster_by(exposures, "client_id", "month")
        .select(
            "client_id", "value_sar", explode("returns").alias("day", "daily_return")
        )
        .groupBy("client_id", "day")
        .agg((0 - F.sum(col("value_sar") * col("daily_return"))).alias("loss"))
    )

    # Days with no return for any of a client's assets have no row and rank between losses and gains.
    client_window = Window.partitionBy("client_id")
    loss = col("loss")
    loss_rank = col("place")
    missing_days = num_scenarios - count("*").over(client_window)
    row_number = F.row_number().over(client_window.orderBy(loss.desc()))
    tail_risk = (
        losses.withColumn(
            "place", row_number + when(loss < 0, missing_days).otherwise(0)
        )
        .filter(loss_rank <= tail_size)
        .groupBy("client_id")
        .agg(
            F.max(when(loss_rank == tail_size, loss)).alias("var_95_sar"),
            (F.sum(loss) / tail_size).alias("expected_shortfall_sar"),
        )
    )
    market_values = holdings.groupBy("client_id").agg(
        lit(num_scenarios).cast("long").alias("scenarios"),
        F.sum("value_sar").alias("market_value_sar"),
    )
    return market_values.join(tail_risk, "client_id", "left").fillna(0.0)
