"""Per-portfolio fee schedules, estimated from the fees charged.

Fees follow a power law in the trade value, so each schedule is a log-log linear regression.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from foliomart.domain import BUY, SELL
from foliomart.functions.arithmetic import has_multiple_values
from foliomart.models.facts import convert_to_sar
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import all_not_null
from foliomart.operators.scratch import materialize, materialize_sized

MIN_TRADES = 30


def with_log_amounts(trades: DataFrame) -> DataFrame:
    """Add ``log_value`` and ``log_fee`` in SAR; null except for positive BUY or SELL amounts."""
    is_trade = col("transaction_type").isin(BUY, SELL)
    return trades.withColumns(
        {
            "log_value": when(is_trade, F.log("value_sar")),
            "log_fee": when(is_trade, F.log(convert_to_sar("fees"))),
        }
    )


def _filter_trades_with_fees(trades: DataFrame) -> DataFrame:
    return trades.filter(all_not_null("portfolio_id", "log_value", "log_fee"))


def fit_fee_schedules(trades: DataFrame) -> DataFrame:
    """Fit an OLS line per portfolio to the output of :func:`with_log_amounts`, where possible."""
    slope = regr_slope("log_fee", "log_value")
    residual_variance = var_pop("log_fee") - slope * covar_pop("log_fee", "log_value")
    return (
        _filter_trades_with_fees(trades)
        .groupBy("portfolio_id")
        .agg(
            regr_intercept("log_fee", "log_value").alias("intercept"),
            slope.alias("slope"),
            residual_variance.alias("fee_variance"),
            (has_multiple_values("log_value") & (count("*") >= MIN_TRADES)).alias(
                "is_fitted"
            ),
        )
        .filter("is_fitted")
        .drop("is_fitted")
    )


def fee_residual() -> Column:
    """Return the log ratio of the actual fee to the fee predicted by the row's schedule."""
    return col("log_fee") - col("intercept") - col("slope") * col("log_value")


def build_fee_schedule_report(
    trades: DataFrame, outlier_factor: float = 3.0
) -> DataFrame:
    """Report each schedule, its RMSE and the number of fees off by more than ``outlier_factor``."""
    trades = materialize(
        with_log_amounts(trades).select("portfolio_id", "log_value", "log_fee")
    )
    schedules = materialize_sized(fit_fee_schedules(trades))
    return (
        lookup_join(_filter_trades_with_fees(trades), schedules, ["portfolio_id"])
        .filter(all_not_null("slope"))
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("trades"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            sqrt(avg(fee_residual() ** 2)).alias("rmse"),
            count_if(F.abs(fee_residual()) > log(outlier_factor)).alias("outliers"),
        )
    )
