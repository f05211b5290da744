"""Seven-day forecast of traded volume per asset.

Most assets trade too rarely to estimate weekly seasonality or a trend, so both come from the market
as a whole. Each asset supplies its own level, an exponentially weighted mean in which days without
trades count as 0. The more trades an asset has, the more weight its own seasonality gets relative
to the market's.

All statistics are weighted sums over days with trades. Missing dates are never filled in and no
series is collected, so the forecast costs two aggregations.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from foliomart.functions.arithmetic import or_zero
from foliomart.functions.times import date_literal
from foliomart.operators.rows import all_not_null, keep, create_literal_df, union_all
from foliomart.operators.scratch import materialize

DAYS_PER_WEEK = 7
# Daily decay factors: a half-life of eight weeks for levels and one week for market growth.
_SLOW, _FAST = 0.5 ** (1 / 56), 0.5 ** (1 / 7)
_MIN_HISTORY_DAYS = 28
# At this many recent trades, an asset's own seasonality is weighted equally with the market's.
_CREDIBILITY_TRADES = 20_000
# Z-score for a two-sided 80% interval of a normal distribution.
_Z_80 = 1.2816


def daily_volumes(trades: DataFrame) -> DataFrame:
    """Aggregate ``volume`` in SAR and the number of ``trades`` per ticker and traded ``day``.

    ``is_past`` is true if any of the day's trades was loaded on or after that day. Otherwise the
    trades are incorrectly future-dated.
    """
    return (
        keep(trades, all_not_null("ticker", "value_sar"))
        .groupBy("ticker", col("transaction_date").alias("day"))
        .agg(
            F.sum(F.abs("value_sar")).alias("volume"),
            count("*").alias("trades"),
            expr("bool_or(transaction_date <= date(_loaded_at)) AS is_past"),
        )
    )


def forecast_week(volumes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Forecast each asset's volume, with an 80% interval, for the seven days after ``as_of``.

    ``as_of`` defaults to the latest past day with trades. Trades dated later are ignored.
    """
    volumes, origin = _filter_as_of(volumes, as_of)
    return _forecast(volumes, origin)


def backtest(volumes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Evaluate the forecast on the holdout week ending at ``as_of`` against a naive baseline.

    The baseline repeats the previous week. Assets first traded in the holdout are forecast as 0.
    """
    volumes, last_day = _filter_as_of(volumes, as_of)
    origin = last_day and last_day - timedelta(days=DAYS_PER_WEEK)
    age = datediff(date_literal(origin), "day")
    observed = union_all(
        [
            volumes.filter(age < 0).select(
                "ticker", "day", col("volume").alias("actual")
            ),
            volumes.filter(age.between(0, DAYS_PER_WEEK - 1)).select(
                "ticker",
                date_add("day", DAYS_PER_WEEK).alias("day"),
                col("volume").alias("naive"),
            ),
        ]
    )
    forecast = _forecast(volumes.filter(age >= 0), origin).withColumnRenamed(
        "forecast_date", "day"
    )
    value_cols = ("actual", "naive", "forecast_volume_sar", "low_sar", "high_sar")
    actual = col("actual")

    # A day with no row has zero actual and forecast volume: no error, and within the interval.
    def rmse(prediction_col: str) -> Column:
        return sqrt(F.sum((col(prediction_col) - actual) ** 2) / DAYS_PER_WEEK)

    days_out_of_range = count_if(~actual.between(col("low_sar"), col("high_sar")))
    return (
        union_all([observed, forecast])
        .groupBy("ticker", "day")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in value_cols))
        .groupBy("ticker")
        .agg(
            F.sum(actual).alias("actual_volume_sar"),
            F.sum("forecast_volume_sar").alias("forecast_volume_sar"),
            rmse("forecast_volume_sar").alias("rmse_sar"),
            rmse("naive").alias("naive_rmse_sar"),
            (DAYS_PER_WEEK - days_out_of_range).alias("days_in_range"),
        )
    )


def _filter_as_of(
    volumes: DataFrame, as_of: date | None
) -> tuple[DataFrame, date | None]:
    volumes = materialize(volumes)
    as_of = as_of or volumes.filter("is_past").agg(F.max("day")).first()[0]
    return volumes.filter(col("day") <= date_literal(as_of)), as_of


def _weekday_weight(decay: float) -> Column:
    """Sum the weights of all days up to age ``oldest`` on the same weekday as ``horizon``."""
    min_age = DAYS_PER_WEEK - col("horizon")
    num_days = floor((col("oldest") - min_age) / DAYS_PER_WEEK) + 1
    return (
        decay**min_age
        * (1 - decay ** (num_days * DAYS_PER_WEEK))
        / (1 - decay**DAYS_PER_WEEK)
    )


def _decayed_sum(value: Column, decay: float = _SLOW) -> Column:
    return or_zero(F.sum(value * decay ** col("age")))


def _asset_weekday_baselines(volumes: DataFrame, origin: date | None) -> DataFrame:
    """Return seven rows per ticker: each horizon's weekday baseline (``usual``) and ticker sums."""
    volume = col("volume")
    weekday_sums = [
        struct(
            lit(horizon).alias("horizon"),
            _decayed_sum(
                when((col("age") + horizon) % DAYS_PER_WEEK == 0, volume)
            ).alias("weekday_volume"),
        )
        for horizon in range(1, DAYS_PER_WEEK + 1)
    ]
    return (
        volumes.withColumn("age", datediff(date_literal(origin), "day"))
        .groupBy("ticker")
        .agg(
            F.max("age").alias("oldest"),
            _decayed_sum(volume).alias("volume"),
            _decayed_sum(volume, _FAST).alias("recent_volume"),
            _decayed_sum(volume * volume).alias("squares"),
            _decayed_sum(col("trades")).alias("trades"),
            array(*weekday_sums).alias("weekdays"),
        )
        .select("*", inline("weekdays"))
        .drop("weekdays")
        .withColumn("weight", _weekday_weight(_SLOW))
        .withColumn("usual", try_divide("weekday_volume", "weight"))
    )


def _market_weekday_baselines(asset_baselines: DataFrame) -> DataFrame:
    """Return the weekday baseline volume (``market``) and ``growth`` factor for each horizon.

    Newly listed assets are excluded, since their volume would be mistaken for market growth.
    If no asset has enough history, the baseline is flat.
    """
    weekday_totals = (
        asset_baselines.filter(col("oldest") >= _MIN_HISTORY_DAYS)
        .groupBy("horizon")
        .agg(
            F.sum("usual").alias("usual"),
            F.sum(col("usual") * _weekday_weight(_FAST)).alias("usually_recent"),
            F.sum("recent_volume").alias("recent"),
            F.max("oldest").alias("oldest"),
        )
        .collect()
    )
    if expected := sum(row.usually_recent for row in weekday_totals):
        rows = [
            (
                row.horizon,
                row.usual,
                _extrapolate_growth(row.recent / expected, row.oldest, row.horizon),
            )
            for row in weekday_totals
        ]
    else:
        rows = [(horizon, 1.0, 1.0) for horizon in range(1, DAYS_PER_WEEK + 1)]
    return create_literal_df(
        asset_baselines.sparkSession, rows, "horizon INT, market DOUBLE, growth DOUBLE"
    )


def _extrapolate_growth(recent_growth: float, max_age: int, horizon: int) -> float:
    """Extrapolate growth between the slow and fast means to the horizon, allowing for their lag."""
    ages = range(max_age + 1)
    slow_lag, fast_lag = (
        fmean(ages, [decay**age for age in ages]) for decay in (_SLOW, _FAST)
    )
    return recent_growth ** ((slow_lag + horizon) / (slow_lag - fast_lag))


def _forecast(volumes: DataFrame, origin: date | None) -> DataFrame:
    asset_baselines = materialize(_asset_weekday_baselines(volumes, origin))
    ticker_window = Window.partitionBy("ticker")
    weight = col("weight")
    market = col("market")
    share = col("share")
    exposure = F.sum(weight * market).over(ticker_window)

    market_estimate = share * market
    asset_estimate = coalesce("usual", market_estimate)
    credibility = col("trades") / (col("trades") + _CREDIBILITY_TRADES)
    expected = (
        credibility * asset_estimate + (1 - credibility) * market_estimate
    ) * col("growth")

    # Volume is a sum of independent trades, so its variance is proportional to its mean.
    residual_sum_sq = col("squares") - share * share * F.sum(
        weight * market * market
    ).over(ticker_window)
    dispersion = greatest(try_divide(residual_sum_sq, "volume"), lit(0.0))
    forecast = col("forecast_volume_sar")
    margin = _Z_80 * sqrt(col("dispersion") * forecast)
    return (
        asset_baselines.join(
            broadcast(_market_weekday_baselines(asset_baselines)), "horizon"
        )
        .withColumn("share", or_zero(try_divide("volume", exposure)))
        .withColumns({"forecast_volume_sar": expected, "dispersion": dispersion})
        .select(
            "ticker",
            date_add(date_literal(origin), "horizon").alias("forecast_date"),
            col("horizon").alias("days_ahead"),
            forecast,
            greatest(forecast - margin, lit(0.0)).alias("low_sar"),
            (forecast + margin).alias("high_sar"),
        )
    )
