"""Anomaly scoring to prioritize trades for manual review.

Every signal is a z-score of a trade against its peer group. To keep an outlier from masking itself
by skewing its own baseline, sizes and times use leave-one-out statistics and prices use quartiles.
The variance of a small group is shrunk towards a prior.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    sqrt,
    timestamp_diff,
    try_divide,
    when,
    zip_with,
)

from foliomart.analytics import fees
from foliomart.functions.arithmetic import or_zero
from foliomart.functions.times import batch_start
from foliomart.models import facts
from foliomart.operators.joins import lookup_join, with_totals
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.scratch import materialize_sized

# Trades scoring above this are flagged for review.
REVIEW_THRESHOLD = 5.0

_TRADE_COLUMNS = (
    "transaction_id",
    "client_id",
    "portfolio_id",
    "ticker",
    "transaction_type",
    "transaction_ts",
    "value_sar",
)
# Weight of the prior in every group profile, as a pseudo-count of trades.
_PRIOR_TRADES = 10
# Amounts are compared on a log scale. Prices typically deviate by 5%, and 1% is never anomalous.
_TYPICAL_PRICE_VARIANCE = 0.05**2
_MIN_VARIANCE = 0.01**2
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_TIME_BUCKET_HOURS = 3
_NUM_TIME_BUCKETS = 24 // _TIME_BUCKET_HOURS


def score_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per trade with six signals, their root sum of squares and the main signal.

    - ``client_size``, ``asset_size``: the value against the client's and the asset's other trades.
    - ``price``: the premium over the market close or, if there is none, the price against peers.
    - ``fee``: the fee against the portfolio's fee schedule.
    - ``hour``: how rarely the client trades at that time of day.
    - ``delay``: the lag between the trade's timestamp and the batch it was booked in.

    A signal is null when its inputs are missing.
    """
    features = materialize_sized(_build_features(trades, quotes))
    profiles = [
        features.groupBy("client_id").agg(
            _moments("client", "size"), _time_bucket_counts("client")
        ),
        features.groupBy("ticker").agg(
            _moments("asset", "size"), _quartiles("premium"), _quartiles("unit_price")
        ),
        fees.fit_fee_schedules(features),
        features.agg(
            _moments("all", "size"),
            _moments("all", "delay"),
            _time_bucket_counts("all"),
        ),
    ]
    *group_profiles, global_profile = run_concurrently(
        trades.sparkSession, materialize_sized, profiles
    )
    for profile in group_profiles:
        features = lookup_join(features, profile, profile.columns[:1])
    signals = {
        "client_size": _size_z_score("client"),
        "asset_size": _size_z_score("asset"),
        "price": coalesce(_price_z_score("premium"), _price_z_score("unit_price")),
        "fee": fees.fee_residual() / _floored_stddev(col("fee_variance")),
        "hour": _hour_rarity(),
        "delay": (col("delay") - _mean("all_delay"))
        / _floored_stddev(_variance("all_delay")),
    }
    scored = with_totals(features, global_profile, []).select(
        *_TRADE_COLUMNS,
        *(signal.alias(f"{name}_z") for name, signal in signals.items()),
    )
    return _with_anomaly_score(scored, list(signals))


def _build_features(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    log_price = log(facts.convert_to_sar("price"))
    log_close = log("price_sar")
    delay_hours = timestamp_diff("HOUR", "transaction_ts", batch_start())
    return fees.with_log_amounts(facts.with_market_price(trades, quotes)).select(
        *_TRADE_COLUMNS,
        "log_value",
        "log_fee",
        log(F.abs("value_sar")).alias("size"),
        (log_price - log_close).alias("premium"),
        when(log_close.isNull(), log_price).alias("unit_price"),
        log1p(F.abs(delay_hours)).alias("delay"),
        floor(hour("transaction_ts") / _TIME_BUCKET_HOURS).cast("int").alias("shift"),
    )


def _moments(group: str, feature: str) -> Column:
    """Aggregate the count, sum and sum of squares, which allow leave-one-out statistics."""
    sums = f"count({feature}) AS n, sum({feature}) AS total, sum({feature} * {feature}) AS squares"
    return expr(f"struct({sums}) AS {group}_{feature}")


def _quartiles(feature: str) -> Column:
    quartiles = f"percentile_approx({feature}, array(0.25, 0.5, 0.75), 200)"
    return expr(
        f"struct(count({feature}) AS n, {quartiles} AS quartiles) AS asset_{feature}"
    )


def _time_bucket_counts(group: str) -> Column:
    counts = ", ".join(
        f"count_if(shift = {bucket})" for bucket in range(_NUM_TIME_BUCKETS)
    )
    return expr(f"struct(count(shift) AS n, array({counts}) AS each) AS {group}_shifts")


def _mean(moments_col: str) -> Column:
    return try_divide(f"{moments_col}.total", f"{moments_col}.n")


def _variance(moments_col: str) -> Column:
    return (
        try_divide(f"{moments_col}.squares", f"{moments_col}.n")
        - _mean(moments_col) ** 2
    )


def _floored_stddev(variance: Column) -> Column:
    return sqrt(greatest(variance, lit(_MIN_VARIANCE)))


def _size_z_score(group: str) -> Column:
    size = col("size")
    moments = col(f"{group}_size")
    peer_count = moments.n - 1
    peer_sum = moments.total - size
    sum_sq_dev = (
        moments.squares - size**2 - or_zero(try_divide(peer_sum**2, peer_count))
    )
    mean = (peer_sum + _mean("all_size")) / (peer_count + 1)
    variance = (sum_sq_dev + _PRIOR_TRADES * _variance("all_size")) / (
        peer_count + _PRIOR_TRADES
    )
    return (size - mean) / _floored_stddev(variance)


def _price_z_score(feature: str) -> Column:
    profile = col(f"asset_{feature}")
    q1, median, q3 = (profile.quartiles[index] for index in range(3))
    sum_sq_dev = profile.n * ((q3 - q1) / _IQR_PER_STDDEV) ** 2
    variance = (sum_sq_dev + _PRIOR_TRADES * _TYPICAL_PRICE_VARIANCE) / (
        profile.n + _PRIOR_TRADES
    )
    return (col(feature) - median) / _floored_stddev(variance)


def _hour_rarity() -> Column:
    """Score how rare the trade's time bucket is relative to the client's most frequent one.

    The frequency ratio is converted to the z-score at which a normal density has dropped from its
    peak by the same ratio.
    """

    def smooth_count(client_count: Column, global_count: Column) -> Column:
        return client_count + _PRIOR_TRADES * try_divide(global_count, "all_shifts.n")

    counts = zip_with("client_shifts.each", "all_shifts.each", smooth_count)
    peer_count = get(counts, "shift") - 1
    return sqrt(2 * log(try_divide(array_max(counts), peer_count)))


def _with_anomaly_score(scored: DataFrame, signal_names: Sequence[str]) -> DataFrame:
    abs_z_scores = {name: F.abs(f"{name}_z") for name in signal_names}
    # The two size signals are highly correlated, so only the larger one counts.
    abs_z_scores["size"] = greatest(
        abs_z_scores.pop("client_size"), abs_z_scores.pop("asset_size")
    )
    max_abs_z = greatest(*abs_z_scores.values())
    main_signal_cases = [
        when(abs_z == max_abs_z, name) for name, abs_z in abs_z_scores.items()
    ]
    score = sqrt(sum(or_zero(abs_z**2) for abs_z in abs_z_scores.values()))
    return scored.withColumns(
        {
            "anomaly_score": score,
            "main_signal": coalesce(*main_signal_cases),
            "needs_review": score > REVIEW_THRESHOLD,
        }
    )
