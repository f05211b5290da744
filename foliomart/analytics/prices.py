"""Price series statistics. Each window partition holds only one ticker's daily rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    covar_samp,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    map_values,
    max_by,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from foliomart.functions.arithmetic import has_multiple_values
from foliomart.operators.joins import lookup_join
from foliomart.operators.scratch import materialize

MIN_COMMON_DAYS = 20


def closing_prices(quotes: DataFrame) -> DataFrame:
    """Average ``price_sar`` across sources per ticker and ``full_date``; null if all are null."""
    return quotes.groupBy("ticker", "full_date").agg(
        avg("price_sar").alias("price_sar")
    )


def latest_prices(closes: DataFrame) -> DataFrame:
    """Return each ticker's latest closing price, with no fallback to an older one if it is null."""
    return closes.groupBy("ticker").agg(
        F.max("full_date").alias("price_date"),
        max_by("price_sar", "full_date").alias("price_sar"),
    )


def price_statistics(closes: DataFrame, window: int = 20) -> DataFrame:
    """Compute return, drawdown and rolling ``window``-row mean and volatility of positive prices."""
    ticker_window = Window.partitionBy("ticker").orderBy("full_date")
    rolling_window = ticker_window.rowsBetween(1 - window, 0)
    price = col("price_sar")

    def over_full_window(column: str, statistic: Column) -> Column:
        return when(
            count(column).over(rolling_window) == window, statistic.over(rolling_window)
        )

    return (
        closes.filter(price > 0)
        .withColumn("daily_return", price / lag(price).over(ticker_window) - 1)
        .withColumns(
            {
                "moving_average": over_full_window("price_sar", avg(price)),
                "volatility": over_full_window(
                    "daily_return", stddev_samp("daily_return")
                ),
                "drawdown": 1 - price / F.max(price).over(ticker_window),
            }
        )
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's ``daily_return`` between consecutive positive prices."""
    return (
        price_statistics(closes).select("ticker", "full_date", "daily_return").dropna()
    )


def _correlation(x_col: str, y_col: str) -> Column:
    """Aggregate Pearson's r; null if either column is constant, where ``F.corr`` would raise."""
    stddev_product = stddev_samp(x_col) * stddev_samp(y_col)
    clamped = greatest(
        lit(-1.0), least(lit(1.0), covar_samp(x_col, y_col) / stddev_product)
    )
    return when(
        has_multiple_values(x_col) & has_multiple_values(y_col) & (stddev_product > 0),
        clamped,
    )


def market_beta(returns: DataFrame, benchmark: str) -> DataFrame:
    """Fit an OLS regression of each ticker's daily return on the benchmark's."""
    returns = materialize(returns)
    is_benchmark = col("ticker") == benchmark
    market_returns = returns.filter(is_benchmark).select(
        "full_date", col("daily_return").alias("market")
    )
    # A ticker has at most one row per calendar day, so the benchmark is always safe to broadcast.
    return (
        returns.filter(~is_benchmark)
        .join(broadcast(market_returns), "full_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            regr_intercept("daily_return", "market").alias("alpha"),
            regr_slope("daily_return", "market").alias("beta"),
            (_correlation("daily_return", "market") ** 2).alias("r_squared"),
            has_multiple_values("market").alias("market_moves"),
        )
        .filter(col("market_moves") & (col("observations") >= MIN_COMMON_DAYS))
        .drop("market_moves")
    )


def peer_correlations(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Correlate each ticker's return with the mean return of the rest of its watchlist.

    Unlike the pairwise correlation matrix, this scales linearly with watchlist size.
    """
    watchlists = instruments.select("ticker", "watchlist").dropna()
    watchlist_returns = materialize(returns.join(watchlists, "ticker"))
    daily_totals = watchlist_returns.groupBy("watchlist", "full_date").agg(
        F.sum("daily_return").alias("total"), (count("*") - 1).alias("peers")
    )
    return (
        lookup_join(watchlist_returns, daily_totals, ["watchlist", "full_date"])
        .filter("peers > 0")
        .withColumn("peer_return", expr("(total - daily_return) / peers"))
        .groupBy("watchlist", "ticker")
        .agg(
            count("*").alias("common_days"),
            _correlation("daily_return", "peer_return").alias("correlation"),
        )
        .filter(col("common_days") >= MIN_COMMON_DAYS)
    )


def watchlist_correlations(
    returns: DataFrame, instruments: DataFrame, tile_size: int = 200
) -> DataFrame:
    """Compute each watchlist's covariance and correlation matrix, one row per ticker pair.

    The output is inherently quadratic in watchlist size, so a large matrix is partitioned into
    square tiles of about ``tile_size`` tickers per side. Each task receives the two sets of series
    for a tile and aggregates each pair locally, so the per-pair daily rows are never shuffled.
    """
    watchlists = instruments.select("ticker", "watchlist").dropna()
    tiles_per_axis = watchlists.groupBy("watchlist").agg(
        ceil(count("*") / tile_size).alias("strips")
    )
    returns_by_date = map_from_entries(
        collect_list(struct("full_date", "daily_return"))
    )
    series = materialize(
        returns.groupBy("ticker")
        .agg(returns_by_date.alias("returns"))
        .join(lookup_join(watchlists, tiles_per_axis, ["watchlist"]), "ticker")
    )

    def build_join_side(
        suffix: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return series.select(
            "watchlist",
            col("ticker").alias(f"ticker_{suffix}"),
            col("returns").alias(f"returns_{suffix}"),
            pmod(xxhash64("ticker"), "strips").alias(hashed_axis),
            explode(sequence(lit(0), col("strips") - 1)).alias(replicated_axis),
        )

    pair_keys = ["watchlist", "ticker_a", "ticker_b"]
    aligned_returns = expr(
        "map_zip_with(returns_a, returns_b, (day, x, y) -> (x AS a, y AS b))"
    )
    return (
        build_join_side("a", "row", "column")
        .join(build_join_side("b", "column", "row"), ["watchlist", "row", "column"])
        .filter("ticker_a < ticker_b")
        .select(*pair_keys, inline(map_values(aligned_returns)))
        .dropna()
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("common_days"),
            covar_samp("a", "b").alias("covariance"),
            _correlation("a", "b").alias("correlation"),
        )
        .filter(col("common_days") >= MIN_COMMON_DAYS)
    )
