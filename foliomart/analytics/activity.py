"""Trading activity summaries that support partial aggregation and are cheap to merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from foliomart.analytics.positions import POSITION
from foliomart.models.dimensions import asset_attributes
from foliomart.operators.joins import with_totals
from foliomart.operators.rows import all_not_null, keep

_PERCENTILES = (50, 95, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
# 2**14 registers (8 KiB) estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def trade_value_percentiles(trades: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of trade size per ticker."""
    trade_size = F.abs("value_sar")
    quantiles = percentile_approx(
        trade_size, [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        keep(trades, all_not_null("ticker", "value_sar"))
        .groupBy("ticker")
        .agg(
            count("*").alias("trades"),
            F.min(trade_size).alias("min_value_sar"),
            *(
                quantiles[i].alias(f"p{p}_value_sar")
                for i, p in enumerate(_PERCENTILES)
            ),
            F.max(trade_size).alias("max_value_sar"),
        )
    )


def active_clients(ledger: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct active clients per sector and day.

    Each day is aggregated into one HyperLogLog sketch; the trailing count merges those sketches.
    """
    date_col = "transaction_date"
    last_30_days = (
        Window.partitionBy("sector").orderBy(unix_date(date_col)).rangeBetween(-29, 0)
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("client_id"), _HLL_PRECISION_BITS)
    return (
        keep(ledger, all_not_null(*POSITION, date_col))
        .withColumns(asset_attributes())
        .groupBy("sector", date_col)
        .agg(count("*").alias("transactions"), sketch.alias("clients"))
        .select(
            "sector",
            date_col,
            "transactions",
            hll_sketch_estimate("clients").alias("clients_1d"),
            hll_sketch_estimate(hll_union_agg("clients").over(last_30_days)).alias(
                "clients_30d"
            ),
        )
    )


def heavy_traders(ledger: DataFrame, min_share: float) -> DataFrame:
    """Return the (client, ticker) pairs with at least ``min_share`` of all transactions.

    Partial aggregation collapses the most frequent pairs best before the shuffle, so a plain
    count is used and the reported estimate is exact.
    """
    count_col = "estimated_transactions"
    pair_counts = (
        ledger.filter(all_not_null(*POSITION))
        .groupBy(*POSITION)
        .agg(count("*").alias(count_col))
    )
    total = pair_counts.agg(F.sum(count_col).alias("total_transactions"))
    return with_totals(pair_counts, total, []).filter(
        col(count_col) / col("total_transactions") >= min_share
    )
