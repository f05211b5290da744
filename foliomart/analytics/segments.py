"""Client segmentation by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from foliomart.domain import BUY, METALS, SELL
from foliomart.operators.rows import all_not_null, keep
from foliomart.operators.scratch import materialize

_SEEDS = (1, 2, 3, 4, 5)
# Below this standard deviation, a feature's variation is only floating-point noise.
_MIN_STDDEV = 1e-12


def client_profiles(trades: DataFrame) -> DataFrame:
    """Compute each client's trade count, mean log trade value, buy share and metal share."""
    transaction_type = col("transaction_type")

    def compute_share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        keep(
            trades.filter(all_not_null("client_id") & transaction_type.isin(BUY, SELL)),
            col("value_sar") > 0,
        )
        .groupBy("client_id")
        .agg(
            count("*").alias("trades"),
            avg(log("value_sar")).alias("mean_log_value"),
            compute_share(transaction_type == BUY).alias("buy_share"),
            compute_share(col("ticker").isin(*METALS)).alias("metal_share"),
        )
    )


def segment_clients(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized profiles."""
    profiles = materialize(profiles)
    features = [
        log("trades"),
        *map(col, ("mean_log_value", "buy_share", "metal_share")),
    ]
    moments = [
        struct(avg(x).alias("mean"), stddev_pop(x).alias("spread")) for x in features
    ]
    client_count, *feature_stats = profiles.agg(count("*"), *moments).first()
    if client_count == 0:
        return profiles.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*map(_standardize, features, feature_stats)))
    training_data = profiles.withColumn("features", feature_vector)
    # A poor initialization can leave a cluster empty, so retry with the next seed.
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        model = kmeans.fit(training_data)
        if all(model.summary.clusterSizes):
            break
    return model.transform(training_data).drop("features")


def _standardize(feature: Column, scale: Row) -> Column:
    return (
        (feature - scale.mean) / scale.spread
        if scale.spread > _MIN_STDDEV
        else lit(0.0)
    )
