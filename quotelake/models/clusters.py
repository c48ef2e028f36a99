"""Cluster coins by volatility and trading activity."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    zeroifnull,
)

from quotelake.functions.numbers import finite_or_null, positive_or_null
from quotelake.operators.bars import with_hourly_return
from quotelake.operators.market import MIN_RETURNS
from quotelake.scratch import reliable_checkpoint

FEATURE_COLUMNS = ("volatility", "turnover")
NUM_RESTARTS = 8
MAX_ITERATIONS = 300


def compute_coin_profiles(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each coin's volatility (standard deviation of hourly returns) and mean turnover (volume / market cap)."""
    turnover = finite_or_null("volume") / positive_or_null("market_cap")
    return (
        with_hourly_return(bars.withColumn("turnover", turnover), "turnover")
        .groupBy("coin_id")
        .agg(
            count("ret").alias("n_returns"),
            stddev_samp("ret").alias("volatility"),
            avg("turnover").alias("turnover"),
        )
        .filter((col("n_returns") >= min_returns) & col("turnover").isNotNull())
        .drop("n_returns")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Add a ``cluster`` column using k-means on standardised features, keeping the best of several parallel runs."""
    profiles = reliable_checkpoint(profiles)
    feature_stats = profiles.select(
        *(
            struct(
                avg(finite_or_null(name)).alias("mean"),
                stddev_pop(finite_or_null(name)).alias("spread"),
            )
            for name in FEATURE_COLUMNS
        )
    ).first()
    standardised = [
        zeroifnull((finite_or_null(name) - stats.mean) / stats.spread)
        for name, stats in zip(FEATURE_COLUMNS, feature_stats, strict=True)
        if stats.spread
    ]
    if not standardised:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster"
        ).fit(features_df)

    with ThreadPoolExecutor(n_restarts) as pool:
        best_model = min(
            pool.map(fit, range(n_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(features_df).drop("features")
