"""Queries with approximate results, based on sketches and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import daily_sketches
from quotelake.models import anomalies, clusters, factor, forecasts
from quotelake.operators import sketches
from quotelake.operators.bars import compute_hourly_returns
from quotelake.scratch import create_scratch_dir
from quotelake.sources.dataset import Dataset


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coins that account for at least 1% of a day's ticks."""
    return sketches.find_frequent_coins(Dataset(spark, data_dir).read("market_ticks"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin and quote counts per day and overall from stored daily sketches."""
    path = create_scratch_dir(spark, "sketches")
    daily_sketches.store(Dataset(spark, data_dir).read("market_ticks"), path)
    return daily_sketches.estimate_distinct_counts(spark, path)


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail poll-to-send latency per day and Kafka partition."""
    return sketches.estimate_latency_quantiles(
        Dataset(spark, data_dir).read("market_ticks")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spread and tail quantiles of hourly returns per day."""
    return sketches.estimate_return_quantiles(
        compute_hourly_returns(Dataset(spark, data_dir).bars(positive=True))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the common market factor."""
    return factor.compute_factor_loadings(
        compute_hourly_returns(Dataset(spark, data_dir).bars(positive=True))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual mean absolute return over the next six hours for the last day's bars."""
    return forecasts.forecast_volatility(Dataset(spark, data_dir).bars(positive=True))


def large_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability and actual outcome of a next-hour move above 2% for the last day's bars."""
    return forecasts.forecast_large_moves(Dataset(spark, data_dir).bars(positive=True))


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four groups by volatility and turnover."""
    return clusters.cluster_profiles(
        clusters.compute_coin_profiles(Dataset(spark, data_dir).bars(positive=True))
    )


def learned_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by how far its price, market cap, volume or latency deviates from the coin's baseline."""
    return anomalies.score_ticks(Dataset(spark, data_dir).ticks())
