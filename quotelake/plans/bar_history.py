"""Time series queries over each coin's hourly price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import bars, features, signals
from quotelake.sources.dataset import Dataset


def features_gap_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly features using time-based rather than row-based windows."""
    return features.clock_features(Dataset(spark, data_dir).bars())


def ewma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility."""
    return features.compute_ewma_features(Dataset(spark, data_dir).bars(positive=True))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each coin's prices into a continuous hourly series."""
    return bars.forward_fill_gaps(Dataset(spark, data_dir).bars())


def zscore_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per episode of hourly z-scores with an absolute value of at least 3."""
    return signals.find_anomaly_episodes(
        features.hourly_features(Dataset(spark, data_dir).bars())
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a coin's 24-bar moving average crosses its 72-bar moving average."""
    return signals.find_ma_crossovers(
        features.hourly_features(Dataset(spark, data_dir).bars())
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery timestamp."""
    return signals.compute_max_drawdowns(Dataset(spark, data_dir).bars(positive=True))
