"""Time series queries over each coin's tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import candles, catalog, rankings, tick_history
from quotelake.sources.dataset import Dataset


def market_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each coin, ranked by descending market cap in pages of 100."""
    return rankings.paginate_listing(Dataset(spark, data_dir).ticks())


def change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's 24-hour price and market cap change with an as-of lookup in the coin's history."""
    return tick_history.compute_asof_changes(Dataset(spark, data_dir).ticks())


def rolling_high_low_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its coin's high and low price over the trailing 24 hours."""
    return tick_history.compute_trailing_high_low(
        Dataset(spark, data_dir).ticks(positive=True)
    )


def running_ath_atl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its coin's running all-time high and low."""
    return tick_history.compute_all_time_extremes(
        Dataset(spark, data_dir).ticks(positive=True)
    )


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles at 15-minute, hourly and daily resolution."""
    return candles.build_candles(Dataset(spark, data_dir).ticks(positive=True))


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol and name."""
    return catalog.build_identity_history(Dataset(spark, data_dir).ticks())
