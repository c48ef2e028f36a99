"""Data quality and delivery checks for the stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import coverage, delivery, quality, ticks
from quotelake.schemas import MESSAGE_ID_COLUMNS
from quotelake.settings import QualitySettings
from quotelake.sources.dataset import Dataset


def event_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored message's event time, its source timestamp column and its UTC partition values."""
    ticks_df = Dataset(spark, data_dir).read("market_ticks")
    timestamps_df = ticks.deduplicate_ticks(
        ticks_df, "last_updated", "ingest_timestamp", "kafka_timestamp"
    )
    return ticks.with_time_partitions(timestamps_df).select(
        *MESSAGE_ID_COLUMNS,
        "event_ts",
        ticks.time_source().alias("time_source"),
        "year",
        "month",
        "day",
        "hour",
    )


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored row and list the rules it fails."""
    validated_df = quality.validate(
        Dataset(spark, data_dir).read("market_ticks"),
        QualitySettings(reject_invalid=False),
    )
    return validated_df.select(
        *MESSAGE_ID_COLUMNS, "coin_id", "is_valid", "failed_rules"
    )


def null_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's ticks stay within the null rate threshold for every column."""
    return quality.compute_daily_null_rates(
        Dataset(spark, data_dir).read("market_ticks")
    )


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated polls, resends and replays to one tick per coin and quote time."""
    return ticks.deduplicate_quotes(Dataset(spark, data_dir).ticks())


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that the provider kept serving for an hour or more."""
    return quality.find_stale_quotes(Dataset(spark, data_dir).ticks())


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks priced above twice or below half the centered rolling median."""
    return quality.find_price_spikes(Dataset(spark, data_dir).ticks())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing or duplicated in bronze."""
    return delivery.offset_findings(Dataset(spark, data_dir).read("market_ticks"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag for each consumer group and partition."""
    dataset = Dataset(spark, data_dir)
    return delivery.group_lag(
        dataset.read("topic_messages"), dataset.read("offset_commits")
    )


def tick_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-order tick count and maximum event-time lag per coin and partition."""
    return delivery.order_findings(Dataset(spark, data_dir).ticks())


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly prices that a load or rebuild would change: missing, stale or without a source tick."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile_bars(dataset.bars(), dataset.read("market_ticks"))


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist coin has recent messages and fresh quotes."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_feed_status(
        dataset.read("market_ticks"), dataset.read("coin_watchlist")
    )
