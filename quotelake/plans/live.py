"""Queries that drain a stream into a live table and return the table's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import gold, silver
from quotelake.schemas import BARS, MESSAGE_ID_COLUMNS
from quotelake.scratch import create_scratch_dir
from quotelake.settings import StreamSettings
from quotelake.sources.dataset import Dataset
from quotelake.streaming import boards, dedup, lateness, monitoring, prices
from quotelake.streaming.runner import await_termination


def _prepare_stream_run(spark: SparkSession) -> tuple[str, StreamSettings]:
    """Return a scratch table path and settings that process all available input with a new checkpoint."""
    work_dir = create_scratch_dir(spark, "live")
    return f"{work_dir}/table", StreamSettings(f"{work_dir}/checkpoint", drain=True)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and malformed messages and null market caps and volumes per minute."""
    path, settings = _prepare_stream_run(spark)
    messages_df = Dataset(spark, data_dir).topic().stream(spark, settings.checkpoint)
    await_termination(monitoring.start_quality_metrics(messages_df, path, settings))
    return monitoring.metrics_table(path).read(spark).drop("arrival_date")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's feed and report the outages between sessions."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        monitoring.start_feed_sessions(
            Dataset(spark, data_dir).stream("market_ticks"), path, settings
        )
    )
    return monitoring.read_sessions(spark, path)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed quotes, regardless of how many duplicates arrive or how late."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        dedup.start_first_sightings(
            Dataset(spark, data_dir).stream("market_ticks"), path, settings
        )
    )
    return (
        dedup.quotes_table(path)
        .read(spark)
        .select(*dedup.QUOTE_KEY, *MESSAGE_ID_COLUMNS, "current_price")
    )


def stream_prices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly price table incrementally, reading directly from the topic."""
    path, settings = _prepare_stream_run(spark)
    messages_df = Dataset(spark, data_dir).topic().stream(spark, settings.checkpoint)
    await_termination(prices.start_hourly_prices(messages_df, path, settings))
    return silver.prices_table(path).read(spark).select(*BARS.names, "quote_ts")


def stream_late_tick_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly prices with ten minutes of allowed lateness and count the ticks that miss the cutoff."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        lateness.start_late_tick_routing(
            Dataset(spark, data_dir).stream("market_ticks"), path, settings
        )
    )
    return (
        lateness.closed_prices_table(path).read(spark).drop("closing", *silver.BY_HOUR)
    )


def late_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed hours that received late ticks, with prices recomputed to include those ticks."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        lateness.start_late_tick_routing(
            Dataset(spark, data_dir).stream("market_ticks"), path, settings
        )
    )
    lateness.repair_late_hours(spark, path)
    return lateness.repaired_prices_table(path).read(spark).drop("trade_date")


def stream_features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly features incrementally from bars that may arrive out of order."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        prices.start_hourly_features(
            Dataset(spark, data_dir).stream("price_archive"), path, settings
        )
    )
    return (
        gold.features_table(path).read(spark).drop("market_cap", "volume", "trade_date")
    )


def stream_sliding_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's performance over 24-hour sliding windows that end on every hour."""
    path, settings = _prepare_stream_run(spark)
    await_termination(
        boards.start_sliding_movers(
            Dataset(spark, data_dir).stream("market_ticks"), path, settings
        )
    )
    return (
        boards.sliding_movers_table(path)
        .read(spark)
        .drop("opening", "closing", "end_date")
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest quote with its category and percentage change from the catalog's all-time high."""
    dataset, (path, settings) = Dataset(spark, data_dir), _prepare_stream_run(spark)
    await_termination(
        boards.start_quote_board(
            dataset.stream("market_ticks"), dataset.read("coin_catalog"), path, settings
        )
    )
    output_columns = (
        "coin_id",
        "event_ts",
        "symbol",
        "current_price",
        "market_cap",
        "category",
        "ath_change_percentage",
    )
    return boards.quote_board_table(path).read(spark).select(*output_columns)
