"""Event time, ordering and deduplication for ticks (decoded quotes with their Kafka message metadata)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
    timestamp_micros,
    when,
)

from quotelake.functions.columns import all_of
from quotelake.functions.numbers import floor_div, is_finite, is_positive
from quotelake.functions.times import calendar_parts, from_epoch_millis, zoned_time
from quotelake.schemas import MESSAGE_ID_COLUMNS

IDENTITY_COLUMNS = ("coin_id", "symbol", "name")
TICK_ORDER = ("event_ts", *MESSAGE_ID_COLUMNS)

# Caps the number of distinct messages in a block of one Kafka partition's offsets, regardless of partition skew.
OFFSETS_PER_BLOCK = 100_000


def _event_time_candidates() -> dict[str, Column]:
    """Return the candidate event timestamps in priority order: quote time, poll time, Kafka send time."""
    return {
        "last_updated": zoned_time("last_updated"),
        "ingest_timestamp": from_epoch_millis("ingest_timestamp"),
        "kafka_timestamp": col("kafka_timestamp"),
    }


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_ts``, the first valid candidate timestamp. Wall-clock time is not used, so replays are deterministic."""
    # The literal makes the column non-nullable to Catalyst, so joins do not reparse the timestamp for a null check.
    return ticks.withColumn(
        "event_ts",
        coalesce(*_event_time_candidates().values(), timestamp_micros(lit(0))),
    )


def time_source() -> Column:
    """Return the name of the column that supplies the event time."""
    return coalesce(
        *(when(ts.isNotNull(), name) for name, ts in _event_time_candidates().items())
    )


def with_time_partitions(ticks: DataFrame) -> DataFrame:
    """Add ``event_ts`` and its UTC year, month, day and hour."""
    return with_event_time(ticks).withColumns(calendar_parts("event_ts"))


def filter_usable_ticks(df: DataFrame, *, positive: bool = False) -> DataFrame:
    """Keep bronze rows with non-empty identity columns and a finite (or positive) price, and add ``event_ts``.

    Duplicates are not removed.
    """
    has_identity = all_of(col(name) != "" for name in IDENTITY_COLUMNS)
    has_valid_price = (
        is_positive("current_price") if positive else is_finite("current_price")
    )
    return with_event_time(df.filter(has_identity & has_valid_price))


def deduplicate_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per message with its ID and ``columns``. Replays are deduplicated map-side before the shuffle."""
    return ticks.select(*MESSAGE_ID_COLUMNS, *columns).distinct()


def first_tick(*columns: str) -> Column:
    """Aggregate to a struct of the ordering columns and ``columns`` from the group's first tick."""
    return F.min(struct(*TICK_ORDER, *columns))


def last_tick(*columns: str, order: Sequence[str] = TICK_ORDER) -> Column:
    """Aggregate to a struct of the ordering columns and ``columns`` from the group's last tick."""
    return F.max(struct(*order, *columns))


def get_latest_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Return the latest tick for each coin, with its ordering columns and ``columns``."""
    return (
        ticks.groupBy("coin_id")
        .agg(last_tick(*columns).alias("tick"))
        .select("coin_id", "tick.*")
    )


def deduplicate_quotes(ticks: DataFrame) -> DataFrame:
    """Return the last message per coin and event time, with counts of distinct messages and prices.

    Duplicates are pre-aggregated in bounded offset blocks, so a quote that is polled indefinitely causes no skew.
    """
    message_struct = struct(
        *MESSAGE_ID_COLUMNS, "current_price", "market_cap", "total_volume"
    )
    offset_block = floor_div("kafka_offset", OFFSETS_PER_BLOCK)
    return (
        ticks.groupBy(
            "coin_id", "event_ts", "current_price", "kafka_partition", offset_block
        )
        .agg(
            F.max(message_struct).alias("survivor"),
            size(collect_set("kafka_offset")).alias("n_messages"),
        )
        .groupBy("coin_id", "event_ts")
        .agg(
            F.max("survivor").alias("survivor"),
            F.sum("n_messages").alias("n_messages"),
            size(collect_set("current_price")).cast("bigint").alias("n_prices"),
        )
        .select("coin_id", "event_ts", "survivor.*", "n_messages", "n_prices")
    )
