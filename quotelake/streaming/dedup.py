"""Streaming deduplication of quotes and messages.

A state store can evict keys only with a watermark, which also drops late rows. To detect duplicates however late
they arrive, keys are looked up in a table instead. Duplicates share a timestamp, so a batch reads only the matching
hourly partitions of that table, and skips files outside its own time ranges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.columns import all_of, any_of
from quotelake.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    period_index,
    period_start,
)
from quotelake.operators.ticks import deduplicate_ticks, filter_usable_ticks
from quotelake.schemas import BIGINT, TICKS, TIMESTAMP, schema
from quotelake.scratch import cached
from quotelake.settings import StreamSettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.streaming.runner import MicroBatch, start_foreach_batch

QUOTE_KEY = ["coin_id", "event_ts"]

# Each row covers a ``block`` of 64 consecutive offsets; ``offsets`` is a bitmap with one bit per offset.
SEEN_KEY = ("sent_minute", "kafka_partition", "block")
SEEN_OFFSETS = schema(
    sent_minute=TIMESTAMP,
    kafka_partition=BIGINT,
    block=BIGINT,
    offsets=BIGINT,
    sent_hour=BIGINT,
)

# Maximum number of time ranges in a lookup predicate. A lower value may scan more data but never misses a row.
LOOKUP_RANGES = 32

# Each batch adds a small file to every hourly partition it touches. Every Nth batch also compacts those partitions.
COMPACT_EVERY = 30


def _build_time_filter(rows: DataFrame, time_col: str) -> Column | None:
    """Build a Parquet pushdown predicate on ``time_col`` that covers all ``rows``, or return None if there are none."""
    epoch_micros = unix_micros(time_col)
    hourly_ranges = (
        rows.groupBy(period_index(time_col, HOUR))
        .agg(F.min(epoch_micros), F.max(epoch_micros))
        .collect()
    )
    if not hourly_ranges:
        return None
    endpoints = sorted(chain.from_iterable(row[1:] for row in hourly_ranges))
    largest_gaps = heapq.nlargest(
        LOOKUP_RANGES - 1,
        zip(endpoints[1::2], endpoints[2::2]),
        key=lambda gap: gap[1] - gap[0],
    )
    bounds = [
        timestamp_micros(lit(endpoint))
        for endpoint in sorted(chain(endpoints[:1], endpoints[-1:], *largest_gaps))
    ]
    return any_of(
        col(time_col).between(lower, upper)
        for lower, upper in zip(bounds[::2], bounds[1::2])
    )


def _is_compaction_due(batch: MicroBatch, compact_every: int | None) -> bool:
    return bool(compact_every) and (batch.number + 1) % compact_every == 0


def quotes_table(path: str) -> ParquetTable:
    """Return the table of first-seen ticks per coin and event time, partitioned by hours since the epoch."""
    return ParquetTable(
        path,
        schema(TICKS, event_ts=TIMESTAMP, event_hour=BIGINT),
        tuple(QUOTE_KEY),
        ("event_hour",),
    )


def start_first_sightings(
    ticks: DataFrame,
    path: str,
    settings: StreamSettings,
    horizon: timedelta | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Deduplicate ticks by coin and event time, and append them to the table at ``path``.

    If ``horizon`` is set, it is the watermark delay and Spark's state store replaces the table lookup. That is cheaper
    for short trigger intervals, but drops ticks that are more than ``horizon`` older than the latest event time.

    Compaction rewrites rows into new files. Disable it if a file stream reads the table, or they will be reprocessed.
    """
    table = quotes_table(path)
    quotes_df = filter_usable_ticks(ticks).withColumn(
        "event_hour", period_index("event_ts", HOUR)
    )
    if horizon is not None:
        quotes_df = quotes_df.withWatermark(
            "event_ts", f"{to_micros(horizon)} microseconds"
        ).dropDuplicates(QUOTE_KEY)

    def write_batch(batch: MicroBatch) -> None:
        deduped_df = (
            batch.rows.dropDuplicates(QUOTE_KEY) if horizon is None else batch.rows
        )
        # After an interrupted compaction, existing quotes may be present only in its journal.
        updates.recover_and_check_pending(deduped_df.sparkSession, table)
        if not table.exists(deduped_df.sparkSession):
            updates.insert_if_absent(table, deduped_df)
            return
        with cached(deduped_df):
            time_filter = _build_time_filter(deduped_df, "event_ts")
            if time_filter is None:
                return
            if horizon is None:
                updates.insert_if_absent(table, deduped_df, among=time_filter)
            else:
                batch.append_once(table, deduped_df)
            if _is_compaction_due(batch, compact_every):
                updates.compact(deduped_df.sparkSession, table, deduped_df)

    return start_foreach_batch(quotes_df, write_batch, settings, "first-sightings")


def _merge_offset_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(*SEEN_KEY, "sent_hour").agg(
        bit_or("offsets").alias("offsets")
    )


@contextmanager
def _drop_seen_ticks(ticks: DataFrame, table: ParquetTable) -> Iterator[DataFrame]:
    """Yield the cached ``ticks`` whose offsets are not in ``table``, caching a filtered copy only if any are dropped."""
    time_filter = (
        _build_time_filter(ticks, "sent_minute")
        if table.exists(ticks.sparkSession)
        else None
    )
    if time_filter is None:
        yield ticks
        return
    seen_df = table.read_partitions(ticks).filter(time_filter)
    is_seen = all_of(ticks[name] == seen_df[name] for name in SEEN_KEY) & (
        ticks.offsets.bitwiseAND(seen_df.offsets) != 0
    )
    if ticks.join(seen_df, is_seen, "left_semi").isEmpty():
        yield ticks
        return
    with cached(ticks.join(seen_df, is_seen, "left_anti")) as unseen_df:
        yield unseen_df


@contextmanager
def unseen_ticks(
    batch: MicroBatch, settings: StreamSettings, *columns: str
) -> Iterator[DataFrame]:
    """Yield ``columns`` for the ticks not seen in earlier batches, and mark them as seen if the block succeeds.

    A replay yields the same ticks if the block failed, and some or none of them if it succeeded. Writes inside
    the ``with`` block must therefore be idempotent or use the batch's idempotency token (``batch.receipt``).
    """
    table = ParquetTable.inside(
        settings.checkpoint, "seen_offsets", SEEN_OFFSETS, SEEN_KEY, ("sent_hour",)
    )
    updates.recover_and_check_pending(batch.rows.sparkSession, table)
    bitmap_cols = {
        "sent_hour": period_index("sent_minute", HOUR),
        "block": shiftright("kafka_offset", 6),
        "offsets": call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            pmod("kafka_offset", lit(64)).cast("int"),
        ),
    }
    with_minute_df = batch.rows.withColumn(
        "sent_minute", period_start("kafka_timestamp", MINUTE)
    )
    with cached(
        deduplicate_ticks(with_minute_df, "sent_minute", *columns)
    ) as deduped_df:
        ticks = deduped_df.withColumns(bitmap_cols)
        with _drop_seen_ticks(ticks, table) as unseen_df:
            yield unseen_df
            table.append(_merge_offset_bitmaps(unseen_df))
        if _is_compaction_due(batch, COMPACT_EVERY):
            updates.replace_partitions(
                table, _merge_offset_bitmaps(table.read_partitions(ticks))
            )
