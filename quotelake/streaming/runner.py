"""Helpers to start, await and stop streaming queries, and micro-batch metadata for idempotent writes."""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake.settings import StreamSettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.updates import IdempotencyToken

# Spark local property holding the query ID during a batch. The ID is stable for the lifetime of the checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StopRequested(KeyboardInterrupt):
    """Raised when queries are stopped by a signal. They resume from their checkpoints on restart."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. Only the first batch after a start can replay a partially written one."""

    rows: DataFrame
    number: int
    stream_id: str
    may_be_replay: bool

    @property
    def receipt(self) -> IdempotencyToken:
        return IdempotencyToken(self.stream_id, self.number)

    def append_once(self, table: ParquetTable, df: DataFrame) -> None:
        """Append rows from this batch idempotently. Existing keys are checked only if the batch may be a replay."""
        if self.may_be_replay:
            updates.insert_if_absent(table, df)
        else:
            updates.append(table, df)


def start(
    writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.trigger_interval}
    )
    return (
        writer.queryName(settings.name or name)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    name: str,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler``.

    Spark cannot push filters or projections from ``batch_handler`` down to the scan, so apply them to ``stream_df``.
    """
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        batch_handler(
            MicroBatch(
                batch_df,
                batch_id,
                batch_df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY),
                is_first_batch,
            )
        )
        is_first_batch = False

    return start(stream_df.writeStream.foreachBatch(process_batch), settings, name)


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Python delivers signals only to the main thread."""
    stop_event = threading.Event()
    stop_signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in stop_signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or a stop signal is received, stop them all and raise."""
    active_queries = list(queries)
    try:
        with _trap_stop_signals() as stop_event:
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                if stop_event.is_set():
                    raise StopRequested(
                        ", ".join(query.name for query in active_queries)
                    )
    finally:
        for query in queries:
            query.stop()
