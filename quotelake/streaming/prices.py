"""Incremental updates of hourly prices and their features.

The target table is each stream's only state. Each micro-batch is aggregated to a few rows and upserted into the
affected partitions, so late data is never dropped and there is no growing state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.jobs import gold, silver
from quotelake.operators import wire
from quotelake.settings import StreamSettings
from quotelake.streaming.runner import MicroBatch, start_foreach_batch


def start_hourly_prices(
    messages: DataFrame, silver_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert into silver directly from a message stream, treating each micro-batch as one load."""

    def upsert_batch(batch: MicroBatch) -> None:
        silver.merge_load(
            batch.rows, silver_path, batch.number, batch.receipt, silver.BY_HOUR
        )

    return start_foreach_batch(
        wire.decode_valid_ticks(messages), upsert_batch, settings, "hourly-prices"
    )


def start_hourly_features(
    bars: DataFrame, gold_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert into ``features_hourly`` from a stream of bars, which may be late or duplicated."""
    return start_foreach_batch(
        bars,
        lambda batch: gold.upsert_features(batch.rows, gold_path),
        settings,
        "hourly-features",
    )
