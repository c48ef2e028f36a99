"""First pipeline stage: publish one keyed JSON message per quote from provider responses in the landing zone."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, unix_millis
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators import responses, wire
from quotelake.settings import StreamSettings
from quotelake.sources.landing import LandingZone
from quotelake.sources.topics import Topic
from quotelake.streaming import runner

DEBUG_COLUMNS = wire.get_column_schema(
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "price_change_percentage_24h",
)


def start_ingest(
    spark: SparkSession,
    landing: LandingZone,
    topic: Topic,
    settings: StreamSettings,
    *,
    ordered: bool = False,
) -> StreamingQuery:
    """Publish every quote from every valid response. The stream is stateless apart from its checkpoint.

    There is no shuffle unless the landing zone repartitions its responses or ``ordered`` is set. With ``ordered``,
    each batch is sorted so that a coin's messages are published in poll order; a replayed batch is published again.
    """
    messages_df = responses.build_quote_messages(landing.stream(spark))
    if ordered:
        return runner.start_foreach_batch(
            messages_df,
            lambda batch: topic.publish_in_order(batch.rows),
            settings,
            "ingest",
        )
    return runner.start(topic.sink(messages_df), settings, "ingest")


def format_debug_lines(responses_df: DataFrame) -> DataFrame:
    """Format each quote's main fields as one JSON ``line``. Line breaks are escaped, and the URL is omitted."""
    debug_struct = struct(
        *DEBUG_COLUMNS.names, unix_millis("fetched_at").alias("ingest_timestamp")
    )
    line = to_json(debug_struct, {"ignoreNullFields": "false"})
    return responses.explode_quotes(responses_df, DEBUG_COLUMNS).select(
        line.alias("line")
    )


def start_debug_output(
    spark: SparkSession,
    landing: LandingZone,
    settings: StreamSettings,
    emit: Callable[[str], None] = print,
) -> StreamingQuery:
    """Call ``emit`` on the executors with one line per quote. Can run alongside ingest with the same ``settings``."""
    debug_settings = dataclasses.replace(
        settings,
        checkpoint=f"{settings.checkpoint}/debug",
        name=f"{settings.name or 'ingest'}-debug",
    )
    writer = format_debug_lines(landing.stream(spark)).writeStream.foreach(
        lambda row: emit(row.line)
    )
    return runner.start(writer, debug_settings, debug_settings.name)
