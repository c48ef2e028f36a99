"""Live monitoring: message quality metrics per time window, and gap-based feed sessions per coin."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_micros, unix_date, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import to_micros, period_index, shift_timestamp, utc_date
from quotelake.operators import quality, slices, wire
from quotelake.operators.bars import time_slice_id
from quotelake.operators.slices import SLICE_COLUMN, RunSpec
from quotelake.operators.ticks import filter_usable_ticks
from quotelake.schemas import BIGINT, BOOLEAN, DATE, LINEAGE, STRING, TIMESTAMP, schema
from quotelake.settings import QualitySettings, StreamSettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.streaming.dedup import unseen_ticks
from quotelake.streaming.runner import MicroBatch, start_foreach_batch

SESSION_GAP = timedelta(hours=2)

METRICS = schema(
    window_start=TIMESTAMP,
    **dict.fromkeys(quality.MESSAGE_COUNT_COLUMNS, BIGINT),
    over_limit=BOOLEAN,
    arrival_date=DATE,
)
SESSIONS = schema(
    coin_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_ticks=BIGINT,
    end_date=DATE,
)


def metrics_table(path: str) -> ParquetTable:
    return ParquetTable(path, METRICS, ("window_start",), ("arrival_date",))


def start_quality_metrics(
    messages: DataFrame,
    path: str,
    settings: StreamSettings,
    rules: QualitySettings = quality.DEFAULT_QUALITY_SETTINGS,
) -> StreamingQuery:
    """Count valid, invalid and malformed messages per time window, and flag windows that exceed the null limit."""
    table = metrics_table(path)

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("window_start", "arrival_date")
            .agg(*(F.sum(name).alias(name) for name in quality.MESSAGE_COUNT_COLUMNS))
            .withColumn("over_limit", quality.exceeds_null_limit(rules))
        )

    def upsert_batch(batch: MicroBatch) -> None:
        counts_df = quality.compute_message_counts(batch.rows, rules)
        updates.merge(
            table,
            counts_df.withColumn("arrival_date", utc_date("window_start")),
            sum_counts,
            batch.receipt,
        )

    decoded_df = wire.decode_ticks(messages).select(
        "kafka_timestamp", "reason", "market_cap", "total_volume"
    )
    return start_foreach_batch(decoded_df, upsert_batch, settings, "quality-metrics")


def sessions_table(path: str) -> ParquetTable:
    """Return the sessions table, partitioned by end date because new ticks affect only recently ended sessions."""
    return ParquetTable(path, SESSIONS, ("coin_id", "session_start"), ("end_date",))


def _extend_sessions(
    sessions_df: DataFrame, ticks: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge ticks into sessions. Ticks in one period of length ``gap`` share a session, so they are pre-aggregated."""
    sent_micros = unix_micros("kafka_timestamp")
    tick_spans_df = ticks.groupBy(
        "coin_id", period_index("kafka_timestamp", gap).alias("period")
    ).agg(
        F.min(sent_micros).alias("first"),
        F.max(sent_micros).alias("last"),
        count("*").alias("n_ticks"),
    )
    spans_df = tick_spans_df.drop("period").union(
        sessions_df.select(
            "coin_id",
            unix_micros("session_start"),
            unix_micros("session_end"),
            "n_ticks",
        )
    )
    return slices.merge_spans(
        spans_df,
        ["coin_id"],
        RunSpec(max_gap=to_micros(gap), totals={"n_ticks": F.sum}),
    ).select(
        "coin_id",
        timestamp_micros("first").alias("session_start"),
        timestamp_micros("last").alias("session_end"),
        "n_ticks",
        utc_date(timestamp_micros("last")).alias("end_date"),
    )


def start_feed_sessions(
    ticks: DataFrame, path: str, settings: StreamSettings, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Group each coin's ticks into sessions of ticks sent at most ``gap`` apart. A late tick may merge two sessions."""
    table = sessions_table(path)

    def upsert_batch(batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        with unseen_ticks(batch, settings, "coin_id", "kafka_timestamp") as unseen_df:
            min_end_day = unseen_df.select(
                unix_date(utc_date(shift_timestamp(F.min("kafka_timestamp"), -gap)))
            ).first()[0]
            if (
                updates.recover_and_check_pending(spark, table, batch.receipt)
                and min_end_day is not None
            ):
                candidates_df = table.read(spark).filter(
                    unix_date("end_date") >= min_end_day
                )
                updates.replace_partitions(
                    table,
                    _extend_sessions(candidates_df, unseen_df, gap),
                    batch.receipt,
                    replaced=candidates_df,
                )

    return start_foreach_batch(
        filter_usable_ticks(ticks).select(*LINEAGE.names, "coin_id"),
        upsert_batch,
        settings,
        "feed-sessions",
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the sessions table and add ``silent_since``, the end time of the coin's previous session."""
    sessions_df = (
        sessions_table(path)
        .read(spark)
        .withColumn(SLICE_COLUMN, time_slice_id("session_start"))
    )
    lagged_df = slices.with_lag(
        sessions_df, ["coin_id"], "session_start", "session_end", "silent_since"
    )
    return lagged_df.drop(SLICE_COLUMN, "end_date")
