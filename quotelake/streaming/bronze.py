"""Second pipeline stage: stream messages from the topic into the bronze table.

Batches are appended as plain Parquet files, without the metadata log of Spark's file sink, so batch jobs can
append to and compact the same table. Replayed batches are deduplicated by Kafka partition and offset.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import utc_date
from quotelake.jobs import bronze
from quotelake.operators import delivery, quality, wire
from quotelake.schemas import (
    BIGINT,
    DATE,
    MESSAGE_ID_COLUMNS,
    STRING,
    TIMESTAMP,
    schema,
)
from quotelake.scratch import cached
from quotelake.session import overridden
from quotelake.settings import QualitySettings, StreamSettings, require_non_blank
from quotelake.sources import files, updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.topics import Topic
from quotelake.streaming.runner import MicroBatch, start_foreach_batch

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
PREVIEW_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "coin_id",
    "symbol",
    "current_price",
    "last_updated",
)
PROGRESS = schema(batch_id=BIGINT, n_rows=BIGINT, duration_ms=BIGINT, preview=STRING)
LEDGER = schema(
    stream_id=STRING, batch_id=BIGINT, kafka_partition=BIGINT, n_messages=BIGINT
)
INGEST_METRICS = schema(
    window_start=TIMESTAMP,
    **dict.fromkeys(quality.INGEST_COUNT_COLUMNS, BIGINT),
    columns_over_limit=STRING,
    arrival_date=DATE,
)

# AQE would otherwise prune an empty stage from the plan, along with the row count observed in that stage.
KEEP_EMPTY_STAGES_SETTINGS = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


class BatchReport(NamedTuple):
    """Summary of one bronze micro-batch. ``preview`` holds its first rows as JSON lines, if requested."""

    batch_id: int
    n_rows: int
    duration_ms: int
    preview: str | None


def log_report(report: BatchReport) -> None:
    log.info(
        "batch %d: %d rows in %d ms", report.batch_id, report.n_rows, report.duration_ms
    )
    if report.preview:
        log.info("%s", report.preview)


@dataclass(frozen=True)
class ProgressLog:
    """Stores each batch report as a small JSON file. Pass ``add`` as a stream's ``on_batch`` callback."""

    spark: SparkSession
    folder: str

    def add(self, report: BatchReport) -> None:
        log_report(report)
        files.write_text(
            self.spark,
            f"{self.folder}/{report.batch_id}.json",
            json.dumps(report._asdict()),
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS).json(self.folder)


def get_committed_offsets(commits: DataFrame, group: str | None) -> DataFrame:
    """Return a consumer group's committed offset for each partition that has one."""
    require_non_blank(group=group)
    return delivery.stored_positions(
        commits.filter(col("consumer_group") == group)
    ).drop("consumer_group")


def metrics_table(path: str) -> ParquetTable:
    """Return the table of message, rejection and stored-row null counts per Kafka timestamp window."""
    return ParquetTable(path, INGEST_METRICS, ("window_start",), bronze.BY_ARRIVAL)


def start_bronze(
    spark: SparkSession,
    topic: Topic,
    table: ParquetTable,
    settings: StreamSettings,
    *,
    commits: DataFrame | None = None,
    rules: QualitySettings = quality.DEFAULT_QUALITY_SETTINGS,
    metrics: ParquetTable | None = None,
    preview: bool = False,
    on_batch: Callable[[BatchReport], None] = log_report,
) -> StreamingQuery:
    """Append the topic's valid messages to bronze exactly once, and report every batch.

    If ``commits`` is given, a new checkpoint starts from the committed offsets of the topic's consumer group.
    A ``metrics`` table is updated from the same read of the topic. A batch is cached only if it is used more than
    once: for metrics, for a preview, to deduplicate a replay against rows written by an interrupted run, or to
    avoid the empty file that Spark writes to an unpartitioned table when there are no rows.
    """
    is_accepted = col("is_valid") | lit(not rules.reject_invalid)

    def write_batch(batch: MicroBatch) -> None:
        start_time = time.perf_counter()
        if (
            metrics
            or preview
            or not table.partition_by
            or (batch.may_be_replay and table.exists(spark))
        ):
            with cached(batch.rows) as batch_df:
                accepted_df = batch_df.filter(is_accepted)
                n_rows, preview_text = accepted_df.count(), (
                    _format_preview(accepted_df) if preview else None
                )
                if n_rows:
                    batch.append_once(table, accepted_df)
                if metrics:
                    _upsert_metrics(
                        metrics,
                        quality.compute_ingest_counts(batch_df, is_accepted, rules),
                        rules,
                        batch,
                    )
        else:
            n_rows = _append_and_count(table, batch)
            preview_text = None
        on_batch(
            BatchReport(
                batch.number,
                n_rows,
                round(1000 * (time.perf_counter() - start_time)),
                preview_text,
            )
        )

    starting_offsets = (
        None if commits is None else get_committed_offsets(commits, topic.group)
    )
    decoded_df = wire.decode_ticks(
        topic.stream(spark, settings.checkpoint, starting_offsets)
    )
    flagged_df = quality.validate(
        bronze.to_bronze_rows(decoded_df), replace(rules, reject_invalid=False)
    ).drop("failed_rules")
    files.make_dirs(spark, table.path)
    return start_foreach_batch(
        flagged_df if metrics else flagged_df.filter(is_accepted),
        write_batch,
        settings,
        "bronze",
    )


def _append_and_count(table: ParquetTable, batch: MicroBatch) -> int:
    observation = Observation()
    with overridden(batch.rows.sparkSession, KEEP_EMPTY_STAGES_SETTINGS):
        batch.append_once(
            table, batch.rows.observe(observation, count("*").alias("n_rows"))
        )
    return observation.get["n_rows"]


def _upsert_metrics(
    metrics: ParquetTable,
    counts_df: DataFrame,
    rules: QualitySettings,
    batch: MicroBatch,
) -> None:
    def sum_counts(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in quality.INGEST_COUNT_COLUMNS]
        over_limit = quality.columns_over_limit(rules)
        return (
            df.groupBy("window_start", "arrival_date")
            .agg(*sum_exprs)
            .withColumn("columns_over_limit", over_limit)
        )

    updates.merge(
        metrics,
        counts_df.withColumn("arrival_date", utc_date("window_start")),
        sum_counts,
        batch.receipt,
    )


def _format_preview(ticks: DataFrame) -> str:
    return "\n".join(
        line
        for (line,) in ticks.select(to_json(struct(*PREVIEW_COLUMNS))).take(
            PREVIEW_ROWS
        )
    )


def ledger_table(path: str) -> ParquetTable:
    """Return the audit table of message counts per batch and Kafka partition."""
    return ParquetTable(path, LEDGER, ("stream_id", "batch_id", "kafka_partition"))


def start_audited_bronze(
    spark: SparkSession,
    topic: Topic,
    table: ParquetTable,
    quarantine: ParquetTable,
    ledger: ParquetTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write each batch to the bronze, quarantine and ledger tables. A replay writes only the missing rows."""

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as classified_df:
            ledger_df = (
                classified_df.groupBy("kafka_partition")
                .agg(count("*").alias("n_messages"))
                .withColumns(
                    {
                        "stream_id": lit(batch.stream_id),
                        "batch_id": lit(batch.number).cast("bigint"),
                    }
                )
            )
            for target_table, df in (
                (table, bronze.select_accepted_rows(classified_df)),
                (quarantine, bronze.select_rejected_rows(classified_df)),
                (ledger, ledger_df),
            ):
                if not df.isEmpty():
                    batch.append_once(target_table, df)

    return start_foreach_batch(
        bronze.classify_messages(topic.stream(spark, settings.checkpoint)),
        write_batch,
        settings,
        "audited-bronze",
    )


def reconcile_row_counts(
    spark: SparkSession,
    table: ParquetTable,
    quarantine: ParquetTable,
    ledger: ParquetTable,
) -> DataFrame:
    """Return bronze, quarantine and ledger counts per Kafka partition. The first two should sum to the third."""
    one, zero = lit(1), lit(0)
    count_cols = ("n_bronze", "n_quarantine", "n_ledger")
    return (
        table.read(spark)
        .select("kafka_partition", one, zero, zero)
        .union(quarantine.read(spark).select("kafka_partition", zero, one, zero))
        .union(ledger.read(spark).select("kafka_partition", zero, zero, "n_messages"))
        .toDF("kafka_partition", *count_cols)
        .groupBy("kafka_partition")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
