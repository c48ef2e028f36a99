"""End-to-end medallion pipeline. Each stage reads the previous stage's stored output, and any failure aborts the run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import bronze, gold, silver
from quotelake.schemas import MESSAGE_ID_COLUMNS
from quotelake.scratch import cached
from quotelake.settings import StreamSettings, require_non_blank
from quotelake.sources import updates
from quotelake.sources.landing import LandingZone
from quotelake.sources.topics import FolderTopic, Topic
from quotelake.sources.updates import IdempotencyToken
from quotelake.streaming.bronze import start_bronze
from quotelake.streaming.ingest import start_ingest
from quotelake.streaming.runner import await_termination

# For messages built from landed responses, break event time ties by fetch time first, then by message ID.
FETCH_ORDER = ("event_ts", "kafka_timestamp", *MESSAGE_ID_COLUMNS)


@dataclass(frozen=True)
class LakePaths:
    """Paths of all lake layers under a common root."""

    root: str

    def __post_init__(self) -> None:
        require_non_blank(lake=self.root)

    @property
    def raw(self) -> str:
        return f"{self.root}/bronze/messages"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/ticks"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/prices_hourly"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def export(self) -> str:
        return f"{self.root}/export"

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/topic")

    def drain(self, stream_name: str) -> StreamSettings:
        return StreamSettings(f"{self.root}/checkpoints/{stream_name}", drain=True)


def run_from_topic(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    n_export_files: int = gold.NUM_EXPORT_FILES,
) -> None:
    """Backfill raw bronze from the topic's earliest offsets, rebuild silver and both gold tables, and export gold."""
    bronze.backfill_raw(spark, topic, lake.raw)
    silver.build_prices(spark, lake.raw, lake.silver, raw=True)
    gold.build_features(spark, lake.silver, lake.gold, for_updates=False)
    gold.build_movers(spark, lake.silver, lake.gold, for_updates=False)
    gold.export(spark, lake.gold, lake.export, n_export_files)


def refresh(ticks: DataFrame, silver_path: str, gold_path: str, load_id: int) -> None:
    """Apply one load of bronze rows to silver and both gold tables, with the same result as a full rebuild.

    Every step is idempotent. Retry an interrupted run with the same load before starting the next one.
    A completed load is skipped.
    """
    spark = ticks.sparkSession
    features_table = gold.features_table(gold_path)
    token = IdempotencyToken(f"load-{load_id}", load_id)
    with cached(silver.aggregate_ticks_to_bars(ticks)):
        silver.merge_load(ticks, silver_path, load_id)
        if not updates.recover_and_check_pending(spark, features_table, token):
            return
        affected_bars = silver.read_bars_for_ticks(ticks, silver_path)
    if not features_table.exists(spark):
        gold.build_features(spark, silver_path, gold_path)
    with cached(affected_bars):
        gold.upsert_features(affected_bars, gold_path)
        gold.refresh_movers(spark, silver_path, gold_path, affected_bars)
    updates.record(spark, features_table, token)


def run_from_responses(
    spark: SparkSession, landing: LandingZone, lake: LakePaths
) -> None:
    """Ingest landed responses as keyed messages, then build validated bronze, silver and the 24-hour movers.

    The first two stages are checkpointed streams, so later runs decode only newly landed responses.
    """
    await_termination(start_ingest(spark, landing, lake.topic, lake.drain("ingest")))
    await_termination(
        start_bronze(
            spark,
            lake.topic,
            bronze.bronze_table(lake.bronze, bronze.BY_HOUR),
            lake.drain("bronze"),
        )
    )
    silver.build_prices(spark, lake.bronze, lake.silver, order=FETCH_ORDER)
    gold.build_movers(spark, lake.silver, lake.gold, for_updates=False)
