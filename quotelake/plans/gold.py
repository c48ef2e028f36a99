"""Queries that build the gold tables, either standalone or as the last stage of the medallion pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from quotelake.functions.times import timestamp_literal, build_time_range_filters
from quotelake.jobs import gold, medallion, silver
from quotelake.schemas import FEATURES
from quotelake.scratch import stored, create_scratch_dir
from quotelake.sources.dataset import Dataset

NEW_BARS_FROM = datetime(2024, 12, 27, 12)
MOVER_RUNS_UNTIL = (datetime(2024, 12, 26), datetime(2024, 12, 27, 14))
REFRESH_RUNS_UNTIL = (datetime(2024, 12, 30, 12, 30),)


def gold_features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, moving averages, volatility and z-score for each hourly price."""
    path = create_scratch_dir(spark, "gold")
    gold.build_features(
        spark, Dataset(spark, data_dir).path("price_archive"), path, for_updates=False
    )
    return gold.features_table(path).read(spark).select(*FEATURES.names)


def gold_top_movers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's performance and volatility over the last 24 hours, biggest movers first."""
    path = create_scratch_dir(spark, "gold")
    gold.build_movers(
        spark, Dataset(spark, data_dir).path("price_archive"), path, for_updates=False
    )
    return gold.movers_table(path).read(spark).orderBy("mover_rank")


def gold_compact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both gold tables and build a dashboard-style summary per coin from the exported copies."""
    archive_path = Dataset(spark, data_dir).path("price_archive")
    lake = medallion.LakePaths(create_scratch_dir(spark, "export"))
    gold.build_features(spark, archive_path, lake.gold, for_updates=False)
    gold.build_movers(spark, archive_path, lake.gold, for_updates=False)
    gold.export(spark, lake.gold, lake.export)
    return (
        gold.features_table(lake.export)
        .read(spark)
        .groupBy("coin_id")
        .agg(
            count("*").alias("n_bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("price", "ts").alias("last_price"),
            max_by("ma_24", "ts").alias("ma_24"),
            max_by("ma_72", "ts").alias("ma_72"),
        )
        .join(
            gold.movers_table(lake.export).read(spark).select("coin_id", "ret_24h"),
            "coin_id",
            "left",
        )
    )


def gold_features_incremental(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_BARS_FROM
) -> DataFrame:
    """Build features for the bars before ``new_from``, upsert the remaining bars, and return the new rows."""
    bars_df = Dataset(spark, data_dir).bars()
    path = create_scratch_dir(spark, "gold")
    is_new = col("ts") >= timestamp_literal(new_from)
    gold.write_features(bars_df.filter(~is_new), path)
    gold.upsert_features(bars_df.filter(is_new), path)
    return gold.features_table(path).read(spark).filter(is_new).select(*FEATURES.names)


def _snapshot_run(run: int, rows: DataFrame, *, is_last: bool = False) -> DataFrame:
    """Tag ``rows`` with the run number, materializing them only if a later run could overwrite their files."""
    snapshot_df = rows.select(lit(run).alias("run"), "*")
    return snapshot_df if is_last else stored(snapshot_df)


def gold_movers_incremental(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = MOVER_RUNS_UNTIL,
) -> DataFrame:
    """Load bars into silver in batches split at ``boundaries`` and return the movers after each refresh."""
    bars_df = Dataset(spark, data_dir).bars()
    lake = medallion.LakePaths(create_scratch_dir(spark, "movers"))
    snapshots = []
    for run, batch_filter in enumerate(
        build_time_range_filters("ts", boundaries), start=1
    ):
        silver.insert_missing_archive_bars(bars_df.filter(batch_filter), lake.silver)
        gold.refresh_movers(spark, lake.silver, lake.gold)
        snapshots.append(_snapshot_run(run, gold.movers_table(lake.gold).read(spark)))
    return reduce(DataFrame.union, snapshots)


def medallion_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = REFRESH_RUNS_UNTIL,
) -> DataFrame:
    """Import the archive, load ticks in batches split at ``boundaries``, and return the features after each batch."""
    dataset = Dataset(spark, data_dir)
    lake = medallion.LakePaths(create_scratch_dir(spark, "refresh"))
    silver.import_archive(dataset.bars(), lake.silver, silver.BY_DATE)
    gold.build_features(spark, lake.silver, lake.gold)
    snapshots = []
    for run, batch_filter in enumerate(
        build_time_range_filters("kafka_timestamp", boundaries), start=1
    ):
        medallion.refresh(
            dataset.read("market_ticks").filter(batch_filter),
            lake.silver,
            lake.gold,
            run,
        )
        features_df = gold.features_table(lake.gold).read(spark)
        output_df = features_df.drop("market_cap", "volume", "trade_date")
        snapshots.append(_snapshot_run(run, output_df, is_last=run > len(boundaries)))
    return reduce(DataFrame.union, snapshots)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw bronze, silver, gold and export stages from the topic and return the hourly features."""
    lake = medallion.LakePaths(create_scratch_dir(spark, "lake"))
    medallion.run_from_topic(spark, Dataset(spark, data_dir).topic(), lake)
    return gold.features_table(lake.gold).read(spark).select(*FEATURES.names)


def snapshots_to_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both pipeline stages from the landed responses and return the 24-hour movers."""
    lake = medallion.LakePaths(create_scratch_dir(spark, "lake"))
    medallion.run_from_responses(spark, Dataset(spark, data_dir).landing(), lake)
    output_columns = (
        "coin_id",
        "n_bars",
        "first_price",
        "last_price",
        "high",
        "low",
        "ret_24h",
    )
    return gold.movers_table(lake.gold).read(spark).select(*output_columns)
