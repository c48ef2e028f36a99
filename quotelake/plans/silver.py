"""Queries that build or update the silver hourly price table and the coin catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotelake.functions.times import build_time_range_filters
from quotelake.jobs import catalog, silver
from quotelake.schemas import BARS
from quotelake.scratch import create_scratch_dir
from quotelake.sources.dataset import Dataset

LOAD_BOUNDARIES = (datetime(2024, 12, 30), datetime(2025, 1, 1))
REBUILT_DAY = date(2024, 12, 28)


def silver_prices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks to the latest price, market cap and volume per coin and hour."""
    path = create_scratch_dir(spark, "silver")
    silver.build_prices(spark, Dataset(spark, data_dir).path("market_ticks"), path)
    return silver.read_bars(spark, path)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly prices from ticks into the archived bars and label each bar as inserted, updated or kept."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "silver-upsert")
    load_id = 1
    silver.import_archive(dataset.read("price_archive"), path, silver.BY_DATE)
    silver.merge_load(dataset.read("market_ticks"), path, load_id)
    action = (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("kept")
    )
    return (
        silver.prices_table(path)
        .read(spark)
        .select(*BARS.names, action.alias("action"))
    )


def silver_incremental_loads(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Load silver incrementally, splitting ``kafka_timestamp`` at ``boundaries`` so late ticks update existing bars."""
    ticks = Dataset(spark, data_dir).read("market_ticks")
    path = create_scratch_dir(spark, "silver-loads")
    for load_id, load_filter in enumerate(
        build_time_range_filters("kafka_timestamp", boundaries), start=1
    ):
        silver.merge_load(ticks.filter(load_filter), path, load_id)
    load_columns = (col(name).cast("int") for name in ("first_load", "last_load"))
    return silver.prices_table(path).read(spark).select(*BARS.names, *load_columns)


def silver_rebuild_coins(
    spark: SparkSession, data_dir: str, day: date = REBUILT_DAY, runs: int = 2
) -> DataFrame:
    """Rebuild one day of bars for the watchlist coins from their ticks. Repeated ``runs`` are idempotent."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "silver-rebuild")
    silver.import_archive(dataset.read("price_archive"), path)
    for _ in range(runs):
        silver.rebuild_day(
            dataset.path("market_ticks"), path, dataset.read("coin_watchlist"), day
        )
    return (
        silver.prices_table(path)
        .read(spark)
        .select(*BARS.names, col("quote_ts").isNotNull().alias("rebuilt"))
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into the coin catalog, inserting new coins and updating names and all-time highs and lows."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "coins")
    catalog.merge_ticks(
        dataset.read("market_ticks"), dataset.read("coin_catalog"), path
    )
    return (
        catalog.coins_table(path)
        .read(spark)
        .drop("total_supply", "max_supply", "blurb", "bucket")
    )
