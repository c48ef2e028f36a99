"""Queries that profile and mitigate data skew caused by hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import skew_lab
from quotelake.operators import skew
from quotelake.schemas import MESSAGE_ID_COLUMNS
from quotelake.sources.dataset import Dataset


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew in tick counts by coin and by Kafka partition."""
    return skew.profile_key_distribution(
        Dataset(spark, data_dir).read("market_ticks"), ["coin_id", "kafka_partition"]
    )


def skew_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every bronze row with catalog attributes, using a join that salts the hot keys."""
    dataset = Dataset(spark, data_dir)
    ticks = dataset.read("market_ticks").select(
        *MESSAGE_ID_COLUMNS, "coin_id", "current_price"
    )
    return skew.with_catalog_attributes(ticks, dataset.read("coin_catalog"))


def skew_coin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price and volume statistics over each coin's full history."""
    return skew.compute_coin_totals(Dataset(spark, data_dir).ticks())


def skew_lab_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by category using naive, salted and adaptive joins. All three give the same results."""
    dataset = Dataset(spark, data_dir)
    return skew_lab.benchmark_join_strategies(
        dataset.read("market_ticks"), dataset.read("coin_catalog")
    ).drop("elapsed_seconds")


def skew_lab_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition counts, task sizes and task durations for the naive, salted and adaptive joins."""
    dataset = Dataset(spark, data_dir)
    return skew_lab.benchmark_join_strategies(
        dataset.read("market_ticks"),
        dataset.read("coin_catalog"),
        figures=skew_lab.task_figures,
    )
