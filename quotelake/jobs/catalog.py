"""Maintain the coin catalog table from incoming ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from quotelake.operators import catalog
from quotelake.operators.ticks import filter_usable_ticks
from quotelake.schemas import BOOLEAN, CATALOG, INT, schema
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable

NUM_COIN_BUCKETS = 16


def coin_bucket() -> Column:
    """Return the hash bucket of ``coin_id``, used to partition tables with one row per coin."""
    return pmod(F.hash("coin_id"), lit(NUM_COIN_BUCKETS))


def coins_table(path: str) -> ParquetTable:
    """Return the coin table. ``is_new`` flags coins seen in ticks but missing from the provider's catalog."""
    return ParquetTable(
        path, schema(CATALOG, is_new=BOOLEAN, bucket=INT), ("coin_id",), ("bucket",)
    )


def merge_ticks(ticks: DataFrame, provider_catalog: DataFrame, coins_path: str) -> None:
    """Upsert bronze rows into the coin table, seeding missing coins from ``provider_catalog``."""
    spark = ticks.sparkSession
    table = coins_table(coins_path)
    updates.recover_and_check_pending(spark, table)
    existing = table.read(spark).drop("bucket")
    missing = provider_catalog.select(*CATALOG.names, lit(False).alias("is_new")).join(
        existing, "coin_id", "left_anti"
    )
    merged = catalog.upsert_catalog(
        existing.unionByName(missing), filter_usable_ticks(ticks, positive=True)
    )
    updates.replace_partitions(
        table,
        merged.withColumns(
            {"is_new": coalesce("is_new", lit(True)), "bucket": coin_bucket()}
        ),
    )
