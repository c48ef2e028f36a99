"""Index for a date-partitioned bar table, with one row per coin listing the hours present on each date.

The index finds the partitions that hold a bar's neighbours, however old they are, and shows that a new coin has
none. It is stored in a hidden subdirectory of the table, so overwriting the table also drops the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    datediff,
    greatest,
    inline,
    least,
    lit,
    signum,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import ArrayType

from quotelake.functions.times import utc_date, utc_hour
from quotelake.jobs.catalog import coin_bucket
from quotelake.schemas import DATE, INT, STRING, schema
from quotelake.scratch import reliable_checkpoint
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.updates import IdempotencyToken

# ``hours`` is a bitmask with one bit per hour of the day, so indexing a bar is idempotent.
COIN_DATES_SCHEMA = schema(
    coin_id=STRING, dates=ArrayType(schema(trade_date=DATE, hours=INT)), bucket=INT
)
INDEX_BUILT_RECEIPT = IdempotencyToken("built", 0)


def _index(table: ParquetTable) -> ParquetTable:
    return ParquetTable.inside(
        f"{table.path}/_index",
        "coin_dates",
        COIN_DATES_SCHEMA,
        ("coin_id",),
        ("bucket",),
    )


def _to_hour_bitmasks(bars: DataFrame) -> DataFrame:
    hour_bit = call_function("shiftleft", lit(1), utc_hour("ts"))
    return bars.select(
        "coin_id", utc_date("ts").alias("trade_date"), hour_bit.alias("hours")
    )


def _aggregate_by_coin(hour_bitmasks: DataFrame) -> DataFrame:
    return (
        hour_bitmasks.groupBy("coin_id", "trade_date")
        .agg(bit_or("hours").alias("hours"))
        .groupBy("coin_id")
        .agg(sort_array(collect_list(struct("trade_date", "hours"))).alias("dates"))
        .withColumn("bucket", coin_bucket())
    )


def _explode_dates(entries: DataFrame) -> DataFrame:
    return entries.select("coin_id", inline("dates"))


def ensure_index(spark: SparkSession, table: ParquetTable) -> None:
    """Build the index from the stored bars unless a complete index already exists."""
    if updates.recover_and_check_pending(spark, _index(table), INDEX_BUILT_RECEIPT):
        _index(table).overwrite(
            _aggregate_by_coin(_to_hour_bitmasks(table.read(spark)))
        )
        updates.record(spark, _index(table), INDEX_BUILT_RECEIPT)


def add_bars_to_index(table: ParquetTable, bars: DataFrame) -> None:
    """Add bars to the index. Call this before writing them, so that the index always covers every stored bar."""
    ensure_index(bars.sparkSession, table)
    updates.merge(
        _index(table),
        _aggregate_by_coin(_to_hour_bitmasks(bars)),
        lambda entries: _aggregate_by_coin(_explode_dates(entries)),
    )


def read_surrounding_bars(
    table: ParquetTable, bars: DataFrame, n_neighbours: int
) -> DataFrame:
    """Read each coin's stored bars over its date range in ``bars``, plus at least ``n_neighbours`` on each side."""
    trade_date = col("trade_date")
    date_ranges = (
        _to_hour_bitmasks(bars)
        .groupBy("coin_id")
        .agg(F.min(trade_date).alias("first"), F.max(trade_date).alias("last"))
    )
    entries = _index(table).read_partitions(bars.select(coin_bucket().alias("bucket")))
    side = signum(datediff(trade_date, least(greatest(trade_date, "first"), "last")))
    distance_window = Window.partitionBy("coin_id", "side").orderBy(
        unix_date(trade_date) * col("side")
    )
    n_nearer = F.sum(bit_count("hours")).over(distance_window) - bit_count("hours")
    required_dates = reliable_checkpoint(
        _explode_dates(entries)
        .join(date_ranges, "coin_id")
        .withColumn("side", side)
        .withColumn("n_nearer", n_nearer)
        .filter((col("side") == 0) | (col("n_nearer") < n_neighbours))
        .select("coin_id", "trade_date")
    )
    return table.read_partitions(required_dates).join(
        required_dates, required_dates.columns, "left_semi"
    )
