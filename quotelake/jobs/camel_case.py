"""Import a legacy bronze table produced by JVM writers, with camel-case columns and epoch-millisecond timestamps.

All jobs treat rows with the same message ID as duplicates. Legacy IDs may be missing, non-unique, or collide with
those of the current topic. Each row therefore gets a surrogate key with a negative Kafka partition, and its
original lineage is preserved in the ``imported`` column.
"""

from __future__ import annotations

import logging
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from quotelake.functions.times import (
    hour_from_calendar_parts,
    from_epoch_millis,
    utc_date,
)
from quotelake.jobs.bronze import BRONZE_SCHEMA, BY_HOUR
from quotelake.operators import quality
from quotelake.operators.conform import snake_case
from quotelake.operators.ticks import with_time_partitions
from quotelake.schemas import CAMEL_CASE_TICKS, MESSAGE_ID_COLUMNS, TICK_PAYLOAD
from quotelake.scratch import cached
from quotelake.settings import QualitySettings
from quotelake.sources import updates
from quotelake.sources.scans import scan_parquet
from quotelake.sources.tables import ParquetTable

log = logging.getLogger(__name__)

DUPLICATES_PER_CHUNK = 10_000


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Index identical rows from 0. Duplicates are counted before the shuffle and exploded in chunks after it."""
    chunk_end = least(col("step") + DUPLICATES_PER_CHUNK, col("count")) - 1
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn(
            "step",
            explode(sequence(lit(0), col("count") - 1, lit(DUPLICATES_PER_CHUNK))),
        )
        .select(*df.columns, explode(sequence("step", chunk_end)).alias("copy"))
    )


def _surrogate_key_columns(columns: list[str]) -> dict[str, Column]:
    """Build a 93-bit key by hashing the row's content and duplicate index, so it is independent of file layout."""
    hash_inputs = [*columns, *(col(name).isNull() for name in columns), "copy"]
    return {
        "kafka_partition": F.hash(*hash_inputs).bitwiseOR(lit(-(2**31))).cast("bigint"),
        "kafka_offset": shiftrightunsigned(xxhash64(*hash_inputs), 2),
    }


def _convert_to_bronze(legacy_rows: DataFrame) -> DataFrame:
    """Convert legacy rows to the bronze schema.

    A missing Kafka timestamp falls back to the processing time, then to the stored hour. The fallback also
    determines the event time of rows without an ingest timestamp.
    """
    kafka_ts = from_epoch_millis("kafka_timestamp")
    processing_ts = from_epoch_millis("processing_timestamp")
    has_timestamp = coalesce(
        from_epoch_millis("ingest_timestamp"), kafka_ts, processing_ts
    ).isNotNull()
    indexed = _with_duplicate_index(legacy_rows).withColumn(
        "last_updated", lit(None).cast("string")
    )
    keyed = indexed.select(
        *(
            column.alias(name)
            for name, column in _surrogate_key_columns(legacy_rows.columns).items()
        ),
        coalesce(
            kafka_ts,
            processing_ts,
            hour_from_calendar_parts(),
            timestamp_micros(lit(0)),
        ).alias("kafka_timestamp"),
        *TICK_PAYLOAD.names,
        processing_ts.alias("processed_at"),
        struct(*MESSAGE_ID_COLUMNS, kafka_ts.alias("kafka_timestamp")).alias(
            "imported"
        ),
        when(~has_timestamp, struct(*BY_HOUR)).alias("stored_hour"),
    )
    return (
        with_time_partitions(keyed)
        .withColumns({name: coalesce(f"stored_hour.{name}", name) for name in BY_HOUR})
        .withColumn("arrival_date", utc_date("kafka_timestamp"))
        .select(*BRONZE_SCHEMA.names)
    )


def import_legacy_table(
    spark: SparkSession, legacy_path: str, table: ParquetTable
) -> int:
    """Insert the valid rows at ``legacy_path`` into ``table``, including duplicates, and return the invalid row count.

    The legacy table may be unpartitioned or partitioned by hour and coin, and is never modified. A repeated or
    resumed import inserts only the missing rows.
    """
    column_names = [snake_case(name) for name in CAMEL_CASE_TICKS.names]
    legacy_rows = (
        scan_parquet(spark, legacy_path, CAMEL_CASE_TICKS)
        .select(*CAMEL_CASE_TICKS.names)
        .toDF(*column_names)
    )
    validated = quality.validate(legacy_rows, QualitySettings(reject_invalid=False))
    rows = _convert_to_bronze(validated.filter("is_valid").select(*column_names))
    # Cache only if the table exists: the rows are reused only when there is stored data to compare them with.
    with cached(rows) if table.exists(spark) else nullcontext():
        updates.insert_if_absent(table, rows)
    n_invalid = validated.filter(~col("is_valid")).count()
    log.info("left out %d invalid rows of %s", n_invalid, legacy_path)
    return n_invalid


def read_imported_rows(spark: SparkSession, table: ParquetTable) -> DataFrame:
    """Read the imported rows of ``table`` with their original lineage."""
    rows = table.read(spark).filter(col("imported").isNotNull())
    processing_ts = col("processed_at").alias("processing_timestamp")
    return rows.select("imported.*", *TICK_PAYLOAD.names, processing_ts, *BY_HOUR).drop(
        "last_updated"
    )
