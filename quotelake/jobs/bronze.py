"""Bronze layer jobs: ingest raw or decoded messages and quarantine rejected ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    greatest,
    input_file_name,
    length,
    sequence,
    when,
)

from quotelake.functions.text import excerpt, utf8_text
from quotelake.functions.times import (
    HOUR,
    calendar_parts,
    timestamp_literal,
    period_start,
    utc_date,
)
from quotelake.operators import quality, wire
from quotelake.operators.ticks import with_event_time, with_time_partitions
from quotelake.schemas import (
    BIGINT,
    BINARY,
    DATE,
    INT,
    LINEAGE,
    MESSAGE_ID_COLUMNS,
    MESSAGES,
    STRING,
    TICKS,
    TIMESTAMP,
    schema,
)
from quotelake.scratch import cached, reliable_checkpoint
from quotelake.settings import QualitySettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.topics import Topic

BY_DAY = ("year", "month", "day")
BY_HOUR = (*BY_DAY, "hour")
BY_HOUR_AND_COIN = (*BY_HOUR, "coin_id")
BY_ARRIVAL = ("arrival_date",)
MAX_ROWS_PER_FILE = 100_000
LOAD_KEY = ["kafka_partition", "hour_ts"]

ENRICHED_TICKS_SCHEMA = schema(
    TICKS,
    processed_at=TIMESTAMP,
    arrival_date=DATE,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
)

# ``imported`` is set only on rows migrated from another table and holds their original lineage.
BRONZE_SCHEMA = schema(ENRICHED_TICKS_SCHEMA, imported=LINEAGE)
RAW_SCHEMA = schema(
    LINEAGE,
    topic=STRING,
    raw_key=STRING,
    raw_value=STRING,
    value_bytes=BIGINT,
    binary_key=BINARY,
    binary_value=BINARY,
    ingest_ts=TIMESTAMP,
    arrival_date=DATE,
)
QUARANTINE_SCHEMA = schema(
    MESSAGES, reason=STRING, excerpt=STRING, processed_at=TIMESTAMP, arrival_date=DATE
)


class MalformedMessageError(ValueError):
    """Raised when a fail-fast load encounters a message that is not a single JSON object."""


def bronze_table(
    path: str,
    partition_by: Sequence[str] = BY_HOUR_AND_COIN,
    compression: str = "snappy",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> ParquetTable:
    """Return the table of decoded ticks.

    Year, month, day and hour are derived from the event time, and ``arrival_date`` from the Kafka timestamp.
    """
    return ParquetTable(
        path,
        BRONZE_SCHEMA,
        MESSAGE_ID_COLUMNS,
        tuple(partition_by),
        compression,
        max_rows_per_file,
    )


def raw_table(path: str) -> ParquetTable:
    """Return the table of unparsed message text. Non-UTF-8 keys and values are stored in the binary columns."""
    return ParquetTable(path, RAW_SCHEMA, MESSAGE_ID_COLUMNS, BY_ARRIVAL)


def quarantine_table(path: str) -> ParquetTable:
    """Return the table of rejected messages, with their raw bytes, lineage and rejection reason."""
    return ParquetTable(path, QUARANTINE_SCHEMA, MESSAGE_ID_COLUMNS, BY_ARRIVAL)


def _with_ingestion_metadata(
    df: DataFrame, timestamp_col: str = "processed_at"
) -> DataFrame:
    return df.withColumns(
        {
            timestamp_col: current_timestamp(),
            "arrival_date": utc_date("kafka_timestamp"),
        }
    )


def to_bronze_rows(ticks: DataFrame) -> DataFrame:
    """Add the processing time and all supported bronze partition columns to ticks."""
    return _with_ingestion_metadata(with_time_partitions(ticks)).select(
        *ENRICHED_TICKS_SCHEMA.names
    )


def write_ticks(
    ticks: DataFrame,
    table: ParquetTable,
    settings: QualitySettings = quality.DEFAULT_QUALITY_SETTINGS,
    mode: str = "append",
) -> None:
    """Write a batch of ticks, dropping those rejected by the quality settings."""
    rows = to_bronze_rows(quality.validate(ticks, settings))
    if mode == "append":
        updates.append(table, rows)
    else:
        updates.recover_and_check_pending(ticks.sparkSession, table)
        table.write(rows, mode)


def backfill_raw(spark: SparkSession, topic: Topic, raw_path: str) -> None:
    """Insert the topic's retained messages into the raw table unparsed, skipping those already stored."""
    text_messages = topic.read(spark).withColumns(
        {"raw_key": utf8_text("msg_key"), "raw_value": utf8_text("msg_value")}
    )
    rows = text_messages.withColumns(
        {
            "value_bytes": length("msg_value").cast("bigint"),
            "binary_key": when(col("raw_key").isNull(), col("msg_key")),
            "binary_value": when(col("raw_value").isNull(), col("msg_value")),
        }
    )
    updates.insert_if_absent(
        raw_table(raw_path), _with_ingestion_metadata(rows, "ingest_ts")
    )


def read_raw_messages(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the raw table and reconstruct the original messages byte for byte."""
    message_columns = {
        f"msg_{part}": coalesce(col(f"raw_{part}").cast("binary"), f"binary_{part}")
        for part in ("key", "value")
    }
    return (
        raw_table(raw_path)
        .read_input(spark)
        .withColumns(message_columns)
        .select(*MESSAGES.names)
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, retaining the raw key and value only for rejected ones."""
    raw_if_rejected = {
        name: when(~wire.is_accepted(), col(name)) for name in ("msg_key", "msg_value")
    }
    return wire.decode_ticks(messages).withColumns(raw_if_rejected)


def select_accepted_rows(classified: DataFrame) -> DataFrame:
    return to_bronze_rows(classified.filter(wire.is_accepted()))


def select_rejected_rows(classified: DataFrame) -> DataFrame:
    rejected = classified.filter(~wire.is_accepted())
    value_excerpt = when(col("reason") != "empty", excerpt(utf8_text("msg_value")))
    return _with_ingestion_metadata(
        rejected.withColumn("excerpt", value_excerpt)
    ).select(*QUARANTINE_SCHEMA.names)


def load_with_quarantine(
    messages: DataFrame, table: ParquetTable, quarantine: ParquetTable
) -> None:
    """Decode once, then insert valid ticks into ``table`` and all other messages into ``quarantine``."""
    with cached(classify_messages(messages)) as classified:
        updates.insert_if_absent(table, select_accepted_rows(classified))
        updates.insert_if_absent(quarantine, select_rejected_rows(classified))


def recover_quoted_prices(
    spark: SparkSession, quarantine: ParquetTable, table: ParquetTable
) -> None:
    """Reprocess into ``table`` the messages quarantined only because their price was a quoted string.

    The quarantine table is left unchanged as an audit trail. The operation is idempotent.
    """
    no_price_messages = (
        quarantine.read_input(spark)
        .filter(col("reason") == "no_price")
        .select(*MESSAGES.names)
    )
    numeric_schema = schema(
        **{name: TICKS[name].dataType for name in wire.LENIENT_NUMERIC_SCHEMA.names}
    )
    reparsed = wire.decode_leniently(
        wire.decode_ticks(no_price_messages), numeric_schema
    )
    with cached(to_bronze_rows(quality.validate(reparsed))) as recovered:
        updates.insert_if_absent(table, recovered)


def with_load_key(df: DataFrame) -> DataFrame:
    """Add ``hour_ts``, which together with the Kafka partition identifies a message's load."""
    return df.withColumn("hour_ts", period_start("kafka_timestamp", HOUR))


def load_strict(
    messages: DataFrame, table: ParquetTable, fail_fast: bool = False
) -> DataFrame:
    """Insert the valid ticks of every load that has no malformed messages, and return the status of each load.

    A load is one hour of messages from one Kafka partition. With ``fail_fast``, any malformed message aborts
    all loads: nothing is written and the error identifies the first malformed message.
    """
    with cached(
        with_load_key(wire.decode_ticks(messages).drop("msg_key", "msg_value"))
    ) as decoded:
        load_statuses = reliable_checkpoint(
            decoded.groupBy(*LOAD_KEY)
            .agg(
                count("*").alias("n_messages"),
                count_if(wire.is_malformed()).alias("n_malformed"),
                F.min(when(wire.is_malformed(), col("kafka_offset"))).alias(
                    "first_bad_offset"
                ),
            )
            .withColumn("committed", col("n_malformed") == 0)
        )
        rejected_loads = load_statuses.filter(~col("committed"))
        if fail_fast and (
            first := rejected_loads.orderBy("hour_ts", "kafka_partition").first()
        ):
            raise MalformedMessageError(
                f"malformed message in partition {first.kafka_partition} at offset {first.first_bad_offset}"
            )
        updates.insert_if_absent(
            table,
            select_accepted_rows(decoded.join(rejected_loads, LOAD_KEY, "left_anti")),
        )
    return load_statuses


def scan_hours(
    spark: SparkSession,
    bronze_path: str,
    start: datetime,
    end: datetime,
    coins: DataFrame | None = None,
) -> DataFrame:
    """Read ticks with an event time in ``[start, end)``, optionally filtered to ``coins``.

    Both filters use partition pruning, so other hours are not listed and other coins' files are not opened.
    """
    first_hour, last_hour = (
        period_start(timestamp_literal(bound), HOUR)
        for bound in (start, end - timedelta.resolution)
    )
    hours = sequence(
        first_hour, greatest(first_hour, last_hour), expr("INTERVAL 1 HOUR")
    )
    hour_partitions = (
        spark.range(1)
        .select(explode(hours).alias("ts"))
        .withColumns(calendar_parts("ts"))
    )
    table = bronze_table(bronze_path)
    if coins is None:
        ticks = table.read_partitions(hour_partitions)
    else:
        ticks = table.read_partitions(hour_partitions, coins.select("coin_id")).join(
            coins, "coin_id", "left_semi"
        )
    event_ts = col("event_ts")
    return with_event_time(ticks).filter(
        (event_ts >= timestamp_literal(start)) & (event_ts < timestamp_literal(end))
    )


def compact(
    spark: SparkSession, table: ParquetTable, where: Column | str | None = None
) -> None:
    """Compact small files and deduplicate replayed rows. Safe to run while the stream is appending.

    ``where`` limits compaction to the partitions that contain a matching row.
    """
    table, partitions = table.as_stored(spark), None
    if where is not None:
        updates.recover_and_check_pending(spark, table)
        partitions = reliable_checkpoint(
            table.read(spark).filter(where).select(*table.partition_by).distinct()
        )
    updates.compact(spark, table, partitions)


def build_partition_report(spark: SparkSession, table: ParquetTable) -> DataFrame:
    """Return the row, distinct coin and data file counts and the maximum rows per file for each stored partition."""
    partition_cols = table.as_stored(spark).partition_by
    is_file_group = col("file").isNotNull()
    is_coin_group = col("coin").isNotNull()
    return (
        table.read(spark)
        .select(
            *partition_cols,
            input_file_name().alias("file"),
            col("coin_id").alias("coin"),
        )
        .groupingSets(
            [[*partition_cols, "file"], [*partition_cols, "coin"]],
            *partition_cols,
            "file",
            "coin",
        )
        .count()
        .groupBy(*partition_cols)
        .agg(
            F.sum(when(is_file_group, col("count"))).alias("n_rows"),
            count_if(is_coin_group).alias("n_coins"),
            count_if(is_file_group).alias("n_files"),
            F.max(when(is_file_group, col("count"))).alias("max_file_rows"),
        )
    )
