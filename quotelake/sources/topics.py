"""Message topics backed by either a Kafka broker or a directory of Parquet files.

Both read and write rows with the ``schemas.MESSAGES`` schema, so every job can run on either backend.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from quotelake.operators.conform import conform
from quotelake.operators.ordering import with_global_row_number
from quotelake.schemas import BIGINT, INT, MESSAGE_ID_COLUMNS, MESSAGES, schema
from quotelake.scratch import cached
from quotelake.settings import require_non_blank, require_choice, require_positive
from quotelake.sources import files
from quotelake.sources.scans import (
    MAX_FILES_PER_TRIGGER,
    empty_dataframe,
    scan_parquet,
    stream_parquet,
)

PARTITION_OFFSETS = schema(kafka_partition=BIGINT, next_offset=BIGINT)

# Reset policies for partitions without a stored offset, mapped to the Kafka source's sentinel offsets.
RESET_OFFSETS = {"earliest": -2, "latest": -1}

# A hot topic partition is split across tasks that each read at most this many messages.
MESSAGES_PER_TASK = 500_000

# Producer batching: up to 16 KB or 5 ms per request, compressed.
PRODUCER_OPTIONS = {
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "snappy",
}

# Idempotent producer: retries neither reorder nor duplicate messages.
ORDERED_PRODUCER_OPTIONS = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}

# The poll order of unpublished messages. Until a topic assigns offsets, the id columns identify a message's origin.
POLL_ORDER = ("kafka_timestamp", *MESSAGE_ID_COLUMNS)
MESSAGE_ORIGIN = schema(response_id=BIGINT, position=INT)

# Maps Kafka connector column names to the message schema's column names.
CONNECTOR_COLUMNS = {
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "key": "msg_key",
    "value": "msg_value",
}


def from_kafka_records(records: DataFrame) -> DataFrame:
    return conform(records.withColumnsRenamed(CONNECTOR_COLUMNS), MESSAGES)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Select only key and value. Kafka partitions by key, which keeps each coin's quotes in one partition."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def repartition_and_sort_by_key(messages: DataFrame) -> DataFrame:
    """Repartition messages by key and sort them in poll order, since Kafka only preserves order per producer.

    Messages with a null key need no ordering and are spread across all tasks.
    """
    shuffle_key = when(col("msg_key").isNotNull(), xxhash64("msg_key")).otherwise(
        xxhash64(*MESSAGE_ID_COLUMNS)
    )
    return messages.repartition(shuffle_key).sortWithinPartitions(*POLL_ORDER)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector on the classpath.

    ``partitions`` is only needed to resume from stored offsets, as the connector requires an offset for each partition.
    """

    servers: str
    name: str
    group: str | None = None
    reset: str = "latest"
    partitions: int | None = None
    max_offsets_per_trigger: int | None = None

    def __post_init__(self) -> None:
        require_non_blank(servers=self.servers, topic=self.name)
        require_choice("reset", self.reset, tuple(RESET_OFFSETS))

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }

    def stream_options(
        self, stored_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return streaming options. Offsets are committed to the checkpoint, not the broker, so auto-commit is omitted."""
        require_non_blank(group=self.group)
        options = {
            **self.read_options(),
            "kafka.group.id": self.group,
            "startingOffsets": self.reset,
        }
        if stored_offsets:
            require_non_blank(partitions=self.partitions)
            offsets = {
                str(p): stored_offsets.get(p, RESET_OFFSETS[self.reset])
                for p in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, from the earliest to the latest offset."""
        reader = spark.read.format("kafka").options(
            **self.read_options(), endingOffsets="latest"
        )
        return from_kafka_records(reader.load())

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        stored_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream messages from ``stored_offsets``. The connector itself saves the starting offsets in ``checkpoint``."""
        offsets = None
        if stored_offsets is not None:
            require_non_blank(partitions=self.partitions)
            valid_offsets = stored_offsets.filter(
                col("kafka_partition").between(0, self.partitions - 1)
            )
            offsets = dict(valid_offsets.select(*PARTITION_OFFSETS.names).collect())
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.stream_options(offsets))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publish_in_order(self, messages: DataFrame) -> None:
        """Publish so that consumers receive each key's messages in poll order."""
        options = {**self.write_options(), **ORDERED_PRODUCER_OPTIONS}
        to_kafka_records(repartition_and_sort_by_key(messages)).write.format(
            "kafka"
        ).options(**options).save()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, written either by a single streaming ``sink`` or by batch publishers.

    ``spread`` repartitions messages before parsing, which helps when a few large files would leave cores idle.
    """

    path: str
    name: str = "markets"
    group: str | None = None
    reset: str = "earliest"
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    spread: bool = False
    partitions: int = 8

    def __post_init__(self) -> None:
        require_non_blank(topic_folder=self.path, topic=self.name)
        require_positive(partitions=self.partitions)
        require_choice("reset", self.reset, tuple(RESET_OFFSETS))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(scan_parquet(spark, self.path, MESSAGES))

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        stored_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream messages from ``stored_offsets``. Starting offsets are saved in ``checkpoint`` and reused on restart."""
        messages = stream_parquet(
            spark, self.path, MESSAGES, self.max_files_per_trigger
        )
        offsets_path = f"{checkpoint}/start_positions"
        if not files.exists(spark, f"{offsets_path}/_SUCCESS"):
            start_offsets = self._start(spark, stored_offsets)
            if start_offsets is None:
                return self._spread(messages)
            start_offsets.select(*PARTITION_OFFSETS.names).write.mode(
                "overwrite"
            ).parquet(offsets_path)
        is_unread = col("next_offset").isNull() | (
            col("kafka_offset") >= col("next_offset")
        )
        joined_df = messages.join(
            scan_parquet(spark, offsets_path, PARTITION_OFFSETS),
            "kafka_partition",
            "left",
        )
        return self._spread(joined_df.filter(is_unread))

    def publish(self, messages: DataFrame) -> None:
        self._stored(messages).write.mode("append").parquet(self.path)

    def publish_in_order(self, messages: DataFrame) -> None:
        """Hash-partition messages by key and assign offsets in poll order, continuing from each partition's end offset.

        The original ids are preserved in ``origin``. Offsets are assigned with a range sort, so neither a hot key
        nor a whole partition is funneled through a single task.
        """
        key_hash = when(col("msg_key").isNotNull(), F.hash("msg_key")).otherwise(
            F.hash(*MESSAGE_ID_COLUMNS)
        )
        origin = struct(*MESSAGE_ID_COLUMNS).cast(MESSAGE_ORIGIN).alias("origin")
        partition = (
            pmod(key_hash, lit(self.partitions)).cast("bigint").alias("kafka_partition")
        )
        with cached(
            messages.select(
                partition, "kafka_timestamp", origin, "msg_key", "msg_value"
            )
        ) as partitioned_df:
            numbered_df = with_global_row_number(
                partitioned_df,
                ["kafka_partition", "kafka_timestamp", "origin"],
                "place",
            )
        min_row_numbers = numbered_df.groupBy("kafka_partition").agg(
            F.min("place").alias("first_place")
        )
        # Small enough to broadcast: one row per topic partition.
        base_offsets = broadcast(
            min_row_numbers.join(
                self._ends(messages.sparkSession), "kafka_partition", "left"
            )
        )
        offset = col("place") - col("first_place") + zeroifnull("next_offset")
        output_df = self._stored(
            numbered_df.join(base_offsets, "kafka_partition").withColumn(
                "kafka_offset", offset
            ),
            "origin",
        )
        output_df.write.mode("append").parquet(self.path)

    def read_with_origin(self, spark: SparkSession) -> DataFrame:
        return scan_parquet(spark, self.path, schema(MESSAGES, origin=MESSAGE_ORIGIN))

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._stored(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(*MESSAGE_ID_COLUMNS) if self.spread else messages
        ).select(*MESSAGES.names)

    def _stored(self, messages: DataFrame, *extra_columns: str) -> DataFrame:
        return messages.withColumn("topic", lit(self.name)).select(
            *MESSAGES.names, *extra_columns
        )

    def _ends(self, spark: SparkSession) -> DataFrame:
        """Return the end offset (last offset + 1) of each partition."""
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, PARTITION_OFFSETS)
        messages = scan_parquet(spark, self.path, MESSAGES)
        return messages.groupBy("kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("next_offset")
        )

    def _start(
        self, spark: SparkSession, stored_offsets: DataFrame | None
    ) -> DataFrame | None:
        if self.reset == "earliest":
            return stored_offsets
        end_offsets = self._ends(spark)
        if stored_offsets is None:
            return end_offsets
        return stored_offsets.select(*PARTITION_OFFSETS.names).unionByName(
            end_offsets.join(stored_offsets, "kafka_partition", "left_anti")
        )


Topic = KafkaTopic | FolderTopic
