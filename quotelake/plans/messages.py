"""Queries that decode, encode and inspect the topic's JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators import wire
from quotelake.schemas import MESSAGE_ID_COLUMNS, TICK_PAYLOAD
from quotelake.scratch import create_scratch_dir
from quotelake.sources.dataset import Dataset
from quotelake.sources.topics import FolderTopic


def wire_decode_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all 26 wire fields of each well-formed message into typed columns."""
    return wire.decode_all_fields(Dataset(spark, data_dir).messages())


def wire_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode price, market cap and volume from each well-formed message, accepting numbers sent as JSON strings."""
    decoded_df = wire.decode_leniently(Dataset(spark, data_dir).messages())
    return decoded_df.select(
        *MESSAGE_ID_COLUMNS, *wire.LENIENT_NUMERIC_SCHEMA.names, "n_recovered"
    )


def ticks_to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored ticks as messages and read them back with selected fields decoded."""
    topic = FolderTopic(create_scratch_dir(spark, "replay"))
    topic.publish(
        wire.encode_ticks(Dataset(spark, data_dir).read("market_ticks").distinct())
    )
    return wire.decode_trusted_messages(
        topic.read(spark), wire.get_column_schema(*TICK_PAYLOAD.names)
    ).select(
        *MESSAGE_ID_COLUMNS,
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "name",
        "current_price",
        "market_cap",
        wire.count_nulls(TICK_PAYLOAD.names).alias("n_null_fields"),
    )


def message_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each message by the coin ID in its payload and report whether the original key matched."""
    rekeyed_df = wire.rekey_messages(Dataset(spark, data_dir).messages())
    return rekeyed_df.select(*MESSAGE_ID_COLUMNS, "new_key", "msg_value", "key_state")


def source_url_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per source URL, with credentials redacted from the URL."""
    return wire.build_source_report(Dataset(spark, data_dir).messages())


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed JSON fields and types, including those that decoding would drop."""
    return wire.build_field_report(Dataset(spark, data_dir).messages())
