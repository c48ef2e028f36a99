"""Queries over landed provider responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.times import build_time_range_filters
from quotelake.operators import delivery, responses, wire
from quotelake.schemas import MESSAGE_ID_COLUMNS
from quotelake.scratch import create_scratch_dir
from quotelake.settings import StreamSettings
from quotelake.sources.dataset import Dataset
from quotelake.sources.topics import FolderTopic
from quotelake.streaming.ingest import start_ingest
from quotelake.streaming.runner import await_termination

SECOND_PUBLISH_FROM = datetime(2025, 1, 3, 18)


def markets_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses to the topic as keyed JSON messages and read them back with selected fields decoded."""
    work_dir = create_scratch_dir(spark, "ingest")
    topic = FolderTopic(f"{work_dir}/topic")
    landing = Dataset(spark, data_dir).landing()
    await_termination(
        start_ingest(
            spark, landing, topic, StreamSettings(f"{work_dir}/checkpoint", drain=True)
        )
    )
    decode_schema = wire.get_column_schema(
        "current_price", "market_cap", "ingest_timestamp", "source_url"
    )
    return wire.decode_trusted_messages(topic.read(spark), decode_schema).select(
        col("kafka_partition").alias("response_id"),
        col("kafka_offset").cast("int").alias("position"),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *decode_schema.names,
    )


def topic_ordered_publish(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_PUBLISH_FROM
) -> DataFrame:
    """Publish the backlog to eight partitions in two batches and number each coin's messages in delivery order."""
    topic = FolderTopic(f"{create_scratch_dir(spark, 'ordered')}/topic")
    responses_df = Dataset(spark, data_dir).responses()
    for batch_filter in build_time_range_filters("fetched_at", [second_from]):
        topic.publish_in_order(
            responses.build_quote_messages(responses_df.filter(batch_filter))
        )
    published_df = topic.read_with_origin(spark).select(
        "origin.*", col("msg_key").cast("string"), *MESSAGE_ID_COLUMNS
    )
    return delivery.with_key_sequence(published_df)


def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each successful response into one typed row per quote."""
    responses_df = Dataset(spark, data_dir).responses()
    return responses.explode_quotes(responses_df).select(
        "response_id", "position", *responses.QUOTE_COLUMNS.names
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response by outcome, including a body excerpt for failures."""
    return responses.classify_responses(Dataset(spark, data_dir).responses())


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, retries, rate-limited requests and quotes per hour."""
    return responses.compute_poll_health(Dataset(spark, data_dir).responses())
