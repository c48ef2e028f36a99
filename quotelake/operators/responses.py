"""Quote extraction and polling health metrics from provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_if,
    min_by,
    posexplode,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotelake.functions import json_values
from quotelake.functions.text import excerpt, redact_url
from quotelake.functions.times import HOUR, period_start
from quotelake.operators import wire
from quotelake.schemas import MARKET_FIELDS

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401
HTTP_RATE_LIMITED = 429

QUOTE_COLUMNS = wire.get_column_schema(
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "last_updated",
)


def explode_quotes(
    responses: DataFrame, schema: StructType = QUOTE_COLUMNS
) -> DataFrame:
    """Explode successful responses into one row per JSON object, with its ``position`` and the ``schema`` columns.

    Failed, empty and unparseable responses produce no rows. An invalid element does not affect the others.
    """
    exploded_json = posexplode(
        json_values.split_json_array(col("body"), wire.to_wire_schema(schema))
    )
    elements = responses.filter(col("status_code") == HTTP_OK).select(
        "*", exploded_json.alias("position", "quote")
    )
    return (
        wire.with_decoded_columns(elements, schema, "quote")
        .filter("is_object")
        .drop("body", "quote", "is_object")
    )


def build_quote_messages(responses: DataFrame) -> DataFrame:
    """Build one keyed JSON message per quote, including the poll timestamp and source URL.

    A Kafka broker assigns its own partitions and offsets. When a directory replaces the topic, the response id
    and quote position are used instead: together they are unique and stable across replays.
    """
    quotes = explode_quotes(
        responses.withColumn("request_url", redact_url("request_url")), MARKET_FIELDS
    )
    fields = {name: col(name) for name in MARKET_FIELDS.names}
    fields.update(
        ingestTimestamp=unix_millis("fetched_at"), sourceUrl=col("request_url")
    )
    return quotes.select(
        col("response_id").alias("kafka_partition"),
        col("position").cast("bigint").alias("kafka_offset"),
        col("fetched_at").alias("kafka_timestamp"),
        *wire.encode_keyed_message(fields),
    )


def _with_element_flags(responses: DataFrame) -> DataFrame:
    """Add ``elements``, a boolean array marking which elements of a successful response are JSON objects."""
    body = when(col("status_code") == HTTP_OK, col("body"))
    return wire.with_parsed_json(responses, "elements", body, json_values.object_flags)


def _response_outcome() -> Column:
    status = col("status_code")
    return (
        when(status.isNull(), "no_answer")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status == HTTP_UNAUTHORIZED, "unauthorized")
        .when(status != HTTP_OK, "http_error")
        .when(
            (array_size("elements") == 0) | json_values.is_null_literal(col("body")),
            "empty",
        )
        .when(col("elements").isNull(), "unreadable")
        .otherwise("ok")
    )


def _object_count() -> Column:
    return array_size(array_remove("elements", False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, its emitted and skipped element counts, and a body excerpt if it failed."""
    return (
        _with_element_flags(responses)
        .withColumns(
            {
                "outcome": _response_outcome(),
                "n_ticks": zeroifnull(_object_count()).cast("bigint"),
            }
        )
        .select(
            "response_id",
            "outcome",
            "n_ticks",
            (zeroifnull(array_size("elements")) - col("n_ticks")).alias("n_skipped"),
            when(~col("outcome").isin("ok", "empty"), excerpt("body")).alias("excerpt"),
        )
    )


def compute_poll_health(responses: DataFrame) -> DataFrame:
    """Compute hourly counts of polls, successes, retries, rate-limited attempts and quotes.

    Responses are deduplicated by poll and attempt. A poll's quote count comes from its first successful attempt.
    """
    attempts = (
        _with_element_flags(responses)
        .withColumn("n_ticks", _object_count())
        .groupBy("poll_id", "attempt")
        .agg(
            *(
                min_by(name, "response_id").alias(name)
                for name in ("fetched_at", "status_code", "n_ticks")
            )
        )
    )
    polls = attempts.groupBy("poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        count("*").alias("n_attempts"),
        count_if(col("status_code") == HTTP_RATE_LIMITED).alias("n_rate_limited"),
        min_by("n_ticks", when(col("n_ticks").isNotNull(), col("attempt"))).alias(
            "n_ticks"
        ),
    )
    return polls.groupBy(period_start("started_at", HOUR).alias("hour_ts")).agg(
        count("*").alias("n_polls"),
        count("n_ticks").alias("n_succeeded"),
        count_if(col("n_attempts") > 1).alias("n_retried"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_rate_limited").alias("n_rate_limited"),
        zeroifnull(F.sum("n_ticks")).alias("n_ticks"),
    )
