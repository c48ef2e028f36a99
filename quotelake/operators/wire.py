"""Decode JSON messages into typed columns and encode them back. All but the two reports support streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    length,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from quotelake.functions import json_values
from quotelake.functions.numbers import finite_or_null, whole_number
from quotelake.functions.text import redact_url, utf8_text
from quotelake.functions.times import zoned_time
from quotelake.schemas import (
    BIGINT,
    DOUBLE,
    LINEAGE,
    MESSAGE_ID_COLUMNS,
    TICK_PAYLOAD,
    WIRE_FIELDS,
    schema,
)
from quotelake.scratch import reliable_checkpoint

# Wire fields whose names differ from their table columns.
WIRE_TO_COLUMN = {
    "id": "coin_id",
    "ingestTimestamp": "ingest_timestamp",
    "sourceUrl": "source_url",
}
COLUMN_TO_WIRE = {column: field for field, column in WIRE_TO_COLUMN.items()}

DECODED_SCHEMA = schema(
    **{
        WIRE_TO_COLUMN.get(field.name, field.name): field.dataType
        for field in WIRE_FIELDS
    }
)
TIME_COLUMNS = ("ath_date", "atl_date", "last_updated")
LENIENT_NUMERIC_SCHEMA = schema(
    current_price=DOUBLE, market_cap=BIGINT, total_volume=BIGINT
)

MALFORMED_REASONS = ("empty", "not_utf8", "malformed")


def get_wire_name(column: str) -> str:
    return COLUMN_TO_WIRE.get(column, column)


def get_column_schema(*names: str) -> StructType:
    """Return a schema of the named columns with their wire format types."""
    return StructType([DECODED_SCHEMA[name] for name in names])


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, parse: Callable[[Column], Column]
) -> DataFrame:
    """Add a column of parsed JSON, evaluating both ``text`` and the result once per row.

    Catalyst inlines a plain column's expression into every filter that uses it, which would reparse the text
    each time. It cannot push such a filter below a generator, hence the ``explode``.
    """
    json_values.allow_duplicate_json_keys(df.sparkSession)
    return (
        df.withColumn("_text", text)
        .withColumn(output_col, explode(array(parse(col("_text")))))
        .drop("_text")
    )


def to_wire_schema(column_schema: StructType) -> StructType:
    return schema(
        **{get_wire_name(field.name): field.dataType for field in column_schema}
    )


def _payload_columns(column_schema: StructType) -> dict[str, Column]:
    return {name: col(f"payload.{get_wire_name(name)}") for name in column_schema.names}


def with_decoded_columns(
    df: DataFrame, column_schema: StructType, source_col: str = "msg_value"
) -> DataFrame:
    """Decode the JSON in ``source_col`` into ``column_schema`` columns, which are all null unless ``is_object`` is true."""
    wire_schema = to_wire_schema(column_schema)
    return (
        with_parsed_json(
            df,
            "payload",
            utf8_text(source_col),
            lambda text: json_values.decode_object(text, wire_schema),
        )
        .withColumns(
            {**_payload_columns(column_schema), "is_object": col("payload").isNotNull()}
        )
        .drop("payload")
    )


def decode_ticks(
    messages: DataFrame, column_schema: StructType = TICK_PAYLOAD
) -> DataFrame:
    """Decode every message and add a rejection ``reason``, which is null if and only if the message is valid."""
    malformed_reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(utf8_text("msg_value").isNull(), "not_utf8")
        .otherwise("malformed")
    )
    reason = when(~col("is_object"), malformed_reason)
    for column in ("coin_id", "symbol", "name"):
        reason = reason.when(
            coalesce(column, lit("")) == "", f"no_{get_wire_name(column)}"
        )
    reason = reason.when(col("current_price").isNull(), "no_price")
    return (
        with_decoded_columns(messages, column_schema)
        .withColumn("reason", reason)
        .drop("is_object")
    )


def is_accepted() -> Column:
    return col("reason").isNull()


def is_malformed() -> Column:
    return coalesce(col("reason").isin(*MALFORMED_REASONS), lit(False))


def decode_valid_ticks(
    messages: DataFrame, column_schema: StructType = TICK_PAYLOAD
) -> DataFrame:
    """Decode valid messages into ticks, keeping all input columns except the topic and the raw key and value."""
    return (
        decode_ticks(messages, column_schema)
        .filter(is_accepted())
        .drop("reason", "topic", "msg_key", "msg_value")
    )


def decode_all_fields(messages: DataFrame) -> DataFrame:
    """Decode all wire fields of every JSON object without validation, parsing timestamps and redacting the URL."""
    return (
        with_decoded_columns(messages, DECODED_SCHEMA)
        .filter("is_object")
        .withColumns(
            {
                **{name: zoned_time(name) for name in TIME_COLUMNS},
                "source_url": redact_url("source_url"),
            }
        )
        .select(*MESSAGE_ID_COLUMNS, *DECODED_SCHEMA.names)
    )


def _parse_variant_objects(messages: DataFrame, ddl_type: str) -> DataFrame:
    """Keep messages that are a single JSON object, parsed into ``sent`` as a struct or map of variants."""
    parsed_df = with_parsed_json(
        messages,
        "sent",
        utf8_text("msg_value"),
        lambda text: json_values.parse_json_value(text, ddl_type),
    )
    return parsed_df.filter(col("sent").isNotNull())


def decode_leniently(
    messages: DataFrame, column_schema: StructType = LENIENT_NUMERIC_SCHEMA
) -> DataFrame:
    """Decode numeric columns from JSON objects, also accepting quoted numbers, which are counted in ``n_recovered``."""
    strict_columns, recovered_columns = {}, {}
    for field in column_schema:
        raw_value = col("sent")[get_wire_name(field.name)]
        strict_columns[field.name] = json_values.variant_to_number(
            raw_value, field.dataType
        )
        recovered_columns[field.name] = json_values.variant_to_number(
            json_values.parse_quoted_number(raw_value), field.dataType
        )
    variant_schema = schema(
        **{get_wire_name(name): VariantType() for name in column_schema.names}
    )
    return (
        _parse_variant_objects(messages, variant_schema.simpleString())
        .withColumns(recovered_columns)
        .withColumn(
            "n_recovered", len(column_schema) - count_nulls(column_schema.names)
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in strict_columns.items()}
        )
        .drop("sent")
    )


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the null values among ``columns`` in each row."""
    return sum((col(name).isNull().cast("int") for name in columns), lit(0))


def encode_keyed_message(fields: dict[str, Column]) -> list[Column]:
    """Serialize a quote's wire fields to UTF-8 ``msg_key`` and ``msg_value`` columns, including null fields."""
    value = to_json(
        struct(*(column.alias(name) for name, column in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return [
        fields["id"].cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode stored ticks as messages, preserving lineage. Numbers the wire format cannot represent become null."""

    def to_wire_value(field: StructField) -> Column:
        if field.dataType != DOUBLE:
            return col(field.name)
        return (
            whole_number(field.name)
            if DECODED_SCHEMA[field.name].dataType == BIGINT
            else finite_or_null(field.name)
        )

    fields = {get_wire_name(field.name): to_wire_value(field) for field in TICK_PAYLOAD}
    return ticks.select(*LINEAGE.names, *encode_keyed_message(fields))


def decode_trusted_messages(
    messages: DataFrame, column_schema: StructType
) -> DataFrame:
    """Decode with plain ``from_json``, as a consumer would. Messages produced by this project need no validation."""
    payload = from_json(col("msg_value").cast("string"), to_wire_schema(column_schema))
    return (
        messages.withColumn("payload", payload)
        .withColumns(_payload_columns(column_schema))
        .drop("payload")
    )


def rekey_messages(messages: DataFrame) -> DataFrame:
    """Add ``new_key``, the coin ID from the payload, and ``key_state``, how the existing message key compares to it."""
    key_state = (
        when(col("new_key").isNull(), "unkeyable")
        .when(col("msg_key").isNull(), "missing")
        .when(col("msg_key") == col("new_key").cast("binary"), "same")
        .otherwise("different")
    )
    keyed_df = with_decoded_columns(
        messages, get_column_schema("coin_id")
    ).withColumnRenamed("coin_id", "new_key")
    return keyed_df.withColumn("key_state", key_state).drop("is_object")


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("n_messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    ]


def build_source_report(messages: DataFrame) -> DataFrame:
    """Count messages per redacted source URL, and how many of them contained a credential."""
    return (
        _parse_variant_objects(messages, "struct<sourceUrl: variant>")
        .withColumn("url", json_values.variant_to_string(col("sent.sourceUrl")))
        .withColumn("source_url", redact_url("url"))
        .groupBy("source_url")
        .agg(
            *_occurrence_aggregates(),
            count_if(col("url") != col("source_url")).alias("n_redacted"),
        )
        .select("source_url", "n_messages", "n_redacted", "first_seen", "last_seen")
    )


def build_field_report(messages: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, including fields missing from the wire schema."""
    # Each message yields exactly one row at position 0 or null, so the same pass also counts the messages.
    field_stats_df = reliable_checkpoint(
        _parse_variant_objects(messages, "map<string, variant>")
        .select(
            "kafka_timestamp",
            posexplode_outer("sent").alias("position", "field_name", "value"),
        )
        .groupBy("field_name", json_values.json_type(col("value")).alias("json_type"))
        .agg(
            *_occurrence_aggregates(),
            count_if(coalesce("position", lit(0)) == 0).alias("n_leading"),
        )
    )
    return field_stats_df.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "n_messages",
        (col("n_messages") / field_stats_df.select(F.sum("n_leading")).scalar()).alias(
            "share"
        ),
        "first_seen",
        "last_seen",
        col("field_name").isin(WIRE_FIELDS.names).alias("is_known"),
    )
