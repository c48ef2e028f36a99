"""Strict JSON parsing in which a mistyped field becomes null without affecting the other fields.

Spark's parsers stop after the first JSON value and ignore trailing content. To detect it, these functions
parse the array ``[sentinel, text, sentinel]``. The sentinel holds the hash of the text, so the text cannot
contain it. If both sentinels are at their expected positions, the text was exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    get,
    lit,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from quotelake.functions.numbers import is_finite
from quotelake.schemas import BIGINT, DOUBLE, STRING, schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
JSON_NULL_PATTERN = r"\A[ \t\r\n]*null[ \t\r\n]*\z"
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
JSON_NUMBER_PATTERN = rf"\A *{NUMBER_PATTERN} *\z"
QUOTED_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'

# Matches strings that ``from_json`` may have coerced from a boolean, object, array or reformatted number.
AMBIGUOUS_STRING_PATTERN = (
    r'\A(?:(?:true|false|0|-?\d+\.\d+(?:E-?\d+)?)\z|"-?Infinity"|[{\[])'
)

# Maximum nesting depth of an array element that the regex can match. A flat quote object has depth 1.
MAX_PATTERN_DEPTH = 8


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_sentinels(text: Column) -> Column:
    sentinel = concat(lit('{"_seal":'), xxhash64(text).cast("string"), lit("}"))
    return concat(lit("["), sentinel, lit(","), text, lit(","), sentinel, lit("]"))


def _sentinels_match(
    text: Column, leading_hash: Column, trailing_hash: Column
) -> Column:
    return (leading_hash == trailing_hash) & (trailing_hash == xxhash64(text))


def _null_unless(parsed: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``parsed`` if it satisfies ``predicate``, otherwise null.

    Unlike ``when``, filtering a single-element array evaluates the parse expression only once.
    """
    return get(F.filter(array(parsed), predicate), 0)


def parse_json_value(text: Column, target_type: str) -> Column:
    """Parse ``text`` as ``target_type``, e.g. ``array<variant>``; null unless it is exactly one such JSON value."""

    def is_single_value(items: Column) -> Column:
        return _sentinels_match(
            text, *(try_variant_get(items, f"$[{i}]._seal", "bigint") for i in (0, 2))
        )

    return try_variant_get(
        _null_unless(try_parse_json(_wrap_with_sentinels(text)), is_single_value),
        "$[1]",
        target_type,
    )


def decode_object(text: Column, fields: StructType) -> Column:
    """Parse the top-level ``fields`` into a struct; null unless ``text`` is exactly one JSON object.

    String fields accept strings and numbers, preserving a number's original text. Numeric fields require unquoted
    numbers, and integer fields truncate toward zero. Missing, mistyped and out-of-range values become null.

    Nearly all objects match the schema and need a single ``from_json`` pass. Only the rest are reparsed as
    variants, which preserve each value's JSON type but are over ten times as expensive to convert.
    """
    object_schema = schema(fields, _seal=BIGINT)
    return coalesce(
        _parse_if_schema_matches(text, object_schema),
        _parse_nulling_mistyped_fields(text, object_schema),
    )


def _field_names_of_type(object_schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in object_schema if field.dataType == data_type]


def _parse_if_schema_matches(text: Column, object_schema: StructType) -> Column:
    def matches_schema(root: Column) -> Column:
        leading, record, trailing = (get(root["items"], index) for index in range(3))
        strings, doubles = (
            array(
                *(
                    record[name]
                    for name in _field_names_of_type(object_schema, data_type)
                )
            )
            for data_type in (STRING, DOUBLE)
        )
        needs_fallback = exists(
            strings, lambda s: s.rlike(AMBIGUOUS_STRING_PATTERN)
        ) | exists(doubles, lambda d: ~is_finite(d))
        is_well_formed = root["_corrupt"].isNull() & _sentinels_match(
            text, leading["_seal"], trailing["_seal"]
        )
        return is_well_formed & ~needs_fallback.eqNullSafe(True)

    # Wrap the array in an object, because only a root object can report errors in the corrupt record column.
    document = concat(lit('{"items":'), _wrap_with_sentinels(text), lit("}"))
    root = from_json(
        document,
        schema(items=ArrayType(object_schema), _corrupt=STRING),
        STRICT_JSON_OPTIONS,
    )
    return get(_null_unless(root, matches_schema)["items"], 1)


def _quote_numbers_in_string_fields(text: Column, fields: StructType) -> Column:
    """Quote numeric values in string fields, since every parser would otherwise reformat them.

    A double quote between a letter and a colon can only close a key, so string contents are never modified.
    """
    key_patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name)
        for name in _field_names_of_type(fields, STRING)
    )
    return regexp_replace(
        text,
        rf'("(?:{"|".join(key_patterns)})"\s*:\s*)({NUMBER_PATTERN})(?=[\s,}}])',
        '$1"$2"',
    )


def _parse_preserving_number_text(
    text: Column, fields: StructType, target_type: str
) -> Column:
    return get(
        transform(
            array(_quote_numbers_in_string_fields(text, fields)),
            lambda quoted_text: parse_json_value(quoted_text, target_type),
        ),
        0,
    )


def _parse_nulling_mistyped_fields(text: Column, object_schema: StructType) -> Column:
    def has_valid_type(name: Column, value: Column) -> Column:
        is_valid_string = (
            name.isin(_field_names_of_type(object_schema, STRING))
            & variant_to_string(value).isNotNull()
        )
        return is_valid_string | (name.isin(object_schema.names) & _is_number(value))

    valid_fields = map_filter(
        _parse_preserving_number_text(text, object_schema, "map<string, variant>"),
        has_valid_type,
    )
    return to_variant_object(valid_fields).try_cast(object_schema)


def object_flags(text: Column) -> Column:
    """Return an array flagging which elements are objects; null unless ``text`` is exactly one JSON array."""
    return transform(
        parse_json_value(text, "array<struct<_any: variant>>"),
        lambda element: element.isNotNull(),
    )


def _extract_elements_by_regex(text: Column) -> Column:
    """Extract the elements of a well-formed JSON array by regex; null for other input or too deep nesting."""
    nested_pattern = "(?!)"
    for _ in range(MAX_PATTERN_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]+|{QUOTED_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
        )
    element_pattern = (
        rf'(?:[^"\[\]{{}},]+|{QUOTED_STRING_PATTERN}|{nested_pattern})*+(?=[,\]])'
    )
    # Each match is anchored to the end of the previous one, so the closing bracket matches only if nothing was skipped.
    pattern = rf"(?:\A\s*+\[|\G(?!\A),?)\s*+(\](?=\s*\z)|{element_pattern})"
    tokens = _null_unless(
        regexp_extract_all(text, lit(pattern), 1),
        lambda matches: array_contains(matches, "]"),
    )
    # The parser validates the syntax of a field that is not in the schema without materializing its value.
    syntax_check = from_json(
        concat(lit('{"skipped":'), text, lit("}")),
        "_corrupt string, _ int",
        STRICT_JSON_OPTIONS,
    )
    return when(
        _null_unless(syntax_check, lambda root: root["_corrupt"].isNull()).isNotNull(),
        array_remove(tokens, "]"),
    )


def split_json_array(text: Column, fields: StructType) -> Column:
    """Split a JSON array into one JSON string per element; null unless ``text`` is exactly one JSON array.

    Elements are preserved verbatim. If the array is too deeply nested for the regex, they are reserialized from
    variants in a form from which ``decode_object`` reads the same values for ``fields``.
    """
    reserialized = transform(
        _parse_preserving_number_text(text, fields, "array<variant>"),
        lambda element: to_json(element),
    )
    return coalesce(_extract_elements_by_regex(text), reserialized)


def is_null_literal(text: Column) -> Column:
    return text.rlike(JSON_NULL_PATTERN)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or SQL null if the variant is missing.

    The name is one of ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``.
    """
    type_names = {
        "STRING": "string",
        "VOID": "null",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        value.isNotNull(),
        coalesce(try_element_at(type_map, variant_type), lit("number")),
    )


def variant_to_string(value: Column) -> Column:
    """Cast a variant to a string; null unless it is a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _is_number(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    return (
        (variant_type == "BIGINT")
        | variant_type.startswith("DECIMAL")
        | ((variant_type == "DOUBLE") & is_finite(value.try_cast(DOUBLE)))
    )


def variant_to_number(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, truncating for integer types; null unless it is a JSON number in range."""
    return when(_is_number(value), value.try_cast(data_type))


def parse_quoted_number(value: Column) -> Column:
    """Parse a numeric string such as ``" 1.5 "`` into a numeric variant; null for any other value."""
    text = variant_to_string(value)
    return when(text.rlike(JSON_NUMBER_PATTERN), try_parse_json(text))
