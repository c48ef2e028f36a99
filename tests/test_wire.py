"""Tests for message decoding and encoding. All payloads, including the corrupted ones, are synthetic."""

import itertools
import json
import math
import random

import pytest
from pyspark.sql.functions import col, length

from quotelake.functions import json_values
from quotelake.operators import responses, wire
from quotelake.schemas import MESSAGES, RESPONSES, TICKS, WIRE_FIELDS
from quotelake.sources.topics import FolderTopic
from quotelake.streaming import runner
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    collect_dicts,
    drain,
    make_df,
    append_parquet_file,
    message,
    to_epoch_millis,
    quote,
    response,
    tick,
    values,
)


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(payloads)],
        MESSAGES,
    )


def decode_payloads(spark, *payloads) -> list[dict]:
    return collect_dicts(
        wire.decode_all_fields(make_messages_df(spark, payloads)).orderBy(
            "kafka_offset"
        )
    )


def test_decodes_full_quote_into_typed_columns(spark):
    numeric_fields = {
        "market_cap": 850_000_000_000,
        "market_cap_rank": 1,
        "circulating_supply": 19_500_000.0,
    }
    (row,) = decode_payloads(spark, quote("alpha", 1.5, 45000.5, **numeric_fields))
    assert (
        row.items()
        >= {
            "coin_id": "alpha",
            "current_price": 45000.5,
            "last_updated": at(1.5),
            **numeric_fields,
        }.items()
    )


def test_tolerates_missing_null_and_unknown_fields(spark):
    (row,) = decode_payloads(
        spark,
        {
            "id": "alpha",
            "current_price": None,
            "ID": "other",
            "venue": {"symbol": "nested"},
        },
    )
    assert {name for name, value in row.items() if value is not None} == {
        "kafka_partition",
        "kafka_offset",
        "coin_id",
    }


def test_preserves_boundary_values(spark):
    numeric_fields = {
        "market_cap": 0,
        "total_volume": 2**63 - 1,
        "price_change_percentage_24h": -99.99,
        "atl": 5e-324,
    }
    (row,) = decode_payloads(spark, quote(price=0.0, **numeric_fields))
    assert row.items() >= {"current_price": 0.0, **numeric_fields}.items()


def test_type_mismatch_or_overflow_nulls_only_the_affected_field(spark):
    payload = '{"id": 7, "symbol": true, "name": ["n"], "ath": "1.5", "atl": 1e999, "market_cap": 1e19, "low_24h": 2}'
    (row,) = decode_payloads(spark, payload)
    assert [row[name] for name in ("symbol", "name", "ath", "atl", "market_cap")] == [
        None
    ] * 5
    assert (row["coin_id"], row["low_24h"]) == ("7", 2.0)


def test_json_types_decode_consistently_with_valid_or_mistyped_sibling_field(spark):
    number_literals = ["7", "-2.5", "1e2", "3000000000", "1e999"]
    json_literals = [
        *number_literals,
        "true",
        "null",
        '"7"',
        '""',
        '"true"',
        '"{x}"',
        '"NaN"',
        "{}",
        "[1]",
    ]
    fields = ("name", "ath", "market_cap", "market_cap_rank")
    cases = list(itertools.product(fields, json_literals, ("1", '"mistyped"')))
    rows = decode_payloads(
        spark,
        *(
            f'{{"{field}": {value}, "atl": {sibling}}}'
            for field, value, sibling in cases
        ),
    )
    for (field, literal, _), row in zip(cases, rows, strict=True):
        value = json.loads(literal)
        is_number = type(value) in (int, float) and math.isfinite(value)
        expected = {
            "name": (
                literal
                if literal in number_literals
                else value if isinstance(value, str) else None
            ),
            "ath": float(value) if is_number else None,
            "market_cap": int(value) if is_number else None,
            "market_cap_rank": int(value) if is_number and value < 2**31 else None,
        }
        assert row[field] == expected[field], (field, literal)


@pytest.mark.parametrize(
    "neighbour",
    ["1", '"mistyped"', "[" * 40 + "]" * 40],
    ids=["sound", "mistyped", "deep"],
)
def test_numbers_decode_consistently_in_messages_and_arrays_with_any_sibling_field(
    spark, neighbour
):
    number_literals = [
        "7",
        "7.0",
        "0.00001",
        "12345678.5",
        "1.50",
        "-0",
        "1E+2",
        "1e999",
        "9" * 50,
    ]
    payloads = [
        f'{{"id" : {literal}, "ath": {neighbour}, "name": "\\"id\\": 1.0,"}}'
        for literal in number_literals
    ]
    payloads.append(
        f'{{"\\u0069d":2.50,"ath":{neighbour},"market_cap":9007199254740993.5,"current_price":1e999}}'
    )
    expected = [
        *((literal, '"id": 1.0,', None, None) for literal in number_literals),
        ("2.50", None, 2**53 + 1, None),
    ]
    exploded_df = responses.explode_quotes(
        make_df(spark, [response(1, f"[{' , '.join(payloads)}]")], RESPONSES)
    )
    for rows in (
        decode_payloads(spark, *payloads),
        collect_dicts(exploded_df.orderBy("position")),
    ):
        assert [
            (row["coin_id"], row["name"], row["market_cap"], row["current_price"])
            for row in rows
        ] == expected


def test_explode_quotes_handles_large_strings_and_arrays(spark):
    body = [
        quote("a", name='"],[{\\' * 100_000, junk=list(range(100_000))),
        *[quote("b")] * 5_000,
    ]
    quotes_df = responses.explode_quotes(make_df(spark, [response(1, body)], RESPONSES))
    assert values(
        quotes_df.groupBy(length("name").alias("n")).count(), "n", "count"
    ) == [(4, 5_000), (600_000, 1)]


def test_duplicate_json_key_uses_last_value(spark):
    payload = (
        '{"id": "first", "ath": 1, "atl": {"x": 1, "x": 2}, "id": "last", "ath": "n/a"}'
    )
    (row,) = decode_payloads(spark, payload)
    assert (row["coin_id"], row["ath"]) == ("last", None)
    report_df = wire.build_field_report(make_messages_df(spark, [payload]))
    assert values(report_df, "field_name", "json_type") == [
        ("ath", "string"),
        ("atl", "object"),
        ("id", "string"),
    ]
    assert values(
        responses.explode_quotes(
            make_df(spark, [response(1, f"[{payload}]")], RESPONSES)
        ),
        "coin_id",
    ) == ["last"]


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_json_type(text):
        try:
            return type(json.loads(text, parse_constant=reject_constant))
        except ValueError:
            return None

    rng = random.Random(3)
    fragments = [
        *"{}[],:\"'\\ \t\n0-.e",
        "",
        "NaN",
        "null",
        "/**/",
        "﻿",
        '{"_seal":1}',
        '],"items":[',
    ]
    texts = [
        '{}],"items":[{}',
        "{},{}",
        "[],[]",
        "{}{}",
        '""',
        '[],"x":[]',
        '{"id":01}',
        '[{"id":1.}]',
        "[1,]",
    ]
    for _ in range(4000):
        text = rng.choice(
            [
                '{"id":"a b","x":[1,{"y":-2.5e3}],"ath":10}',
                '[{"id":"a"},1,"x"]',
                "{}",
                "[]",
            ]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randint(0, 1) :]
        texts.append(text)
    elements = json_values.split_json_array(
        col("msg_value").cast("string"), WIRE_FIELDS
    )
    parsed_df = wire.with_decoded_columns(
        make_messages_df(spark, texts), wire.get_column_schema("coin_id", "ath")
    ).select("is_object", elements.isNotNull().alias("is_array"))
    actual = {
        text: (row["is_object"], row["is_array"])
        for text, row in zip(texts, collect_dicts(parsed_df), strict=True)
    }
    assert [
        text
        for text in texts
        if actual[text] != (get_json_type(text) is dict, get_json_type(text) is list)
    ] == []


def test_rejection_reason_is_first_failed_check(spark):
    reason_by_payload = {
        b"": "empty",
        b"\xff{}": "not_utf8",
        "{ not json": "malformed",
        '{"symbol": ""}': "no_id",
        '{"id": 5, "symbol": ""}': "no_symbol",
        '{"id": 5, "symbol": " ", "name": null}': "no_name",
        json.dumps(quote(price="1.5")): "no_price",
        json.dumps(quote(" ", price=-1)): None,
    }
    decoded_df = wire.decode_ticks(make_messages_df(spark, reason_by_payload))
    assert values(decoded_df, "kafka_offset", "reason") == list(
        enumerate(reason_by_payload.values())
    )


def test_rekey_passes_malformed_payload_through_with_null_key(spark):
    rekeyed_df = wire.rekey_messages(
        make_messages_df(spark, ["{ not json", '{"id": null}', '{"id": "beta"}'])
    )
    assert values(rekeyed_df, "kafka_offset", "new_key", "msg_value") == [
        (0, None, b"{ not json"),
        (1, None, b'{"id": null}'),
        (2, "beta", b'{"id": "beta"}'),
    ]


def test_builds_keyed_messages_from_response_with_lineage_and_explicit_nulls(spark):
    responses_df = make_df(
        spark,
        [
            response(
                9, ["skipped", quote("gamma", price=0.45, market_cap=5e13)], hours=2
            )
        ],
        RESPONSES,
    )
    (row,) = collect_dicts(responses.build_quote_messages(responses_df))
    assert (row["kafka_partition"], row["kafka_offset"], row["msg_key"]) == (
        9,
        1,
        b"gamma",
    )
    assert b'"market_cap":50000000000000,' in row["msg_value"]
    assert json.loads(row["msg_value"]) == {
        **dict.fromkeys(WIRE_FIELDS.names),
        **quote("gamma", price=0.45, market_cap=5e13),
        "ingestTimestamp": to_epoch_millis(at(2)),
        "sourceUrl": "https://quotes.example/markets?page=1&api_key=***",
    }


def test_tick_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(5)
    rows = [
        tick(n, price=rng.random() * 10.0 ** rng.randint(-30, 30), name='"\\\n\x00😀')
        for n in range(500)
    ]
    ticks_df = make_df(spark, rows, TICKS)
    decoded_df = wire.decode_valid_ticks(wire.encode_ticks(ticks_df)).select(
        *TICKS.names
    )
    assert collect_dicts(decoded_df.orderBy("kafka_offset")) == collect_dicts(ticks_df)


def test_streaming_decode_matches_batch_decode(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    append_parquet_file(
        topic.path, [message(0, quote(ath=3)), message(1, "[")], MESSAGES
    )
    stream_df = wire.decode_all_fields(topic.stream(spark, str(tmp_path)))
    writer = stream_df.writeStream.format("parquet").option(
        "path", str(tmp_path / "out")
    )
    runner.await_termination(runner.start(writer, drain(tmp_path), "decode"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        wire.decode_all_fields(topic.read(spark)),
    )
