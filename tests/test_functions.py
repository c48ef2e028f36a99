"""Tests for the timestamp, numeric and text column functions."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import array

from quotelake.functions import numbers, text, times
from quotelake.schemas import BIGINT, BINARY, DOUBLE, STRING, TIMESTAMP, schema
from tests.support.rows import collect_dicts, make_df


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases: dict) -> None:
        input_df = make_df(
            spark, [{"x": value} for value in cases], schema(x=data_type)
        )
        results = [
            row["y"]
            for row in collect_dicts(input_df.select(column_fn("x").alias("y")))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_parses_only_valid_zoned_timestamps(check):
    invalid_inputs = [
        None,
        "",
        "2024-01-15",
        "2024-01-15T10:30:00",
        "2024-01-15 10:30:00Z",
        "2024-01-15T10:30:00Z\n",
        "2024-01-15T10:30:00.1234567Z",
        "2024-01-15T10:30:00+0100",
        "2024-01-15T24:00:00Z",
        "2024-01-15T10:30:60Z",
        "2023-02-29T10:30:00Z",
        "0000-01-01T00:00:00Z",
    ]
    valid_cases = {
        "2024-01-15T10:30:00.000Z": utc_datetime(2024, 1, 15, 10, 30),
        "2024-01-15T16:00:00+05:30": utc_datetime(2024, 1, 15, 10, 30),
        "2024-02-29T23:00:00.000001-08:00": utc_datetime(2024, 3, 1, 7, 0, 0, 1),
    }
    check(times.zoned_time, STRING, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_epoch_millis_convert_only_within_supported_range(check):
    min_millis, max_millis = times.EPOCH_MILLIS_RANGE
    cases = {
        min_millis: utc_datetime(1, 1, 1),
        max_millis: utc_datetime(9999, 12, 31, 23, 59, 59, 999000),
        min_millis - 1: None,
        max_millis + 1: None,
    }
    check(times.from_epoch_millis, BIGINT, {**cases, 2**63 - 1: None, None: None})


def test_period_start_rounds_down_before_and_after_epoch(check):
    cases = {
        utc_datetime(1969, 12, 31, 23, 59, 59, 999999): utc_datetime(1969, 12, 31, 23),
        utc_datetime(2024, 3, 10, 5): utc_datetime(2024, 3, 10, 5),
    }
    check(lambda x: times.period_start(x, times.HOUR), TIMESTAMP, cases)


def test_day_shift_is_24_hours_across_session_dst_transition(check):
    check(
        lambda x: times.shift_timestamp(x, times.DAY),
        TIMESTAMP,
        {utc_datetime(2024, 3, 9, 12): utc_datetime(2024, 3, 10, 12)},
    )


def test_calendar_parts_use_utc(check):
    check(
        lambda x: array(*times.calendar_parts(x).values()),
        TIMESTAMP,
        {utc_datetime(2025, 1, 1, 0, 5): [2025, 1, 1, 0]},
    )


def test_doubles_truncate_toward_zero_within_int64_range(check):
    cases = {
        10.7: 10,
        -10.7: -10,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    check(numbers.whole_number, DOUBLE, cases)


def test_decodes_only_valid_utf8(check):
    check(
        text.utf8_text,
        BINARY,
        {
            "é😀".encode(): "é😀",
            b"": "",
            b"\xff": None,
            b"\xed\xa0\x80": None,
            None: None,
        },
    )


def test_excerpt_truncates_by_code_points(check):
    check(
        text.excerpt,
        STRING,
        {"😀" * 200: "😀" * 200, "😀" * 201: "😀" * 200 + "...", None: None},
    )


def test_redact_url_masks_credentials_and_is_idempotent(check):
    # The credentials are fake test values.
    safe_url = "https://h/key=kept&token=kept?note=key&key&x=token=kept"
    cases = {
        "https://h/p?a=1&api_KEY=s3cret&b=2": "https://h/p?a=1&api_KEY=***&b=2",
        "https://h/p?token=a=b?c&Keys=#key=kept": "https://h/p?token=***&Keys=***#key=kept",
        safe_url: safe_url,
        "https://h/p?key=line\nbreak": "https://h/p?key=***",
        "": "",
        None: None,
    }
    check(text.redact_url, STRING, cases)
    check(lambda x: text.redact_url(text.redact_url(x)), STRING, cases)
