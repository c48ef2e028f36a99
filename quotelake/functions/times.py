"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_make_timestamp,
    unix_micros,
    when,
    year,
)

from quotelake.functions.columns import ColumnOrName, as_column
from quotelake.functions.numbers import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# yyyy-MM-ddTHH:mm:ss, up to six fractional digits, then Z or a numeric offset.
ZONED_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)

# Inclusive range of epoch milliseconds for the years 1 to 9999.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
MIN_EPOCH_MICROS = 1000 * EPOCH_MILLIS_RANGE[0]


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(
        lit(to_micros(dt - datetime.fromtimestamp(0, timezone.utc)))
    )


def build_time_range_filters(
    ts: ColumnOrName, boundaries: Sequence[datetime]
) -> list[Column]:
    """Build one filter per ``[start, end)`` range split at ascending ``boundaries``; the outer ranges are unbounded."""
    is_before = [
        lit(False),
        *(as_column(ts) < timestamp_literal(boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        ~before_start & before_end for before_start, before_end in pairwise(is_before)
    ]


def date_literal(day: date) -> Column:
    """Build a date literal that, unlike ``lit``, does not depend on the system time zone or calendar."""
    return lit(day.isoformat()).cast("date")


def zoned_time(text: ColumnOrName) -> Column:
    """Parse a valid ISO-8601 timestamp with a zone offset; null for any other string."""
    text = as_column(text)
    return when(text.rlike(ZONED_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def is_epoch_millis(millis: ColumnOrName) -> Column:
    return as_column(millis).between(*EPOCH_MILLIS_RANGE)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_millis(when(is_epoch_millis(millis), as_column(millis)))


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def period_index(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period of length ``duration`` that contains ``ts``."""
    return floor_div(unix_micros(ts), to_micros(duration))


def period_start(ts: ColumnOrName, duration: timedelta) -> Column:
    return timestamp_micros(period_index(ts, duration) * to_micros(duration))


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Return the UTC year, month, day and hour expressions, keyed by column name."""
    date_col = utc_date(ts)
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "hour": utc_hour(ts),
    }


def hour_from_calendar_parts() -> Column:
    """Build the start-of-hour UTC timestamp from the ``calendar_parts`` columns; null if they are invalid."""
    return try_make_timestamp(
        "year", "month", "day", "hour", lit(0), lit(0), lit("UTC")
    )
