"""Data quality checks for stored ticks and live messages: validation, null rates, stale quotes and price spikes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
)

from quotelake.functions.columns import ColumnOrName, all_of, as_column
from quotelake.functions.numbers import floor_div
from quotelake.functions.times import HOUR, period_start, utc_date, zoned_time
from quotelake.operators import ordering, slices, wire
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.ticks import IDENTITY_COLUMNS, TICK_ORDER, deduplicate_ticks
from quotelake.schemas import TICK_PAYLOAD
from quotelake.settings import QualitySettings

DEFAULT_QUALITY_SETTINGS = QualitySettings()
MESSAGE_COUNT_COLUMNS = (
    "n_messages",
    "n_valid",
    "n_malformed",
    "n_invalid",
    "n_null_market_cap",
    "n_null_volume",
)
MONITORED_COLUMNS = ("market_cap", "total_volume", "price_change_percentage_24h")
INGEST_COUNT_COLUMNS = (
    "n_messages",
    "n_rejected",
    "n_stored",
    *(f"n_null_{name}" for name in MONITORED_COLUMNS),
)


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid tick must meet. Strings are not trimmed, and any non-null price passes."""
    rules = {
        name: col(name).isNotNull() & (col(name) != "") for name in IDENTITY_COLUMNS
    }
    return {**rules, "current_price": col("current_price").isNotNull()}


def validate(
    ticks: DataFrame, settings: QualitySettings = DEFAULT_QUALITY_SETTINGS
) -> DataFrame:
    """Add ``is_valid`` and ``failed_rules``, and drop invalid rows if ``settings.reject_invalid`` is set.

    When validation is disabled, every row is considered valid.
    """
    rules = _build_validation_rules() if settings.validate else {}
    is_valid = all_of(rules.values())
    failed_rules = concat_ws(
        ",", *(when(~condition, name) for name, condition in rules.items())
    )
    flagged = ticks.withColumns(
        {"is_valid": is_valid, "failed_rules": when(~is_valid, failed_rules)}
    )
    return flagged.filter("is_valid") if settings.reject_invalid else flagged


def _is_within_null_limit(
    null_count: ColumnOrName, row_count_col: str, settings: QualitySettings
) -> Column:
    return 100 * as_column(null_count) <= settings.max_null_percentage * col(
        row_count_col
    )


def compute_daily_null_rates(
    ticks: DataFrame,
    settings: QualitySettings = DEFAULT_QUALITY_SETTINGS,
    columns: Sequence[str] = tuple(TICK_PAYLOAD.names),
) -> DataFrame:
    """Compute the null rate per arrival date and column in a single pass, and check it against the limit."""
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(col(name).isNull()).alias("n_null")
        )
        for name in columns
    ]
    return (
        ticks.groupBy(utc_date("kafka_timestamp").alias("arrival_date"))
        .agg(F.count("*").alias("n_rows"), array(*null_counts).alias("counts"))
        .select("*", inline("counts"))
        .select(
            "arrival_date",
            "column_name",
            "n_rows",
            "n_null",
            (100 * col("n_null") / col("n_rows")).alias("null_percentage"),
            _is_within_null_limit("n_null", "n_rows", settings).alias("passed"),
            _is_within_null_limit(array_max("counts.n_null"), "n_rows", settings).alias(
                "date_passed"
            ),
        )
    )


def _metrics_window_start(settings: QualitySettings) -> Column:
    return period_start(
        "kafka_timestamp", timedelta(seconds=settings.metrics_interval_seconds)
    ).alias("window_start")


def compute_ingest_counts(
    ticks: DataFrame,
    is_stored: Column,
    settings: QualitySettings = DEFAULT_QUALITY_SETTINGS,
) -> DataFrame:
    """Compute ``INGEST_COUNT_COLUMNS`` per Kafka timestamp window.

    Nulls are counted in stored rows only. Counts are additive across batches.
    """
    return ticks.groupBy(_metrics_window_start(settings)).agg(
        F.count("*").alias("n_messages"),
        count_if(~is_stored).alias("n_rejected"),
        count_if(is_stored).alias("n_stored"),
        *(
            count_if(is_stored & col(name).isNull()).alias(f"n_null_{name}")
            for name in MONITORED_COLUMNS
        ),
    )


def columns_over_limit(settings: QualitySettings = DEFAULT_QUALITY_SETTINGS) -> Column:
    """Return a comma-separated list of the monitored columns over the null limit, or null if there are none.

    The input must contain ``INGEST_COUNT_COLUMNS``.
    """
    names = (
        when(~_is_within_null_limit(f"n_null_{name}", "n_stored", settings), name)
        for name in MONITORED_COLUMNS
    )
    return nullif(concat_ws(",", *names), lit(""))


def compute_message_counts(
    messages: DataFrame, settings: QualitySettings = DEFAULT_QUALITY_SETTINGS
) -> DataFrame:
    """Compute ``MESSAGE_COUNT_COLUMNS`` for decoded messages per Kafka timestamp window.

    Counts are additive across batches.
    """
    is_valid = wire.is_accepted()
    is_malformed = wire.is_malformed()
    return messages.groupBy(_metrics_window_start(settings)).agg(
        F.count("*").alias("n_messages"),
        count_if(is_valid).alias("n_valid"),
        count_if(is_malformed).alias("n_malformed"),
        count_if(~is_valid & ~is_malformed).alias("n_invalid"),
        count_if(is_valid & col("market_cap").isNull()).alias("n_null_market_cap"),
        count_if(is_valid & col("total_volume").isNull()).alias("n_null_volume"),
    )


def exceeds_null_limit(settings: QualitySettings = DEFAULT_QUALITY_SETTINGS) -> Column:
    """Return whether the market cap or volume null rate of a window's valid messages exceeds the limit."""
    return ~_is_within_null_limit(
        greatest("n_null_market_cap", "n_null_volume"), "n_valid", settings
    )


def find_stale_quotes(ticks: DataFrame, min_span: timedelta = HOUR) -> DataFrame:
    """Find quotes whose first and last polls are at least ``min_span`` apart, with the coin's next quote time."""
    quotes = (
        ticks.select(
            "coin_id", zoned_time("last_updated").alias("quote_ts"), "ingest_timestamp"
        )
        .dropna()
        .groupBy("coin_id", "quote_ts")
        .agg(
            F.min("ingest_timestamp").alias("first_poll_ms"),
            F.max("ingest_timestamp").alias("last_poll_ms"),
            count_distinct("ingest_timestamp").alias("n_polls"),
        )
        .withColumn(SLICE_COLUMN, slices.slice_by_time("quote_ts", HOUR))
    )
    # try_subtract returns null on 64-bit overflow; a span that large counts as stale.
    span_ms = try_subtract("last_poll_ms", "first_poll_ms")
    is_stale = span_ms.isNull() | (span_ms >= min_span // timedelta(milliseconds=1))
    return slices.with_lag(
        quotes,
        ["coin_id"],
        desc("quote_ts"),
        "quote_ts",
        "next_quote_ts",
        where=is_stale,
    ).drop(SLICE_COLUMN)


def find_price_spikes(
    ticks: DataFrame, radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find ticks priced more than ``factor`` times above or below the centered rolling median.

    The median covers the tick itself and ``radius`` ticks on either side.
    """
    windowed = ordering.with_centered_window(
        deduplicate_ticks(ticks, "coin_id", "event_ts", "current_price"),
        ["coin_id"],
        TICK_ORDER,
        "current_price",
        radius,
        "prices",
    )
    count = size("prices")
    price = col("current_price")
    median = col("local_median")
    median_low, median_high = (
        get("prices", floor_div(index, 2).cast("int")) for index in (count - 1, count)
    )
    return (
        windowed.withColumn("prices", sort_array("prices"))
        .withColumn("local_median", median_low / 2 + median_high / 2)
        .filter((median > 0) & ((price > factor * median) | (price < median / factor)))
        .drop("prices")
    )
