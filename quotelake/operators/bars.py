"""Hourly bars (one price per coin and hour) and windows that never put a coin's full history in one partition.

Each coin's bars are partitioned into time slices. Every slice also gets copies of the earlier bars that its
windows need (the overlap), so ``coin_slice_window()`` followed by ``drop_overlap_bars`` gives the same results
as a window partitioned by coin alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    floor,
    inline,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.functions.numbers import is_finite, is_positive, simple_return
from quotelake.functions.times import HOUR, to_micros, period_start, shift_timestamp
from quotelake.operators.slices import SLICE_COLUMN, slice_by_time
from quotelake.operators.ticks import TICK_ORDER, last_tick

SLICE_LENGTH = timedelta(days=60)

# Bar timestamp in epoch microseconds, used as the sort key for both row and range frames. It is a column
# rather than an expression so that consecutive windows share one sort.
MICROS = "_micros"


def build_hourly_bars(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Build one bar per coin and event hour from the last tick, keeping that tick's timestamp and message ID."""
    latest_tick = last_tick("current_price", "market_cap", "total_volume", order=order)
    return (
        ticks.groupBy("coin_id", period_start("event_ts", HOUR).alias("ts"))
        .agg(latest_tick.alias("tick"))
        .select(
            "coin_id",
            "ts",
            col("tick.current_price").alias("price"),
            "tick.market_cap",
            col("tick.total_volume").alias("volume"),
            col("tick.event_ts").alias("quote_ts"),
            "tick.kafka_partition",
            "tick.kafka_offset",
        )
    )


def filter_valid_bars(rows: DataFrame, *, positive: bool = False) -> DataFrame:
    """Keep rows with a coin ID and a finite (or positive) price. Deduplication is left to each operator."""
    return rows.filter(
        (col("coin_id") != "")
        & (is_positive("price") if positive else is_finite("price"))
    )


def time_slice_id(ts: ColumnOrName = "ts") -> Column:
    return slice_by_time(ts, SLICE_LENGTH)


def coin_slice_window() -> WindowSpec:
    """Return a window partitioned by coin and slice and ordered by time."""
    return Window.partitionBy("coin_id", SLICE_COLUMN).orderBy(MICROS)


def last_bars(n_bars: int) -> WindowSpec:
    return coin_slice_window().rowsBetween(1 - n_bars, 0)


def trailing_hours_window(hours: int) -> WindowSpec:
    return coin_slice_window().rangeBetween(1 - to_micros(hours * HOUR), 0)


def lag_by_hours(column: str, hours: int) -> Column:
    """Return the coin's value exactly ``hours`` hours earlier, or null if there is no bar at that time."""
    offset_micros = to_micros(hours * HOUR)
    return first(column).over(
        coin_slice_window().rangeBetween(-offset_micros, -offset_micros)
    )


def drop_overlap_bars(sliced_df: DataFrame) -> DataFrame:
    """Drop the overlap bars that were copied from other slices."""
    return sliced_df.filter(col(SLICE_COLUMN) == time_slice_id()).drop(MICROS)


def _pack_bars(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect distinct bars into one array per coin and slice, bounded by one bar per hour of the slice."""
    return bars.groupBy("coin_id", SLICE_COLUMN).agg(
        collect_set(struct("ts", *columns)).alias("bars")
    )


def _unpack_bars(packed_df: DataFrame, bars: ColumnOrName = "bars") -> DataFrame:
    return packed_df.select("coin_id", SLICE_COLUMN, inline(bars)).withColumn(
        MICROS, unix_micros("ts")
    )


def slice_with_hour_overlap(
    bars: DataFrame, lookback_hours: int, *columns: str, later: int = 0
) -> DataFrame:
    """Deduplicate and slice bars, with an overlap of ``lookback_hours`` before and ``later`` hours after each slice."""
    slice_ids = sequence(
        time_slice_id(shift_timestamp("ts", -later * HOUR)),
        time_slice_id(shift_timestamp("ts", lookback_hours * HOUR)),
    )
    return _unpack_bars(
        _pack_bars(bars.withColumn(SLICE_COLUMN, explode(slice_ids)), columns)
    )


def slice_with_bar_overlap(
    bars: DataFrame, lookback_bars: int, *columns: str
) -> DataFrame:
    """Deduplicate and slice bars, with an overlap of the coin's previous ``lookback_bars`` bars, regardless of age.

    A single shuffle both deduplicates and partitions the bars; only each slice's latest bars are shuffled again.
    """

    def take_latest(packed_bars: Column) -> Column:
        return F.slice(sort_array(packed_bars, asc=False), 1, lookback_bars)

    packed_df = _pack_bars(bars.withColumn(SLICE_COLUMN, time_slice_id()), columns)
    previous_slices_window = (
        Window.partitionBy("coin_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(-lookback_bars, -1)
    )
    overlap_df = packed_df.select(
        "coin_id",
        SLICE_COLUMN,
        take_latest(
            flatten(collect_list(take_latest(col("bars"))).over(previous_slices_window))
        ).alias("borrowed"),
    )
    return _unpack_bars(
        packed_df.join(overlap_df, ["coin_id", SLICE_COLUMN], "left"),
        concat("borrowed", "bars"),
    )


def with_hourly_return(bars: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated bars with ``columns`` and ``ret``, the one-hour return (null after a gap)."""
    sliced_df = slice_with_hour_overlap(bars, 1, "price", *columns)
    return drop_overlap_bars(
        sliced_df.withColumn("ret", simple_return("price", lag_by_hours("price", 1)))
    )


def compute_hourly_returns(bars: DataFrame) -> DataFrame:
    """Return (coin_id, ts, ret) for each bar that follows another by exactly one hour."""
    return (
        with_hourly_return(bars)
        .filter(col("ret").isNotNull())
        .select("coin_id", "ts", "ret")
    )


def forward_fill_gaps(bars: DataFrame, step_hours: int = 1000) -> DataFrame:
    """Return a row for every hour from a coin's first bar to its last, forward-filling missing hours.

    Gaps are exploded in chunks of ``step_hours`` so that a very long gap never produces one huge array.
    """
    value_columns = ("price", "market_cap", "volume")
    bar = struct("ts", *value_columns)
    lagged_df = drop_overlap_bars(
        slice_with_bar_overlap(bars, 1, *value_columns).withColumn(
            "before", lag(bar).over(coin_slice_window())
        )
    )
    missing_hours = floor(
        (unix_micros("ts") - unix_micros("before.ts") - 1) / to_micros(HOUR)
    ).cast("int")
    observed_range = struct(
        bar.alias("bar"), lit(0).alias("youngest"), lit(0).alias("oldest")
    )
    fill_range = struct(
        col("before").alias("bar"),
        lit(1).alias("youngest"),
        missing_hours.alias("oldest"),
    )
    step_end = least(col("step") + step_hours - 1, col("oldest"))
    return (
        lagged_df.select("coin_id", inline(array(observed_range, fill_range)))
        .filter(col("youngest") <= col("oldest"))
        .withColumn("step", explode(sequence("youngest", "oldest", lit(step_hours))))
        .withColumn("age_hours", explode(sequence("step", step_end)))
        .select(
            "coin_id",
            timestamp_micros(
                unix_micros("bar.ts") + col("age_hours") * to_micros(HOUR)
            ).alias("ts"),
            *(col("bar")[name].alias(name) for name in value_columns),
            (col("age_hours") > 0).alias("is_filled"),
            "age_hours",
        )
    )
