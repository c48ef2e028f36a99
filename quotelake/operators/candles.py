"""OHLC candles: the open, high, low and close price of a period.

``opening`` and ``closing`` keep their ticks' sort columns, so candles can be merged in any order: into
longer periods, into sliding windows, or with candles that are already stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    timestamp_micros,
    when,
)

from quotelake.functions.numbers import floor_div
from quotelake.functions.times import (
    DAY,
    HOUR,
    to_micros,
    period_start,
    shift_timestamp,
)
from quotelake.operators.bars import (
    MICROS,
    coin_slice_window,
    trailing_hours_window,
    drop_overlap_bars,
    slice_with_hour_overlap,
)
from quotelake.operators.ticks import OFFSETS_PER_BLOCK, first_tick, last_tick

RESOLUTIONS = {"15m": timedelta(minutes=15), "1h": HOUR, "1d": DAY}

# Aggregate function applied to each column when candles are rolled up.
ROLLUP_FUNCTIONS = {"opening": F.min, "closing": F.max, "high": F.max, "low": F.min}


def _tick_ohlc_aggregates() -> list[Column]:
    return [
        first_tick("current_price").alias("opening"),
        last_tick("current_price").alias("closing"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
    ]


def candle_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll several candles up into one."""
    return [agg_func(name).alias(name) for name, agg_func in ROLLUP_FUNCTIONS.items()]


def build_candles(
    ticks: DataFrame, resolutions: Mapping[str, timedelta] = RESOLUTIONS
) -> DataFrame:
    """Build candles at each resolution by rolling up the finest one, which must evenly divide the others.

    Duplicates affect only the tick count, so only each tick's offset is shuffled, in sets of bounded size.
    """
    base_resolution = min(resolutions.values())
    if any(duration % base_resolution for duration in resolutions.values()):
        raise ValueError(f"every resolution must be a multiple of {base_resolution}")
    periods = [
        struct(
            lit(name).alias("resolution"), period_start("start", duration).alias("ts")
        )
        for name, duration in resolutions.items()
    ]
    return (
        ticks.withColumn("start", period_start("event_ts", base_resolution))
        .groupBy(
            "coin_id",
            "start",
            "kafka_partition",
            floor_div("kafka_offset", OFFSETS_PER_BLOCK).alias("block"),
        )
        .agg(
            *_tick_ohlc_aggregates(), size(collect_set("kafka_offset")).alias("n_ticks")
        )
        .select("*", inline(array(*periods)))
        .groupBy("resolution", "coin_id", "ts")
        .agg(*candle_rollup_aggregates(), F.sum("n_ticks").alias("n_ticks"))
        .select(
            "resolution",
            "coin_id",
            "ts",
            col("opening.current_price").alias("open"),
            "high",
            "low",
            col("closing.current_price").alias("close"),
            "n_ticks",
        )
    )


def build_sliding_candles(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Build one candle per coin and hourly ``window_end`` that has a tick in the preceding ``hours``.

    A sliding frame aggregates the hourly candles. Hours without ticks are padded with null candles so that
    the frame is evaluated for those hours too.
    """
    hourly_df = ticks.groupBy(
        "coin_id", period_start("event_ts", HOUR).alias("ts")
    ).agg(*_tick_ohlc_aggregates())
    candle_start = col(MICROS)
    padding_end = least(
        lead(candle_start).over(coin_slice_window()),
        candle_start + to_micros(hours * HOUR),
    )
    padded_df = (
        slice_with_hour_overlap(hourly_df, hours - 1, *ROLLUP_FUNCTIONS)
        .withColumn("reach", padding_end)
        .withColumn(
            "hour",
            explode(sequence(candle_start, col("reach") - 1, lit(to_micros(HOUR)))),
        )
        .withColumns(
            {
                name: when(col("hour") == candle_start, col(name))
                for name in ROLLUP_FUNCTIONS
            }
        )
        .withColumns({"ts": timestamp_micros("hour"), MICROS: col("hour")})
    )
    rolling_aggregates = {
        name: agg_func(name).over(trailing_hours_window(hours))
        for name, agg_func in ROLLUP_FUNCTIONS.items()
    }
    window_end = shift_timestamp("ts", HOUR).alias("window_end")
    return drop_overlap_bars(padded_df.withColumns(rolling_aggregates)).select(
        "coin_id", window_end, *ROLLUP_FUNCTIONS
    )
