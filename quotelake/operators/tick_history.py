"""Per-tick metrics computed from each coin's tick history.

Ticks are shuffled twice: once to deduplicate replayed messages, and once into slices by coin and hour to avoid
skew from hot coins. Each slice gets the data it needs from other hours through one summary row per coin and hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from quotelake.functions.numbers import finite_or_null, percentage_change
from quotelake.functions.times import DAY, HOUR, shift_timestamp
from quotelake.operators import slices
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.ticks import deduplicate_ticks
from quotelake.schemas import MESSAGE_ID_COLUMNS

COIN_TIME_KEY = ["coin_id", "event_ts"]


def _with_hour_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, slices.slice_by_time("event_ts", HOUR))


def _with_shifted_copies(ticks: DataFrame, offset: timedelta) -> DataFrame:
    """Return each tick plus a copy shifted forward by ``offset`` and flagged ``is_echo``, both sliced by hour."""
    event_ts = when(col("is_echo"), shift_timestamp("event_ts", offset)).otherwise(
        col("event_ts")
    )
    return _with_hour_slice(
        ticks.withColumn("is_echo", explode(lit([False, True]))).withColumn(
            "event_ts", event_ts
        )
    )


def compute_asof_changes(ticks: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute each tick's price and market cap change against the coin's latest tick at least ``lookback`` older.

    The as-of join is implemented as a running maximum: the baseline is the latest shifted copy at or before the tick.
    """
    metric_columns = ("current_price", "market_cap")
    deduped_df = deduplicate_ticks(
        ticks.withColumn("market_cap", finite_or_null("market_cap")),
        *COIN_TIME_KEY,
        *metric_columns,
    )
    timeline_df = _with_shifted_copies(deduped_df, lookback).withColumn(
        "base",
        when(col("is_echo"), struct("event_ts", *MESSAGE_ID_COLUMNS, *metric_columns)),
    )
    return (
        slices.with_running_extremes(timeline_df, ["coin_id"], "event_ts", base=F.max)
        .filter(~col("is_echo"))
        .select(
            *MESSAGE_ID_COLUMNS,
            *COIN_TIME_KEY,
            shift_timestamp("base.event_ts", -lookback).alias("base_ts"),
            (col("current_price") - col("base.current_price")).alias("price_change"),
            percentage_change("current_price", "base.current_price").alias(
                "price_change_percentage"
            ),
            (col("market_cap") - col("base.market_cap")).alias("market_cap_change"),
            percentage_change("market_cap", "base.market_cap").alias(
                "market_cap_change_percentage"
            ),
        )
    )


def compute_trailing_high_low(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Return each tick with its coin's highest and lowest price over the trailing ``hours``.

    A sliding frame would rescan a full day for every tick. Instead, the window is assembled in linear time from
    three parts: the preceding full hours (a summary row that sorts first in the slice), the current hour up to the
    tick, and the remainder of the hour in which the window starts (the shifted copies later in the slice).
    """
    price = col("current_price")
    is_shifted = col("is_echo")
    deduped_df = deduplicate_ticks(ticks, *COIN_TIME_KEY, "current_price").withColumns(
        {"high": price, "low": price}
    )
    full_hours_window = (
        Window.partitionBy("coin_id").orderBy(SLICE_COLUMN).rangeBetween(1 - hours, -1)
    )
    full_hours_df = (
        _with_hour_slice(deduped_df)
        .groupBy("coin_id", SLICE_COLUMN)
        .agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            lit(False).alias("is_echo"),
        )
        .withColumns(
            {
                "high": F.max("high").over(full_hours_window),
                "low": F.min("low").over(full_hours_window),
            }
        )
    )
    hour_window = Window.partitionBy("coin_id", SLICE_COLUMN)
    preceding_window = hour_window.orderBy("event_ts")
    following_window = hour_window.orderBy(desc("event_ts"), is_shifted)

    def trailing_aggregate(spec: slices.RunningAggregate) -> Column:
        preceding_agg = spec.aggregate(when(~is_shifted, col(spec.value))).over(
            preceding_window
        )
        return spec.combine(
            preceding_agg,
            spec.aggregate(when(is_shifted, col(spec.value))).over(following_window),
        )

    extremes = {
        f"high_{hours}h": trailing_aggregate(slices.running_max("high")),
        f"low_{hours}h": trailing_aggregate(slices.least("low")),
    }
    return (
        _with_shifted_copies(deduped_df, hours * HOUR)
        .unionByName(full_hours_df, allowMissingColumns=True)
        .withColumns(extremes)
        .filter(~is_shifted & col("event_ts").isNotNull())
        .select(*MESSAGE_ID_COLUMNS, *COIN_TIME_KEY, "current_price", *extremes)
    )


def compute_all_time_extremes(ticks: DataFrame) -> DataFrame:
    """Compute the all-time high and low as of each tick, when each was first reached, and the percentage change from each."""
    price = col("current_price")
    timeline_df = _with_hour_slice(
        deduplicate_ticks(ticks, *COIN_TIME_KEY, "current_price")
    ).withColumns(
        {
            "top": struct((-price).alias("negated"), "event_ts"),
            "bottom": struct(price, "event_ts"),
        }
    )
    ath = -col("top.negated")
    atl = col("bottom.current_price")
    return slices.with_running_extremes(
        timeline_df, ["coin_id"], "event_ts", top=F.min, bottom=F.min
    ).select(
        *MESSAGE_ID_COLUMNS,
        *COIN_TIME_KEY,
        ath.alias("ath"),
        col("top.event_ts").alias("ath_date"),
        percentage_change(price, ath).alias("ath_change_percentage"),
        atl.alias("atl"),
        col("bottom.event_ts").alias("atl_date"),
        percentage_change(price, atl).alias("atl_change_percentage"),
    )
