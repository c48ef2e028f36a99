"""Signals in a coin's hourly history: anomalies, moving average crossovers and drawdowns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnan,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quotelake.functions.times import DAY, to_micros
from quotelake.operators import slices
from quotelake.operators.bars import time_slice_id, slice_with_hour_overlap
from quotelake.operators.slices import SLICE_COLUMN, RunSpec

# Moving averages within this relative tolerance are treated as equal, so rounding errors do not trigger a crossover.
CROSSING_TOLERANCE = 1e-9


def find_anomaly_episodes(
    features: DataFrame, min_zscore: float = 3.0, max_gap: timedelta = DAY
) -> DataFrame:
    """Sessionize each coin's extreme z-scores into one row per episode, splitting on gaps over ``max_gap``."""
    abs_zscore = F.abs("zscore_1h")
    anomalies = features.filter((abs_zscore >= min_zscore) & ~isnan(abs_zscore)).select(
        "coin_id",
        "ts",
        time_slice_id().alias(SLICE_COLUMN),
        lit(1).alias("n_unusual"),
        (col("zscore_1h") > 0).cast("int").alias("n_up"),
        abs_zscore.alias("peak_zscore"),
    )
    run_spec = RunSpec(
        max_gap=to_micros(max_gap),
        totals={"n_unusual": F.sum, "n_up": F.sum, "peak_zscore": F.max},
    )
    return slices.find_consecutive_runs(
        anomalies, ["coin_id"], unix_micros("ts"), run_spec
    ).select(
        "coin_id",
        timestamp_micros("first").alias("start_ts"),
        timestamp_micros("last").alias("end_ts"),
        *run_spec.totals,
    )


def find_ma_crossovers(features: DataFrame) -> DataFrame:
    """Find the bars where the short moving average crosses above or below the long one."""
    ma_diff = col("ma_24") - col("ma_72")
    tolerance = CROSSING_TOLERANCE * F.abs("ma_72")
    direction = when(ma_diff > tolerance, "up").when(ma_diff < -tolerance, "down")
    trend_bars = features.select(
        "coin_id",
        "ts",
        direction.alias("direction"),
        "price",
        "ma_24",
        "ma_72",
        time_slice_id().alias(SLICE_COLUMN),
    ).filter(col("direction").isNotNull())
    crossovers = slices.with_lag(
        trend_bars,
        ["coin_id"],
        "ts",
        "direction",
        "was",
        where=col("was") != col("direction"),
    )
    return slices.with_lag(
        crossovers, ["coin_id"], "ts", "ts", "previous_cross_ts"
    ).drop("was", SLICE_COLUMN)


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown from its running peak, with peak, trough and recovery timestamps."""
    earliest_tiebreaker = (-unix_micros("ts")).alias("earlier_wins")
    running_peaks = slices.with_running_aggregates(
        slice_with_hour_overlap(bars, 0, "price"),
        ["coin_id"],
        ["ts"],
        peak=slices.running_max(struct("price", earliest_tiebreaker, "ts")),
    )
    depth = 1 - col("price") / col("peak.price")
    drawdown = struct(
        depth.alias("depth"), earliest_tiebreaker, "ts", col("peak.ts").alias("peak_ts")
    )
    # A drawdown ends at the next bar whose price is at its running peak.
    at_peak_ts = when(col("price") >= col("peak.price"), col("ts"))
    slice_drawdowns = (
        running_peaks.withColumn(
            "worst", F.max(drawdown).over(Window.partitionBy("coin_id", SLICE_COLUMN))
        )
        .groupBy("coin_id", SLICE_COLUMN, "worst")
        .agg(
            F.min(at_peak_ts).alias("first_high"),
            F.min(when(col("ts") > col("worst.ts"), at_peak_ts)).alias("recovered_ts"),
        )
    )
    later_slices = (
        Window.partitionBy("coin_id")
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovered_ts = coalesce("recovered_ts", F.min("first_high").over(later_slices))
    has_drawdown = col("deepest.worst.depth") > 0
    return (
        slice_drawdowns.withColumn("recovered_ts", recovered_ts)
        .groupBy("coin_id")
        .agg(F.max(struct("worst", "recovered_ts")).alias("deepest"))
        .select(
            "coin_id",
            col("deepest.worst.depth").alias("max_drawdown"),
            when(has_drawdown, col("deepest.worst.peak_ts")).alias("peak_ts"),
            when(has_drawdown, col("deepest.worst.ts")).alias("trough_ts"),
            when(has_drawdown, col("deepest.recovered_ts")).alias("recovered_ts"),
        )
    )
