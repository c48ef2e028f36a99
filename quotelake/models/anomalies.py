"""Anomaly scores that flag likely feed errors by comparing each tick with its coin's baseline.

Ticks are scored on four signals. Each signal's baseline is a median and a spread estimated from the ticks with
quantile sketches, which are robust to outliers and allow map-side aggregation of hot keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import is_positive, positive_or_null
from quotelake.functions.times import DAY, from_epoch_millis
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.operators.slices import slice_by_time
from quotelake.operators.ticks import deduplicate_ticks
from quotelake.schemas import MESSAGE_ID_COLUMNS

# Minimum spread per signal, on a natural log scale, to avoid false positives for low-variance coins.
MIN_SPREADS = {"price": 0.02, "market_cap": 0.02, "volume": 0.1, "delay": 0.5}

# The interquartile range of a normal distribution in standard deviations.
NORMAL_IQR = 1.349

# Upper bound on scores, also assigned to zero or negative prices.
MAX_SCORE = 1000.0
SKETCH_ACCURACY = 200


def _build_signal_columns() -> dict[str, Column]:
    """Return log-scaled columns for price, market cap, volume and the poll-to-publish delay in seconds."""
    delay_ms = unix_millis("kafka_timestamp") - unix_millis(
        from_epoch_millis("ingest_timestamp")
    )
    return {
        "price": log(positive_or_null("current_price")),
        "market_cap": log(positive_or_null("market_cap")),
        "volume": log(positive_or_null("total_volume")),
        "delay": asinh(delay_ms / 1000),
    }


def score_ticks(
    ticks: DataFrame, threshold: float = 6.0, period: timedelta = DAY
) -> DataFrame:
    """Return each distinct tick with its ``score``, highest-scoring ``signal`` and ``is_anomaly`` flag.

    The score is the largest robust z-score across signals: the absolute deviation from the coin's median for
    that ``period``, divided by the spread.
    """
    group_keys = ["coin_id", "period"]
    signals = deduplicate_ticks(
        ticks.withColumns(
            {**_build_signal_columns(), "period": slice_by_time("event_ts", period)}
        ),
        *group_keys,
        "event_ts",
        "current_price",
        *MIN_SPREADS,
    )
    quartiles = {
        name: percentile_approx(name, [0.25, 0.5, 0.75], SKETCH_ACCURACY)
        for name in MIN_SPREADS
    }
    baselines = aggregate_for_skew_join(
        signals,
        group_keys,
        *(expr.alias(f"usual_{name}") for name, expr in quartiles.items()),
    )

    def score_signal(name: str) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[i] for i in range(3))
        z_score = F.abs(col(name) - median) / greatest(
            (q3 - q1) / NORMAL_IQR, lit(MIN_SPREADS[name])
        )
        score = least(zeroifnull(z_score), lit(MAX_SCORE))
        if name == "price":
            score = when(is_positive("current_price"), score).otherwise(MAX_SCORE)
        return struct(score.alias("score"), lit(name).alias("signal"))

    return (
        signals.join(baselines, group_keys, "left")
        .withColumn("worst", greatest(*map(score_signal, MIN_SPREADS)))
        .select(
            *MESSAGE_ID_COLUMNS,
            "coin_id",
            "event_ts",
            "current_price",
            "worst.score",
            "worst.signal",
        )
        .withColumn("is_anomaly", col("score") >= threshold)
    )
