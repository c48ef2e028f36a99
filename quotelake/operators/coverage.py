"""Data quality checks: reconciliation of bars against ticks, and feed freshness for watchlist coins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from quotelake.functions.times import HOUR, period_start, shift_timestamp
from quotelake.operators.bars import build_hourly_bars
from quotelake.operators.ticks import filter_usable_ticks


def reconcile_bars(bars: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each coin and hour whose stored bar differs from the one rebuilt from ``bronze``, with both prices.

    The ``finding`` is ``missing`` if no bar is stored, ``stale`` if a value differs, and ``unbacked`` if the bar
    has no source tick. Bars from before bronze's first hour are treated as historical and need no source ticks.
    """
    bar_values = struct("price", "market_cap", "volume")
    stored_df = bars.select("coin_id", "ts", bar_values.alias("stored")).distinct()
    expected_df = build_hourly_bars(filter_usable_ticks(bronze)).select(
        "coin_id", "ts", bar_values.alias("expected")
    )
    first_hour = bronze.select(period_start(F.min("kafka_timestamp"), HOUR)).scalar()
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), when(col("ts") >= first_hour, "unbacked"))
        .when(col("stored") != col("expected"), "stale")
    )
    return (
        stored_df.join(expected_df, ["coin_id", "ts"], "full")
        .select(
            "coin_id",
            "ts",
            finding.alias("finding"),
            col("stored.price").alias("stored_price"),
            col("expected.price").alias("tick_price"),
        )
        .filter(col("finding").isNotNull())
    )


def compute_feed_status(
    bronze: DataFrame, coins: DataFrame, max_staleness: timedelta = HOUR
) -> DataFrame:
    """Return the last message time, last quote time and status of each of ``coins``, as of the latest bronze message.

    The ``status`` is ``never_seen`` if the coin has no usable ticks, ``silent`` if none was sent within
    ``max_staleness``, ``stuck`` if ticks still arrive but the latest quote is older than that, and otherwise ``live``.
    """
    watchlist_df = coins.select("coin_id").filter(col("coin_id").isNotNull()).distinct()
    last_seen_df = (
        filter_usable_ticks(bronze.join(coins, "coin_id", "left_semi"))
        .groupBy("coin_id")
        .agg(
            F.max("kafka_timestamp").alias("last_sent_at"),
            F.max("event_ts").alias("last_quote_ts"),
        )
    )
    freshness_cutoff = bronze.select(
        shift_timestamp(F.max("kafka_timestamp"), -max_staleness)
    ).scalar()
    status = (
        when(col("last_sent_at").isNull(), "never_seen")
        .when(col("last_sent_at") < freshness_cutoff, "silent")
        .when(col("last_quote_ts") < freshness_cutoff, "stuck")
        .otherwise("live")
    )
    return watchlist_df.join(last_seen_df, "coin_id", "left").withColumn(
        "status", status
    )
