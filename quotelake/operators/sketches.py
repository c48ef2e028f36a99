"""Approximate daily statistics from mergeable sketches, whose memory use does not grow with the row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.functions.times import is_epoch_millis, utc_date
from quotelake.operators.ticks import deduplicate_ticks

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _arrival_date() -> Column:
    return utc_date("kafka_timestamp").alias("arrival_date")


def find_frequent_coins(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the coins with at least ``min_share`` of each arrival date's rows, and none below 80% of that share.

    A frequent-items sketch with m counters has an error below 3.5/m of the row count. The sketch is sized for
    an error of ``min_share / 10``, and the threshold is lowered by the same amount.
    """
    tolerance = min_share / 10
    threshold = min_share - tolerance
    max_items = int(1 / (threshold - tolerance)) + 1
    top_k = call_function(
        "approx_top_k", col("coin_id"), lit(max_items), lit(int(3.5 / tolerance))
    )
    return (
        ticks.filter(col("coin_id").isNotNull())
        .groupBy(_arrival_date())
        .agg(top_k.alias("top"), count("*").alias("date_rows"))
        .select("arrival_date", inline("top").alias("coin_id", "est_rows"), "date_rows")
        .filter(col("est_rows") >= threshold * col("date_rows"))
    )


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct coins and quotes per arrival date."""

    def build_hll_sketch(*columns: str) -> Column:
        # Hash the values first, because hll_sketch_agg ignores empty strings.
        all_non_null = concat(*columns).isNotNull()
        return hll_sketch_agg(
            when(all_non_null, xxhash64(*columns)), DISTINCT_SKETCH_BITS
        )

    return ticks.groupBy(_arrival_date()).agg(
        count("*").alias("n_rows"),
        build_hll_sketch("coin_id").alias("coins"),
        build_hll_sketch("coin_id", "last_updated").alias("quotes"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per date from the daily sketches, plus a grand total row with a null date."""
    aggs = [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("coins")).alias("est_coins"),
        hll_sketch_estimate(hll_union_agg("quotes")).alias("est_quotes"),
    ]
    return (
        sketches.groupBy("arrival_date")
        .agg(*aggs)
        .unionByName(sketches.agg(*aggs), allowMissingColumns=True)
    )


def _quantile_columns(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one column per quantile, all computed from the same sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate poll-to-publish latency quantiles in milliseconds per arrival date and Kafka partition."""
    latency = unix_millis("kafka_timestamp") - col("ingest_timestamp")
    return (
        deduplicate_ticks(
            ticks.filter(is_epoch_millis("ingest_timestamp")),
            "kafka_timestamp",
            "ingest_timestamp",
        )
        .groupBy(_arrival_date(), "kafka_partition")
        .agg(
            count("*").alias("n_rows"),
            F.max(latency).alias("max_ms"),
            *_quantile_columns(latency, LATENCY_QUANTILES),
        )
    )


def estimate_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate quantiles of the hourly returns across all coins for each date."""
    return returns.groupBy(utc_date("ts").alias("trade_date")).agg(
        count("*").alias("n_returns"), *_quantile_columns(col("ret"), RETURN_QUANTILES)
    )
