"""Top movers over the last 24 hours, daily leaderboards and daily category statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    size,
    stddev_samp,
    unix_micros,
    when,
)

from quotelake.functions.numbers import finite_or_null, simple_return
from quotelake.functions.times import utc_date
from quotelake.operators import ordering
from quotelake.operators.catalog import get_coin_categories
from quotelake.schemas import BARS

UNKNOWN_CATEGORY = "unknown"


def get_latest_bars(*versions: DataFrame) -> DataFrame:
    """Return each coin's latest bar across ``versions``. On equal timestamps, the later version takes precedence."""
    versioned = (
        bars.select(*BARS.names, lit(index).alias("version"))
        for index, bars in enumerate(versions)
    )
    # A numeric sort key allows hash aggregation, which avoids sorting a long history.
    sort_key = len(versions) * unix_micros("ts") + col("version")
    aggregates = [
        max_by(name, sort_key).alias(name) for name in BARS.names if name != "coin_id"
    ]
    return reduce(DataFrame.union, versioned).groupBy("coin_id").agg(*aggregates)


def rank_top_movers(window_bars: DataFrame, previous_bars: DataFrame) -> DataFrame:
    """Summarise each coin's performance over ``window_bars`` and rank the coins by absolute return.

    ``previous_bars`` holds each coin's last bar before the window, which is needed to compute the first return.
    """
    recent_bars = (
        window_bars.select("coin_id", col("ts").alias("window_ts"), "price", "volume")
        .unionByName(previous_bars.select("coin_id", "price"), allowMissingColumns=True)
        .distinct()
    )
    previous_price = lag("price").over(
        Window.partitionBy("coin_id").orderBy(asc_nulls_first("window_ts"))
    )
    summary = (
        recent_bars.withColumn("ret", simple_return("price", previous_price))
        .filter(col("window_ts").isNotNull())
        .groupBy("coin_id")
        .agg(
            min_by("price", "window_ts").alias("first_price"),
            max_by("price", "window_ts").alias("last_price"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            count("*").alias("n_bars"),
            F.sum(finite_or_null("volume")).alias("volume_sum"),
            simple_return(
                max_by("price", "window_ts"), min_by("price", "window_ts")
            ).alias("ret_24h"),
            stddev_samp("ret").alias("vol_24h"),
        )
    )
    return ordering.with_global_row_number(
        summary, [F.abs("ret_24h").desc_nulls_last(), "coin_id"], "mover_rank"
    )


def coin_days(bars: DataFrame) -> DataFrame:
    """Aggregate bars per coin and UTC date: first and last price, daily return, and closing market cap and volume."""
    return (
        bars.groupBy("coin_id", utc_date("ts").alias("trade_date"))
        .agg(
            min_by("price", "ts").alias("first_price"),
            max_by("price", "ts").alias("last_price"),
            size(collect_set("ts")).cast("bigint").alias("n_bars"),
            max_by(finite_or_null("market_cap"), "ts").alias("market_cap"),
            max_by(finite_or_null("volume"), "ts").alias("volume"),
        )
        .withColumn("day_return", simple_return("last_price", "first_price"))
    )


def build_daily_leaderboards(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers for each date.

    Spark applies the limit in each task before the shuffle, so each window partition receives only candidate rows.
    """
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("day_return").desc(), "coin_id"
    )
    return (
        coin_days(bars)
        .filter(col("day_return") != 0)
        .withColumn("side", when(col("day_return") > 0, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "trade_date",
            "side",
            "position",
            "coin_id",
            "first_price",
            "last_price",
            "n_bars",
            "day_return",
        )
    )


def compute_daily_category_stats(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute market cap, volume and returns per date and category; a null category is the market-wide total."""
    all_categories = lit("")
    keys = ["trade_date", "category"]
    return_counts = (
        coin_days(bars)
        .join(get_coin_categories(catalog), "coin_id", "left")
        .withColumn(
            "category",
            explode(array(coalesce("category", lit(UNKNOWN_CATEGORY)), all_categories)),
        )
        .groupBy(*keys, "day_return")
        .agg(
            count("*").alias("n"),
            F.sum("market_cap").alias("market_cap"),
            F.sum("volume").alias("volume"),
        )
    )
    aggregates = [
        F.sum("n").alias("n_coins"),
        F.sum("market_cap").alias("market_cap"),
        F.sum("volume").alias("volume"),
        (F.sum(col("day_return") * col("n")) / F.sum("n")).alias("mean_return"),
    ]
    daily_stats = ordering.compute_exact_medians(
        return_counts, keys, "day_return", "n", "median_return", aggregates
    )
    return daily_stats.withColumn("category", nullif("category", all_categories))
