"""Coin rankings by market cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    row_number,
    struct,
)

from quotelake.functions.numbers import finite_or_null, floor_div, is_finite
from quotelake.operators import ordering, slices
from quotelake.operators.bars import (
    lag_by_hours,
    drop_overlap_bars,
    time_slice_id,
    slice_with_hour_overlap,
)
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.operators.ticks import get_latest_ticks

PAGE_SIZE = 100


def get_top_coins_per_hour(bars: DataFrame, top_n: int = PAGE_SIZE) -> DataFrame:
    """Return the ``top_n`` coins by market cap for each hour.

    ``is_new`` flags coins that were not in the top list of the previous hour with market cap data.
    Spark applies the limit in each task before the shuffle, so each window partition receives only candidate rows.
    """
    rank_window = Window.partitionBy("ts").orderBy(desc("market_cap"), "coin_id")
    leaderboards = (
        bars.filter(is_finite("market_cap"))
        .select("ts", "coin_id", "market_cap", "price")
        .distinct()
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .groupBy("ts")
        .agg(
            collect_list(struct("position", "coin_id", "market_cap", "price")).alias(
                "board"
            )
        )
        .withColumns({"members": col("board.coin_id"), SLICE_COLUMN: time_slice_id()})
    )
    return (
        slices.with_lag(leaderboards, [], "ts", "members", "members_before")
        .select("ts", inline("board"), "members_before")
        .withColumn("is_new", ~array_contains("members_before", col("coin_id")))
        .drop("members_before")
    )


def paginate_listing(ticks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each coin's latest quote with its page and position, ordered by descending market cap."""
    latest_quotes = get_latest_ticks(
        ticks, "symbol", "current_price", "market_cap"
    ).select(
        "coin_id",
        "symbol",
        "current_price",
        finite_or_null("market_cap").alias("market_cap"),
        "event_ts",
    )
    ranked = ordering.with_global_row_number(
        latest_quotes, [desc_nulls_last("market_cap"), "coin_id"], "place"
    )
    index = col("place") - 1
    return ranked.select(
        "coin_id",
        (floor_div(index, page_size) + 1).cast("int").alias("page"),
        (index % page_size + 1).cast("int").alias("position"),
        "symbol",
        "current_price",
        "market_cap",
        "event_ts",
    )


def compute_hourly_cap_ranks(bars: DataFrame) -> DataFrame:
    """Rank bars by market cap within each hour and compute the rank change from exactly 24 hours earlier."""
    market_caps = (
        bars.select("coin_id", "ts", "market_cap")
        .distinct()
        .withColumn("size", finite_or_null("market_cap"))
    )
    ranked = ordering.with_descending_rank(
        market_caps, ["ts"], "size", "coin_id", "cap_rank"
    )
    sliced = slice_with_hour_overlap(
        ranked.withColumn("cap_rank", col("cap_rank").cast("int")),
        24,
        "market_cap",
        "cap_rank",
    )
    return (
        drop_overlap_bars(
            sliced.withColumn("rank_24h_ago", lag_by_hours("cap_rank", 24))
        )
        .withColumn("places_gained", col("rank_24h_ago") - col("cap_rank"))
        .drop(SLICE_COLUMN)
    )
