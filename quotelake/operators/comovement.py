"""Co-movement groups: connected components of the graph linking coins with highly correlated hourly returns.

Each pair of coins overlaps on a different set of hours, so no per-coin signature can find every edge. Instead, a
category's distinct series are split into blocks of bounded size, and each task compares two blocks (a tile). A task
emits at most one row per series, so even a huge group is never expanded into all its pairs. Tiles that provably
contain no edge are pruned; compute and shuffle for the rest are quadratic in a category's number of distinct series.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    reduce,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quotelake.operators.bars import compute_hourly_returns
from quotelake.operators.catalog import get_coin_categories
from quotelake.operators.components import find_connected_components
from quotelake.operators.correlation import compute_pairwise_moments
from quotelake.operators.ordering import with_global_row_number
from quotelake.operators.series import SeriesBlock, pack_returns
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import reliable_checkpoint, stored
from quotelake.session import enable_pickle_by_value

COINS_PER_BLOCK = 1000
RETURNS_PER_BLOCK = 2_000_000
HOURS_PER_PRODUCT = 2048

# Variance below this fraction of the mean square is treated as floating-point error in a constant series.
NOISE_SHARE = 1e-12

# Tolerance for angle comparisons, in radians; well above their floating-point error.
ANGLE_SLACK = 1e-3


def _compute_adjacency(
    block: SeriesBlock,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    min_hours: int,
    threshold: float,
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs whose correlation is at least ``threshold``."""
    hours = np.unique(block.times)
    matrices = (
        block.matrix(hours[i : i + HOURS_PER_PRODUCT], np.nan)
        for i in range(0, len(hours), HOURS_PER_PRODUCT)
    )
    n, sum_a, sum_b, sum_sq_a, sum_sq_b, sum_ab = sum(
        compute_pairwise_moments(m[left_indices], m[right_indices]) for m in matrices
    )
    scaled_var_a = n * sum_sq_a - sum_a**2
    scaled_var_b = n * sum_sq_b - sum_b**2
    both_vary = (scaled_var_a > NOISE_SHARE * n * sum_sq_a) & (
        scaled_var_b > NOISE_SHARE * n * sum_sq_b
    )
    min_scaled_cov = (
        threshold * np.sqrt(np.abs(scaled_var_a)) * np.sqrt(np.abs(scaled_var_b))
    )
    return (n >= min_hours) & both_vary & (n * sum_ab - sum_a * sum_b >= min_scaled_cov)


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compute_tile_edges(tile: pa.Table, min_hours: int, threshold: float) -> pa.Table:
    """Return one row per linked series, with its number of linked coins and its component root within the tile."""
    tile = tile.sort_by("coin_id")
    block_ids = np.asarray(tile["block"])
    left_indices, right_indices = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    adjacency = np.zeros((tile.num_rows, tile.num_rows), dtype=bool)
    adjacency[np.ix_(left_indices, right_indices)] = _compute_adjacency(
        SeriesBlock(tile), left_indices, right_indices, min_hours, threshold
    )
    adjacency = adjacency | adjacency.T
    # A self-loop counts every coin that shares the series, so subtract the coin itself.
    n_links = adjacency @ np.asarray(tile["n_coins"]) - adjacency.diagonal()
    root_ids = tile["coin_id"].take(_find_local_roots(adjacency))
    return pa.table(
        {"coin_id": tile["coin_id"], "via": root_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _total(values: Column) -> Column:
    return reduce(values, lit(0.0), lambda acc, x: acc + x)


def _dot_product(one: str, other: str) -> Column:
    return _total(zip_with(one, other, lambda a, b: a * b))


def _with_angles(series: DataFrame) -> DataFrame:
    """Add ``hours``, a hash of the timestamps, and the ``angle`` to a pivot series with the same category and hash."""
    means = array_repeat(_total(col("returns")) / size("returns"), size("returns"))
    deviations = zip_with("returns", means, lambda value, mean: value - mean)
    centred_df = series.withColumns({"hours": xxhash64("times"), "centred": deviations})
    pivots_df = aggregate_for_skew_join(
        centred_df, ["category", "hours"], min_by("centred", "coin_id").alias("pivot")
    )
    cosine = try_divide(
        _dot_product("centred", "pivot"),
        sqrt(_dot_product("centred", "centred")) * sqrt(_dot_product("pivot", "pivot")),
    )
    angle = acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))
    return (
        centred_df.join(pivots_df, ["category", "hours"])
        .withColumn("angle", angle)
        .drop("centred", "pivot")
    )


def in_blocks(series: DataFrame, coins_per_block: int) -> DataFrame:
    """Assign each series a ``block`` in its category, co-locating series with equal timestamps and similar angles."""
    ranked_df = with_global_row_number(
        _with_angles(series),
        ["category", get("times", 0), "hours", "angle", "coin_id"],
        "place",
    )
    block_size = greatest(
        least(floor(RETURNS_PER_BLOCK / F.max(size("times"))), lit(coins_per_block)),
        lit(1),
    )
    layout_df = aggregate_for_skew_join(
        ranked_df,
        ["category"],
        F.min("place").alias("first_place"),
        block_size.alias("block_size"),
    )
    block_id = call_function(
        "div", col("place") - col("first_place"), col("block_size")
    )
    return (
        ranked_df.join(layout_df, "category")
        .withColumn("block", block_id)
        .drop("place", "first_place", "block_size")
    )


def find_candidate_tiles(blocked_df: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs (category, left, right) that may contain an edge.

    A pair is pruned if its time ranges do not overlap. It is also pruned if all its series have the same timestamps
    and the blocks' angles differ by more than ``threshold`` allows: correlation is then the cosine of an angle, and
    angles obey the triangle inequality.
    """
    bounds = struct(
        F.min(array_min("times")).alias("start"),
        F.max(array_max("times")).alias("end"),
        when(F.min("hours") == F.max("hours"), F.min("hours")).alias("hours"),
        F.min("angle").alias("least_angle"),
        F.max("angle").alias("greatest_angle"),
    )
    bounds_df = blocked_df.groupBy("category", "block").agg(bounds)
    left_bounds, right_bounds = col("a"), col("b")
    exceeds_max_angle = (
        right_bounds["least_angle"] - left_bounds["greatest_angle"]
        > math.acos(threshold) + ANGLE_SLACK
    )
    can_prune = (left_bounds["end"] < right_bounds["start"]) | (
        (left_bounds["hours"] == right_bounds["hours"]) & exceeds_max_angle
    )
    return (
        bounds_df.toDF("category", "right", "b")
        .withColumn("left", explode(sequence(lit(0), "right")))
        .join(bounds_df.toDF("category", "left", "a"), ["category", "left"])
        .filter(~can_prune.eqNullSafe(True))
        .select("category", "left", "right")
    )


def _build_correlation_edges(
    blocked_df: DataFrame, threshold: float, min_hours: int
) -> DataFrame:
    block_id = explode(array_distinct(array("left", "right")))
    return (
        blocked_df.join(
            find_candidate_tiles(blocked_df, threshold).withColumn("block", block_id),
            ["category", "block"],
        )
        .groupBy("category", "left", "right")
        .applyInArrow(
            lambda tile: _compute_tile_edges(tile, min_hours, threshold),
            "coin_id string, via string, n_links long",
        )
    )


def find_comovement_groups(
    bars: DataFrame,
    catalog: DataFrame,
    threshold: float = 0.9,
    min_hours: int = 48,
    coins_per_block: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Assign every coin to a group by transitively linking highly correlated coins of the same category.

    Coins with identical returns are deduplicated into one series, identified by their lowest coin ID.
    """
    enable_pickle_by_value()
    series_keys = ["category", "digest"]
    coins_df = reliable_checkpoint(
        pack_returns(compute_hourly_returns(bars), "coin_id")
        .filter(
            (size("returns") >= min_hours)
            & (array_min("returns") < array_max("returns"))
        )
        .join(get_coin_categories(catalog), "coin_id")
        .withColumn(
            "digest", struct(xxhash64("times", "returns"), xxhash64("returns", "times"))
        )
    )
    series_aggregates = [first(name).alias(name) for name in ("times", "returns")]
    series_df = stored(
        coins_df.groupBy(*series_keys).agg(
            F.min("coin_id").alias("coin_id"),
            count("*").alias("n_coins"),
            *series_aggregates,
        )
    )
    edges_df = reliable_checkpoint(
        _build_correlation_edges(
            in_blocks(series_df.drop("digest"), coins_per_block), threshold, min_hours
        )
    )
    components_df = (
        series_df.join(
            edges_df.groupBy("coin_id").agg(F.sum("n_links").alias("n_links")),
            "coin_id",
        )
        .join(
            find_connected_components(edges_df, "coin_id", "via").toDF(
                "coin_id", "root"
            ),
            "coin_id",
            "left",
        )
        .select(
            *series_keys,
            coalesce("root", "coin_id").alias("root"),
            "n_coins",
            "n_links",
        )
    )
    groups_df = components_df.join(
        aggregate_for_skew_join(
            components_df, ["root"], F.sum("n_coins").alias("size")
        ),
        "root",
    )
    return (
        bars.select("coin_id")
        .distinct()
        .join(coins_df.join(groups_df, series_keys), "coin_id", "left")
        .select(
            "coin_id",
            coalesce("root", "coin_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
            zeroifnull("n_links").alias("n_links"),
        )
    )
