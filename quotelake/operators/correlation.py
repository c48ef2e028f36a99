"""Pairwise Pearson correlations between coins over their overlapping hours, computed as per-task matrix products.

This avoids materialising a row per coin pair and hour: each task multiplies two blocks of return series and
emits only the aggregates that the result needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.functions.numbers import is_finite
from quotelake.operators.bars import compute_hourly_returns, time_slice_id
from quotelake.operators.series import SeriesBlock, pack_returns
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.session import enable_pickle_by_value

MOMENTS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def compute_pairwise_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``MOMENTS`` for every pair of rows from ``a`` and ``b``, over the columns where neither is NaN."""
    mask_a = (~np.isnan(a)).astype(float)
    mask_b = (~np.isnan(b)).astype(float).T
    a, b = np.nan_to_num(a), np.nan_to_num(b).T
    return np.stack(
        [mask_a @ mask_b, a @ mask_b, mask_a @ b, a**2 @ mask_b, mask_a @ b**2, a @ b]
    )


def get_top_coins_by_market_cap(bars: DataFrame, n_coins: int) -> DataFrame:
    """Return the top ``n_coins`` coins by latest market cap."""
    market_caps_df = (
        bars.filter(is_finite("market_cap"))
        .groupBy("coin_id")
        .agg(max_by("market_cap", "ts").alias("size"))
    )
    return (
        market_caps_df.orderBy(desc("size"), "coin_id").limit(n_coins).select("coin_id")
    )


def _compute_slice_moments(packed: pa.Table) -> pa.Table:
    """Compute each pair's moments and both coins' min and max returns over their overlapping hours in one slice."""
    packed = packed.sort_by("coin_id")
    block = SeriesBlock(packed)
    returns = block.matrix(np.unique(block.times), np.nan)
    overlapping_returns = [returns[:, ~np.isnan(row)] for row in returns]
    min_returns = np.column_stack(
        [np.fmin.reduce(values, axis=1) for values in overlapping_returns]
    )
    max_returns = np.column_stack(
        [np.fmax.reduce(values, axis=1) for values in overlapping_returns]
    )
    moments = compute_pairwise_moments(returns, returns)
    a, b = np.nonzero(np.triu(moments[0], k=1))
    coin_pairs = {
        "coin_a": packed["coin_id"].take(a),
        "coin_b": packed["coin_id"].take(b),
    }
    ranges = {
        "low_a": min_returns[a, b],
        "high_a": max_returns[a, b],
        "low_b": min_returns[b, a],
        "high_b": max_returns[b, a],
    }
    return pa.table(
        {**coin_pairs, **dict(zip(MOMENTS, moments[:, a, b], strict=True)), **ranges}
    )


def compute_correlation_matrix(
    bars: DataFrame, n_coins: int = 100, min_hours: int = 24
) -> DataFrame:
    """Compute the correlation of hourly returns for each pair of the top ``n_coins`` coins by market cap.

    Moments are computed in a separate task for each time slice, then summed per pair.
    """
    enable_pickle_by_value()
    top_coin_bars = bars.join(
        broadcast(get_top_coins_by_market_cap(bars, n_coins)), "coin_id", "left_semi"
    )
    stats_schema = ", ".join(
        f"{name} double" for name in (*MOMENTS, "low_a", "high_a", "low_b", "high_b")
    )
    pairs_df = (
        pack_returns(
            compute_hourly_returns(top_coin_bars).withColumn(
                SLICE_COLUMN, time_slice_id()
            ),
            "coin_id",
            SLICE_COLUMN,
        )
        .groupBy(SLICE_COLUMN)
        .applyInArrow(
            _compute_slice_moments, f"coin_a string, coin_b string, {stats_schema}"
        )
        .groupBy("coin_a", "coin_b")
        .agg(
            *(F.sum(name).alias(name) for name in MOMENTS),
            (
                (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
            ).alias("both_move"),
        )
    )
    n, sum_a, sum_b, sum_sq_a, sum_sq_b, sum_ab = map(col, MOMENTS)
    denominator = sqrt(F.abs(sum_sq_a - sum_a * sum_a / n)) * sqrt(
        F.abs(sum_sq_b - sum_b * sum_b / n)
    )
    pearson = zeroifnull(try_divide(sum_ab - sum_a * sum_b / n, denominator))
    return pairs_df.filter(n >= min_hours).select(
        "coin_a",
        "coin_b",
        n.cast("bigint").alias("n_hours"),
        when(col("both_move"), greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )
