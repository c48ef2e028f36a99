"""Estimate the common factor of hourly coin returns as the leading singular vector of the hours-by-coins matrix.

The matrix Z stays distributed, partitioned by coin. Block Lanczos iteration finds the leading eigenvector of
Z Z', which has one entry per hour; each pass over Z multiplies a block of trial vectors of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, explode, when

from quotelake.operators.market import MIN_RETURNS
from quotelake.operators.series import SeriesBlock, pack_returns
from quotelake.scratch import reliable_checkpoint
from quotelake.session import enable_pickle_by_value

NUM_TRIAL_VECTORS = 16
MAX_BASIS_VECTORS = 256
MAX_PASSES = 200
CONVERGENCE_TOLERANCE = 1e-7
CELLS_PER_PRODUCT = 4_000_000


class MatrixBlock(NamedTuple):
    """A batch of ``coins`` and their rows of Z', restricted to the ``columns`` where at least one has a return."""

    coins: pa.RecordBatch
    columns: np.ndarray
    z: np.ndarray


def _iter_standardised_blocks(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray
) -> Iterator[MatrixBlock]:
    rows_per_block = max(1, CELLS_PER_PRODUCT // max(1, len(hours)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            coins = batch.slice(start, rows_per_block)
            block = SeriesBlock(coins)
            block_hours = np.unique(block.times)
            returns = block.matrix(block_hours, np.nan)
            centred = returns - np.nanmean(returns, axis=1, keepdims=True)
            z = np.nan_to_num(
                centred / np.nanstd(returns, axis=1, ddof=1, keepdims=True)
            )
            yield MatrixBlock(coins, np.searchsorted(hours, block_hours), z)


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply Z Z' by ``vectors``, computing a partial product per partition and summing them in Spark."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(vectors.shape)
        for _, columns, z in _iter_standardised_blocks(batches, hours):
            partial_sum[columns] += z.T @ (z @ vectors[columns])
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    cells = (
        series.mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return np.asarray(cells.toArrow().sort_by("cell")["value"]).reshape(vectors.shape)


def compute_leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for a positive semi-definite matrix.

    The matrix is accessed only through ``matmul``, which multiplies it by a block of vectors.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((size, NUM_TRIAL_VECTORS))
    ).Q
    products = matmul(basis)
    for _ in range(MAX_PASSES):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:MAX_BASIS_VECTORS]
        rotation = rotation[:, ::-1][:, :MAX_BASIS_VECTORS]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (products - basis * eigenvalues)[:, :NUM_TRIAL_VECTORS]
        # The eigenvector error is roughly residual / eigengap. If the top eigenvalues tie, any of their vectors is valid.
        eigengap = (
            max(eigenvalues[0] - eigenvalues[1], 1e-4 * eigenvalues[0])
            if size > 1
            else eigenvalues[0]
        )
        if (
            len(eigenvalues) == size
            or np.linalg.norm(residuals[:, 0]) <= CONVERGENCE_TOLERANCE * eigengap
        ):
            return float(eigenvalues[0]), basis[:, 0]
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[
            :, len(eigenvalues) :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
    raise ArithmeticError(
        f"the market factor did not settle within {MAX_PASSES} passes"
    )


def compute_factor_loadings(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each coin's loading on the common factor and the share of total variance the factor explains."""
    enable_pickle_by_value()
    series = reliable_checkpoint(
        pack_returns(returns, "coin_id")
        .withColumn("n_returns", F.size("returns").cast("bigint"))
        .filter(
            (col("n_returns") >= min_returns)
            & (array_min("returns") < array_max("returns"))
        )
    )
    hours = np.sort(
        np.asarray(
            series.select(explode("times").alias("time")).distinct().toArrow()["time"]
        )
    )
    eigenvalue, factor = 1.0, np.zeros(0)
    if len(hours):
        eigenvalue, factor = compute_leading_eigenpair(
            lambda vectors: _multiply_gram_matrix(series, hours, vectors), len(hours)
        )
    weights = factor / np.sqrt(eigenvalue)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coins, columns, z in _iter_standardised_blocks(batches, hours):
            yield coins.select(["coin_id", "n_returns"]).append_column(
                "loading", pa.array(z @ weights[columns])
            )

    loadings = reliable_checkpoint(
        series.mapInArrow(project, "coin_id string, n_returns bigint, loading double")
    )
    sign = loadings.select(when(F.sum("loading") < 0, -1).otherwise(1)).scalar()
    # The sum of squares of n standardised returns is n - 1.
    total_variance = loadings.select(F.sum(col("n_returns") - 1)).scalar()
    return loadings.withColumns(
        {
            "loading": col("loading") * sign,
            "explained_share": eigenvalue / total_variance,
        }
    )
