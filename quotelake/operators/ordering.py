"""Exact row numbers, ranks and medians for data too large to sort in a single task.

Values such as prices have no natural partitioning, so range partitioning splits the sorted rows into slices
of similar size. The range boundaries are sampled and differ between runs, so the slices are checkpointed
before they are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.functions.numbers import floor_div
from quotelake.operators.slices import SLICE_COLUMN
from quotelake.scratch import reliable_checkpoint

NEIGHBOURHOOD_BLOCK_ROWS = 20_000


def _assign_sorted_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding ``SLICE_COLUMN`` and ``_row``, an id that is consecutive within a slice."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return reliable_checkpoint(
        sorted_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _with_slice_offsets(slice_sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    return slice_sizes.withColumn(
        "_before", F.sum("_size").over(running_window) - col("_size")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, which should have no ties."""
    sliced = _assign_sorted_slices(df, order_by)
    sizes = sliced.groupBy(SLICE_COLUMN).agg(
        count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    offsets = _with_slice_offsets(sizes, []).select(
        SLICE_COLUMN, (col("_before") - col("_first_row")).alias("_shift")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    return (
        sliced.join(broadcast(offsets), SLICE_COLUMN)
        .withColumn(output_col, col("_row") + col("_shift") + 1)
        .drop(SLICE_COLUMN, "_row", "_shift")
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, salt_col: str, output_col: str
) -> DataFrame:
    """Add the descending rank of ``value_col`` within each key, with gaps after ties. Null values get a null rank.

    Tied rows are distributed across slices by ``salt_col``, so a large tie does not cause skew.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    sliced = _assign_sorted_slices(df, [*keys, desc(value_col), salt_col])
    slice_stats = sliced.groupBy(*slice_keys).agg(
        count("*").alias("_size"),
        F.min("_row").alias("_first_row"),
        F.min(struct(col(value_col).alias("value"), "_row")).alias("_lowest"),
    )
    # Ties on a slice's minimum value can extend into later slices, where they keep the rank of the first occurrence.
    min_value_position = col("_before") + col("_lowest._row") - col("_first_row") + 1
    min_value_rank = F.min(min_value_position).over(
        Window.partitionBy(*keys, "_lowest.value")
    )
    boundaries = (
        _with_slice_offsets(slice_stats, keys)
        .withColumn("_tie", struct("_lowest.value", min_value_rank.alias("rank")))
        .select(
            *slice_keys,
            "_before",
            lag("_tie")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias("_tie"),
        )
    )
    rank_in_slice = F.rank().over(
        Window.partitionBy(*slice_keys).orderBy(desc(value_col))
    )
    rank = when(col(value_col) == col("_tie.value"), col("_tie.rank")).when(
        col(value_col).isNotNull(), col("_before") + rank_in_slice
    )
    return (
        sliced.join(boundaries, slice_keys, "left")
        .withColumn(output_col, rank)
        .drop(SLICE_COLUMN, "_row", "_before", "_tie")
    )


def compute_exact_medians(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each key's exact median from one row per key and distinct ``value_col``, weighted by ``count_col``.

    The slice sizes locate the midpoint, so only one or two slices per key are searched. Any ``extra_aggs``
    are computed from the same checkpointed rows.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    sliced = _assign_sorted_slices(counts, [*keys, value_col])
    midpoint = col("_total") / 2
    median_slices = (
        _with_slice_offsets(
            sliced.groupBy(*slice_keys).agg(F.sum(count_col).alias("_size")), keys
        )
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(*keys)))
        .filter(midpoint.between(col("_before"), col("_before") + col("_size")))
    )
    medians = (
        sliced.join(median_slices, slice_keys)
        .withColumn(
            "_upto",
            col("_before")
            + F.sum(count_col).over(Window.partitionBy(*slice_keys).orderBy("_row")),
        )
        .filter(midpoint.between(col("_upto") - col(count_col), col("_upto")))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
    return (
        sliced.groupBy(*keys).agg(*extra_aggs).join(medians, list(keys))
        if extra_aggs
        else medians
    )


def with_centered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    radius: int,
    output_col: str,
    block_rows: int = NEIGHBOURHOOD_BLOCK_ROWS,
) -> DataFrame:
    """Add an array of ``value_col`` over the current row and ``radius`` rows on either side, within each key.

    The sorted rows are split into equal-sized blocks, and rows near a boundary are replicated to the adjacent block.
    """
    block_rows = max(block_rows, 2 * radius)
    numbered = with_global_row_number(df, [*keys, *order_by], "_position")
    position = col("_position")
    block_ids = sequence(
        floor_div(position - radius, block_rows),
        floor_div(position + radius, block_rows),
    )
    centered_window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_position")
        .rowsBetween(-radius, radius)
    )
    return (
        numbered.withColumn("_block", explode(block_ids))
        .withColumn(output_col, collect_list(value_col).over(centered_window))
        .filter(col("_block") == floor_div(position, block_rows))
        .drop("_position", "_block")
    )
