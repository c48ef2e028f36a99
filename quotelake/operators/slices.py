"""Skew-resistant ordered calculations per key: no task has to process all rows of a key.

``Window.partitionBy(key)`` sends every row of a hot key to one task. Here the caller first assigns each
row a slice (column ``SLICE_COLUMN``), such as its hour or a block of offsets, that is non-decreasing in the
sort order. Windows are partitioned by key and slice; only a row or two per slice are combined across slices.

Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    product,
    row_number,
    struct,
    unix_micros,
    when,
)

from quotelake.functions.columns import ColumnOrName, all_of, as_column
from quotelake.functions.numbers import floor_div
from quotelake.functions.times import to_micros

SLICE_COLUMN = "_slice"

AggregateFunction = Callable[[ColumnOrName], Column]


def slice_by_number(value: ColumnOrName, size: int) -> Column:
    """Bucket ``value`` into slices of ``size`` consecutive integers.

    The result is non-nullable. Otherwise a join on it would add a null check to only one side, and the two
    sides could no longer reuse the same scan and shuffle.
    """
    return coalesce(floor_div(value, size), lit(0))


def slice_by_time(ts: ColumnOrName, length: timedelta) -> Column:
    return slice_by_number(unix_micros(ts), to_micros(length))


class RunningAggregate(NamedTuple):
    """An associative aggregate of ``value`` and the function that combines two partial results."""

    value: ColumnOrName
    aggregate: AggregateFunction
    combine: Callable[[Column, Column], Column]


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def least(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def total(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_product(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, product, lambda a, b: coalesce(a * b, a, b))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each named aggregate, computed per key over all rows up to and including the current row."""
    slice_keys = [*keys, SLICE_COLUMN]
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        df.groupBy(*slice_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .select(
            *slice_keys,
            struct(
                *(
                    spec.aggregate(name).over(prior_slices_window).alias(name)
                    for name, spec in aggregates.items()
                )
            ).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_columns = {
        name: spec.combine(
            col("_carried")[name], spec.aggregate(spec.value).over(running_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        df.join(carry_df, slice_keys, "left")
        .withColumns(result_columns)
        .drop("_carried")
    )


def with_running_extremes(
    df: DataFrame, keys: Sequence[str], order: str, **aggregates: AggregateFunction
) -> DataFrame:
    """Replace each named column with its running ``F.min`` or ``F.max`` per key, including ties in ``order``.

    The aggregate of all prior slices is unioned into each slice as an extra row whose null ``order`` sorts first.
    Unlike a join, this sorts the rows only once, which matters on the largest tables.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    per_slice_df = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.unionByName(
            per_slice_df.withColumns(aggregate_over(prior_slices_window)),
            allowMissingColumns=True,
        )
        .withColumns(
            aggregate_over(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order))
        )
        .filter(col(order).isNotNull())
    )


def _interior_slice(slice_window: WindowSpec) -> Column:
    """Return the row's slice, or null for a slice's first and last rows, so a key's boundary rows group together."""
    is_interior = (
        lag(SLICE_COLUMN).over(slice_window).isNotNull()
        & lead(SLICE_COLUMN).over(slice_window).isNotNull()
    )
    return when(is_interior, col(SLICE_COLUMN))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    value_col: str,
    output_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the key's previous row (the next row if ``order`` is descending).

    ``where`` filters the result and may reference the new column. Interior rows that fail it are dropped
    early, before the lag is resolved across slice boundaries.
    """
    where = lit(True) if where is None else where
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    lagged_df = df.withColumns(
        {
            output_col: lag(value_col).over(slice_window),
            "_opens_slice": lag(SLICE_COLUMN).over(slice_window).isNull(),
            "_interior": _interior_slice(slice_window),
        }
    )
    boundary_lag = lag(value_col).over(
        Window.partitionBy(*keys, "_interior").orderBy(order)
    )
    return (
        lagged_df.filter(col("_interior").isNull() | where)
        .withColumn(
            output_col,
            when(col("_opens_slice"), boundary_lag).otherwise(col(output_col)),
        )
        .filter(where)
        .drop("_opens_slice", "_interior")
    )


class RunSpec(NamedTuple):
    """Rules for grouping consecutive rows into runs (gaps and islands) and aggregating each run.

    A row continues a run if it matches the run on the ``same`` columns and starts at most ``max_gap`` after
    its end. ``totals`` maps columns to aggregates, which must be safe to reapply to their own partial results.
    """

    same: Sequence[str] = ()
    max_gap: int | None = None
    totals: Mapping[str, AggregateFunction] = {}


def merge_spans(
    spans: DataFrame, keys: Sequence[str], spec: RunSpec, apart: str | None = None
) -> DataFrame:
    """Merge inclusive integer intervals ``first`` to ``last`` into runs, using one window partition per key.

    Spans may overlap. Adjacent spans with the same value in the ``apart`` column are not merged.
    """
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    conditions = [col(name) == lag(name).over(key_window) for name in spec.same]
    if spec.max_gap is not None:
        max_prior_end = F.max("last").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        conditions.append(col("first") - max_prior_end <= spec.max_gap)
    if apart is not None:
        conditions.append(col(apart) != lag(apart).over(key_window))
    return (
        spans.withColumn("_opens_run", when(all_of(conditions), 0).otherwise(1))
        .withColumn("_run", F.sum("_opens_run").over(key_window))
        .groupBy(*keys, "_run", *spec.same)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg_fn(name).alias(name) for name, agg_fn in spec.totals.items()),
        )
        .drop("_run")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: ColumnOrName, spec: RunSpec
) -> DataFrame:
    """Return one row per maximal run with its ``first`` and ``last`` ``position``, which must be a unique integer."""
    position = as_column(position)
    partial_runs = merge_spans(
        df.withColumns({"first": position, "last": position}),
        [*keys, SLICE_COLUMN],
        spec,
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("first")
    partial_runs = partial_runs.withColumn("_interior", _interior_slice(slice_window))
    return merge_spans(
        partial_runs, [*keys, "_interior"], spec, apart=SLICE_COLUMN
    ).drop("_interior")


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each named column x with its exponentially decayed sum per key: y[i] = x[i] + decay * y[i - 1].

    Within a slice, y[i] is ``decay**i * sum(x[j] / decay**j)``, a plain running sum, plus the carry-over from
    prior slices. ``decay`` raised to a slice's row count must therefore stay well within the range of a double.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys).orderBy(order)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    weights = {name: F.pow(lit(decay), "_step") for name, decay in decays.items()}
    partial_sums_df = df.withColumn(
        "_step", row_number().over(slice_window)
    ).withColumns(
        {
            name: weight * F.sum(col(name) / weight).over(running_window)
            for name, weight in weights.items()
        }
    )

    def compute_carry(name: str) -> Column:
        def merge_slice(acc: Column, slice_end: Column) -> Column:
            return acc * F.pow(lit(decays[name]), slice_end["_step"]) + slice_end[name]

        return F.aggregate("_ends", lit(0.0), merge_slice).alias(name)

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partial_sums_df.groupBy(*slice_keys)
        .agg(
            F.max("_step").alias("_step"),
            *(max_by(name, "_step").alias(name) for name in decays),
        )
        .withColumn(
            "_ends", collect_list(struct("_step", *decays)).over(prior_slices_window)
        )
        .select(*slice_keys, struct(*map(compute_carry, decays)).alias("_carried"))
    )
    result_columns = {
        name: col(name) + weight * col("_carried")[name]
        for name, weight in weights.items()
    }
    return (
        partial_sums_df.join(carry_df, slice_keys, "left")
        .withColumns(result_columns)
        .drop("_step", "_carried")
    )
