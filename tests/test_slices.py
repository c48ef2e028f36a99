"""Compare sliced operators with plain Python applied per key, using many small slices and one hot key."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif

from quotelake.operators import ordering, slices
from quotelake.operators.slices import SLICE_COLUMN, RunSpec
from quotelake.schemas import BIGINT, DOUBLE, STRING, schema
from quotelake.session import overridden
from tests.support.rows import make_df, values

RNG = random.Random(11)
SERIES = {
    key: [
        (t, RNG.choice([0.0, 0.0, 0.0, 1.0, 2.0, RNG.random()]))
        for t in sorted(RNG.sample(range(-200, 200), n))
    ]
    for key, n in {"hot": 300, "lone": 1, "pair": 2, "sparse": 12}.items()
}


@pytest.fixture
def rows(spark):
    records = [
        {"key": key, "t": t, "x": x, SLICE_COLUMN: t // 7}
        for key, series in SERIES.items()
        for t, x in series
    ]
    random.Random(1).shuffle(records)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        yield make_df(
            spark,
            records,
            schema(key=STRING, t=BIGINT, x=DOUBLE, **{SLICE_COLUMN: BIGINT}),
        )


def apply_per_key(func) -> list:
    """Apply ``func`` to each key's ordered values and concatenate the results."""
    return [
        result for series in SERIES.values() for result in func([x for _, x in series])
    ]


def collect_ordered(df, column: str) -> list:
    return [row[2] for row in values(df, "key", "t", column)]


def test_running_aggregates_carry_across_slices(rows):
    running_df = slices.with_running_aggregates(
        rows, ["key"], ["t"], top=slices.running_max("x"), sum=slices.total("x")
    )
    assert collect_ordered(running_df, "top") == apply_per_key(
        lambda xs: accumulate(xs, max)
    )
    assert collect_ordered(running_df, "sum") == pytest.approx(
        apply_per_key(accumulate)
    )


def test_lag_and_lead_cross_slice_boundaries(rows):
    assert collect_ordered(
        slices.with_lag(rows, ["key"], "t", "x", "y"), "y"
    ) == apply_per_key(lambda xs: [None, *xs[:-1]])
    lead_df = slices.with_lag(rows, ["key"], desc("t"), "x", "y")
    assert collect_ordered(lead_df, "y") == apply_per_key(lambda xs: [*xs[1:], None])


def test_filter_pushdown_does_not_change_lag_values(rows):
    is_increase = col("x") > col("y")
    pushed_down_df = slices.with_lag(rows, ["key"], "t", "x", "y", where=is_increase)
    post_filtered_df = slices.with_lag(rows, ["key"], "t", "x", "y").filter(is_increase)
    assert values(pushed_down_df, "key", "t", "y") == values(
        post_filtered_df, "key", "t", "y"
    )


@pytest.mark.parametrize("max_gap", [None, 1, 30])
def test_consecutive_runs_are_merged_across_slices(rows, max_gap):
    expected = []
    for key, series in SERIES.items():
        for x, run in groupby(series, key=lambda point: point[1]):
            times = [t for t, _ in run]
            breaks = [
                i
                for i in range(1, len(times))
                if max_gap and times[i] - times[i - 1] > max_gap
            ]
            bounds = zip([0, *breaks], [*breaks, len(times)], strict=True)
            expected += [
                (key, times[start], times[end - 1], x, end - start)
                for start, end in bounds
            ]
    runs_df = slices.find_consecutive_runs(
        rows.withColumn("n", lit(1)),
        ["key"],
        "t",
        RunSpec(["x"], max_gap, {"n": F.sum}),
    )
    assert values(runs_df, "key", "first", "last", "x", "n") == expected


def test_decayed_sums_match_recurrence(rows):
    decayed_df = slices.with_decayed_sums(rows, ["key"], "t", {"x": 0.9})
    assert collect_ordered(decayed_df, "x") == pytest.approx(
        apply_per_key(lambda xs: accumulate(xs, lambda acc, x: x + 0.9 * acc))
    )


def test_global_row_numbers_have_no_gaps(rows):
    numbered_df = ordering.with_global_row_number(
        rows.drop(SLICE_COLUMN), ["key", "t"], "place"
    )
    assert collect_ordered(numbered_df, "place") == list(range(1, rows.count() + 1))


def test_ties_spanning_multiple_slices_share_one_rank(rows):
    ranked_df = ordering.with_descending_rank(
        rows.withColumn("x", nullif("x", lit(2.0))), ["key"], "x", "t", "rank"
    )
    expected = apply_per_key(
        lambda xs: [
            None if x == 2 else 1 + sum(x < other < 2 for other in xs) for x in xs
        ]
    )
    assert collect_ordered(ranked_df, "rank") == expected


@pytest.mark.parametrize("value, index", [("t", 0), ("x", 1)])
def test_medians_are_exact(rows, value, index):
    medians_df = ordering.compute_exact_medians(
        rows.groupBy("key", value).count(), ["key"], value, "count", "median"
    )
    expected = [
        (key, statistics.median(point[index] for point in series))
        for key, series in SERIES.items()
    ]
    assert values(medians_df, "key", "median") == expected


def test_centered_window_crosses_blocks_but_not_keys(rows):
    windowed_df = ordering.with_centered_window(
        rows.drop(SLICE_COLUMN), ["key"], ["t"], "x", 3, "near", block_rows=10
    )
    assert collect_ordered(windowed_df, "near") == apply_per_key(
        lambda xs: [xs[max(0, i - 3) : i + 4] for i in range(len(xs))]
    )
