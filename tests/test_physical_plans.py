"""Physical plan checks that result comparisons cannot cover: pushdown, scan and shuffle reuse, and slow operators."""

import re

import pytest

from quotelake.jobs import gold, medallion, silver
from quotelake.plans import bar_history, ingest, market, messages, quality, tick_history
from quotelake.schemas import BARS, TICKS
from quotelake.sources.task_metrics import measure_tasks
from tests.support.rows import bar, make_df, append_parquet_file, tick


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query, execute: bool = False) -> str:
        result_df = query(spark, small_dir)
        if execute:
            result_df.toArrow()
        result_df.explain("simple" if execute else "formatted")
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.snapshot_explode,
        messages.wire_decode_full,
        quality.consumer_lag,
        quality.offset_gap_audit,
        tick_history.change_24h,
        tick_history.rolling_high_low_24h,
        tick_history.running_ath_atl,
        bar_history.ewma_features,
        bar_history.max_drawdown,
        market.top_100_by_market_cap,
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(plan_of, query):
    plan = plan_of(query)
    assert "Scan parquet" in plan
    assert (
        re.findall("CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan)
        == []
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(tick_history.ohlc_candles)
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: .*", plan)
    assert "GreaterThan(current_price,0.0)" in pushed_filters
    assert "market_cap" not in read_schema and "total_volume" not in read_schema


def test_stacked_windows_share_one_shuffle_and_one_sort(plan_of):
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|Window)$",
        plan_of(bar_history.features_gap_aware),
        re.MULTILINE,
    )
    assert operators == ["Exchange", "Sort", "Window", "Window"]


def test_slice_lookback_needs_no_second_scan(plan_of):
    assert plan_of(bar_history.hourly_gap_fill, execute=True).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        tick_history.change_24h,
        tick_history.rolling_high_low_24h,
        tick_history.running_ath_atl,
    ],
)
def test_ticks_are_shuffled_twice_and_never_joined_or_partitioned_by_coin_alone(
    plan_of, query
):
    plan = plan_of(query, execute=True)
    shuffle_keys = [
        re.sub(r"#\d+L?", "", match)
        for match in re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]
    message_keys = [key for key in shuffle_keys if "kafka_offset" in key]
    # The other two shuffles carry only one row per coin and hour.
    assert len(message_keys) == 1 and sorted(set(shuffle_keys) - set(message_keys)) == [
        "coin_id",
        "coin_id, _slice",
    ]
    assert len(shuffle_keys) == 4 and "Join" not in plan


def test_tick_dedup_uses_two_shuffles(plan_of):
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange$", plan_of(quality.tick_dedup), re.MULTILINE)
        )
        == 2
    )


def test_watchlist_semi_join_runs_before_aggregation(plan_of):
    assert re.search(
        r"HashAggregate.*\n.*Project.*\n.*LeftSemi",
        plan_of(quality.watchlist_freshness),
    )


def count_input_and_shuffle_rows(spark, job) -> tuple[int, int]:
    return tuple(
        measure_tasks(spark, job)
        .selectExpr("sum(input_rows)", "sum(shuffle_write_rows)")
        .first()
    )


def test_silver_reads_bronze_once_and_shuffles_only_aggregated_bars(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    append_parquet_file(
        bronze_path, [tick(n, hours=n / 1000) for n in range(5_000)], TICKS
    )
    assert count_input_and_shuffle_rows(
        spark, lambda: silver.build_prices(spark, bronze_path, silver_path)
    ) == (5_000, 2 * 5)


def test_movers_build_scans_history_once_and_refresh_skips_it(spark, tmp_path):
    lake = medallion.LakePaths(str(tmp_path))
    silver.import_archive(
        make_df(spark, [bar("a", hour, 1.0) for hour in range(720)], BARS),
        lake.silver,
        silver.BY_DATE,
    )
    input_rows, shuffle_rows = count_input_and_shuffle_rows(
        spark, lambda: gold.build_movers(spark, lake.silver, lake.gold)
    )
    assert 720 <= input_rows < 720 + 48
    # The window's 24 bars are shuffled twice. The 30 dates add only the date values and one last bar per task.
    assert shuffle_rows < 2 * 24 + 2 * 30 + 10
    assert (
        count_input_and_shuffle_rows(
            spark, lambda: gold.refresh_movers(spark, lake.silver, lake.gold)
        )[0]
        < 96
    )
