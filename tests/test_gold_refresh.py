"""Tests that incremental refreshes of both gold tables match a full rebuild without scanning silver history."""

import os
import re

import pytest

from quotelake.jobs import gold, medallion, silver
from quotelake.plans.gold import medallion_incremental_refresh
from quotelake.schemas import BARS, TICKS
from quotelake.sources.scans import scan_parquet
from quotelake.sources.tables import ParquetTable
from quotelake.sources.task_metrics import measure_tasks
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    bar,
    get_data_file_mtimes,
    make_df,
    append_parquet_file,
    tick,
    unreadable,
    values,
)

HISTORY = [
    *(bar("steady", hour, 10 + hour % 7) for hour in range(-300, 1)),
    *(bar("silent", hour, 10 + hour % 5) for hour in range(-290, -285)),
]


@pytest.fixture
def lake(spark, tmp_path):
    lake = medallion.LakePaths(str(tmp_path))
    silver.import_archive(make_df(spark, HISTORY, BARS), lake.silver, silver.BY_DATE)
    gold.build_features(spark, lake.silver, lake.gold)
    gold.build_movers(spark, lake.silver, lake.gold)
    return lake


@pytest.fixture
def refresh(spark, lake):
    return lambda load_id, *ticks: medallion.refresh(
        make_df(spark, ticks, TICKS), lake.silver, lake.gold, load_id
    )


def assert_matches_full_rebuild(spark, lake):
    rebuild_path = f"{lake.root}/rebuilt"
    gold.build_features(spark, lake.silver, rebuild_path)
    gold.build_movers(spark, lake.silver, rebuild_path)
    for table_factory in (gold.features_table, gold.movers_table, gold.last_bars_table):
        assert_same_rows(
            table_factory(lake.gold).read(spark),
            table_factory(rebuild_path).read(spark),
        )


def test_revised_bars_late_bars_and_reactivated_coins_update_both_tables(
    spark, lake, refresh
):
    refresh(
        1,
        tick(1, "steady", 0.5, 20.0),
        tick(2, "steady", 1.2, 21.0),
        tick(3, "silent", -200, 4.0),
    )
    revisions = (
        tick(4, "steady", 1.7, 22.0),
        tick(5, "steady", -250, 1.0),
        tick(6, "silent", -199.5, 5.0),
    )
    refresh(2, *revisions, tick(7, "silent", 2, 10.0), tick(8, "silent", 3, 10.0))
    assert_matches_full_rebuild(spark, lake)
    reactivated_df = (
        gold.movers_table(lake.gold).read(spark).filter("coin_id = 'silent'")
    )
    assert values(reactivated_df, "vol_24h") == [pytest.approx(0.5**0.5)]


def test_new_coin_or_hour_does_not_read_old_date_partitions(spark, lake, refresh):
    features_path = gold.features_table(lake.gold).path
    with unreadable(lake.silver, except_matching="2025-01"), unreadable(
        features_path, except_matching="2025-01|12-3"
    ):
        refresh(1, tick(1, "fresh", 1, 2.0), tick(2, "steady", 1, 3.0))
    assert_matches_full_rebuild(spark, lake)


def test_refresh_reads_ticks_once_and_skips_completed_load(spark, lake, tmp_path):
    append_parquet_file(
        tmp_path / "ticks",
        (tick(offset, "steady", 1.5) for offset in range(20_000)),
        TICKS,
    )
    ticks_df = scan_parquet(spark, str(tmp_path / "ticks"), TICKS)

    def refresh_and_count_input_rows() -> int:
        task_metrics = measure_tasks(
            spark, lambda: medallion.refresh(ticks_df, lake.silver, lake.gold, 1)
        )
        return sum(values(task_metrics, "input_rows"))

    assert 20_000 <= refresh_and_count_input_rows() < 30_000
    assert refresh_and_count_input_rows() == 0


def test_upsert_reuses_slice_exchange_for_neighbouring_bars(spark, lake, monkeypatch):
    plans = []

    def capture_plan(self, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(ParquetTable, "append", capture_plan)
    gold.upsert_features(make_df(spark, [bar("steady", 1, 3.0)], BARS), lake.gold)
    assert re.search(r"ReusedExchange \[coin_id#\d+, _slice#", plans[0])


def test_refresh_ignores_invalid_duplicate_and_stale_ticks_and_empty_loads(
    spark, lake, refresh
):
    duplicate_tick = tick(1, "fresh", 1.5, 2.0)
    null_offset_tick = tick(None, "fresh", 2, 3.0, kafka_partition=None)
    invalid_ticks = (
        tick(2, None, 1),
        tick(3, "", 1),
        tick(4, "fresh", 3, None),
        tick(5, "fresh", 4, name=None),
    )
    refresh(1, duplicate_tick, duplicate_tick, null_offset_tick, *invalid_ticks)
    refresh(2)
    refresh(3, duplicate_tick, tick(6, "fresh", 1.2, 9.0))
    added_df = (
        gold.features_table(lake.gold)
        .read(spark)
        .filter("coalesce(coin_id, '') NOT IN ('steady', 'silent')")
    )
    assert values(added_df, "coin_id", "ts", "price", "ret_1h") == [
        ("fresh", at(1), 2, None),
        ("fresh", at(2), 3, 0.5),
    ]
    assert_matches_full_rebuild(spark, lake)


def test_incremental_refresh_returns_final_features_without_copying(spark, odd_dir):
    files = medallion_incremental_refresh(spark, odd_dir, boundaries=()).inputFiles()
    assert files and all("/features_hourly/" in file for file in files)


@pytest.mark.parametrize("failing", ["coin_dates", "features_hourly", "top_movers_24h"])
def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, lake, refresh, monkeypatch, failing
):
    refresh_args = (1, tick(1, "steady", 0.5, 20.0), tick(2, "steady", 30, 21.0))
    original_write = ParquetTable.write

    def fail_selected_table_write(self, rows, mode):
        if self.path.endswith(failing):
            raise OSError("killed")
        original_write(self, rows, mode)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(ParquetTable, "write", fail_selected_table_write)
        refresh(*refresh_args)
    refresh(*refresh_args)
    mtimes_after_retry = get_data_file_mtimes(lake.root)
    refresh(*refresh_args)
    assert get_data_file_mtimes(lake.root) == mtimes_after_retry
    assert_matches_full_rebuild(spark, lake)


def test_rebuild_drops_bars_removed_from_silver(spark, lake):
    for bars in ([bar("steady", hour, 1.0) for hour in (-100, -99)], []):
        silver.import_archive(make_df(spark, bars, BARS), lake.silver, silver.BY_DATE)
        gold.build_movers(spark, lake.silver, lake.gold)
        assert values(gold.movers_table(lake.gold).read(spark), "vol_24h") == [
            None
        ] * bool(bars)
        assert gold.last_bars_table(lake.gold).read(spark).isEmpty()


def test_rebuild_without_update_support_writes_only_features_and_movers(spark, lake):
    output_path = f"{lake.root}/plain"
    gold.build_features(spark, lake.silver, output_path, for_updates=False)
    gold.build_movers(spark, lake.silver, output_path, for_updates=False)
    assert sorted(os.listdir(output_path)) == ["features_hourly", "top_movers_24h"]
    assert "_index" not in os.listdir(gold.features_table(output_path).path)
    for table_factory in (gold.features_table, gold.movers_table):
        assert_same_rows(
            table_factory(output_path).read(spark), table_factory(lake.gold).read(spark)
        )


def test_refresh_ignores_stale_auxiliary_tables_after_rebuild_without_update_support(
    spark, lake, refresh
):
    replacement_history = [bar("silent", hour, 50.0) for hour in (-280, -279)] + [
        bar("steady", 0, 7.0)
    ]
    silver.import_archive(
        make_df(spark, replacement_history, BARS), lake.silver, silver.BY_DATE
    )
    gold.build_features(spark, lake.silver, lake.gold, for_updates=False)
    gold.build_movers(spark, lake.silver, lake.gold, for_updates=False)
    refresh(1, tick(1, "silent", 2, 10.0), tick(2, "silent", 3, 10.0))
    assert_matches_full_rebuild(spark, lake)
