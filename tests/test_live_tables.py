"""Streaming tables reach the same final state regardless of input order, batching, restarts or replays."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from quotelake.jobs import gold, silver
from quotelake.plans import live_sql
from quotelake.schemas import MESSAGES, TICKS
from quotelake.settings import QualitySettings
from quotelake.sources import updates
from quotelake.sources.dataset import TABLE_SCHEMAS, Dataset
from quotelake.sources.scans import stream_parquet
from quotelake.sources.tables import ParquetTable
from quotelake.sources.task_metrics import measure_tasks
from quotelake.streaming import boards, dedup, lateness, monitoring, prices
from quotelake.streaming.runner import MicroBatch, await_termination
from tests.support.compare import assert_same_rows, run_sql
from tests.support.odd_tables import generate_edge_case_rows
from tests.support.rows import (
    at,
    get_data_file_mtimes,
    drain,
    make_df,
    append_parquet_file,
    message,
    quote,
    tick,
    unreadable,
    values,
)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes one file per batch, runs the stream to completion and returns the table path."""

    def run_batches(start, input_schema, *batches, **options) -> str:
        for rows in batches:
            append_parquet_file(tmp_path / "input", rows, input_schema)
        stream_df = stream_parquet(
            spark, str(tmp_path / "input"), input_schema, max_files_per_trigger=1
        )
        await_termination(
            start(stream_df, str(tmp_path / "table"), drain(tmp_path), **options)
        )
        return str(tmp_path / "table")

    return run_batches


@pytest.fixture
def check(spark, tmp_path, odd_dir, run):
    def check_final_state(start, table_name, read_table, sql) -> None:
        rows = generate_edge_case_rows()[table_name]
        input_schema = TABLE_SCHEMAS[table_name]
        random.Random(2).shuffle(rows)
        run(start, input_schema, rows[0::3], rows[1::3])
        delete_last_commit(drain(tmp_path).checkpoint)
        path = run(start, input_schema, rows[2::3], [])
        expected = run_sql(sql, odd_dir)
        assert_same_rows(read_table(path).select(*expected.column_names), expected)

    return check_final_state


@pytest.mark.parametrize(
    "start, source, table_at, sql",
    [
        (
            prices.start_hourly_prices,
            "topic_messages",
            silver.prices_table,
            "STREAM_PRICES_HOURLY",
        ),
        (
            prices.start_hourly_features,
            "price_archive",
            gold.features_table,
            "STREAM_FEATURES_HOURLY",
        ),
        (
            lateness.start_late_tick_routing,
            "market_ticks",
            lateness.closed_prices_table,
            "STREAM_LATE_TICK_ROUTING",
        ),
        (
            monitoring.start_quality_metrics,
            "topic_messages",
            monitoring.metrics_table,
            "STREAM_QUALITY_METRICS",
        ),
        (
            boards.start_sliding_movers,
            "market_ticks",
            boards.sliding_movers_table,
            "STREAM_SLIDING_MOVERS",
        ),
    ],
)
def test_final_state_matches_sql(spark, check, start, source, table_at, sql):
    check(
        start, source, lambda path: table_at(path).read(spark), getattr(live_sql, sql)
    )


def test_final_sessions_match_sql(spark, check):
    def read_table(path):
        return monitoring.read_sessions(spark, path)

    check(
        monitoring.start_feed_sessions,
        "market_ticks",
        read_table,
        live_sql.STREAM_FEED_SESSIONS,
    )


def test_final_quote_board_matches_sql(spark, check, odd_dir):
    def start(ticks_df, path, settings):
        return boards.start_quote_board(
            ticks_df, Dataset(spark, odd_dir).read("coin_catalog"), path, settings
        )

    check(
        start,
        "market_ticks",
        lambda path: boards.quote_board_table(path).read(spark),
        live_sql.STREAM_LATEST_QUOTE,
    )


def test_dedup_emits_each_quote_exactly_once(spark, check):
    expected_sql = f"SELECT DISTINCT coin_id, event_ts FROM ({live_sql.QUOTE_COPIES})"
    check(
        dedup.start_first_sightings,
        "market_ticks",
        lambda path: dedup.quotes_table(path).read(spark),
        expected_sql,
    )


@pytest.mark.parametrize(
    "horizon, offsets", [(None, [0, 1, 4]), (timedelta(hours=2), [0, 1])]
)
def test_dedup_keeps_first_occurrence_and_drops_late_ticks_only_with_horizon(
    spark, run, horizon, offsets
):
    run(
        dedup.start_first_sightings,
        TICKS,
        [tick(0, hours=0), tick(1, hours=50)],
        horizon=horizon,
    )
    second_batch = [
        tick(2, hours=0, price=9.0),
        tick(3, hours=50, price=9.0),
        tick(4, hours=1),
    ]
    path = run(dedup.start_first_sightings, TICKS, second_batch, horizon=horizon)
    assert values(dedup.quotes_table(path).read(spark), "kafka_offset") == offsets


def test_dedup_loads_backlog_into_empty_table_in_one_pass_without_caching(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.delattr(dedup, "cached")
    backlog = [tick(n, hours=n // 2 / 3600) for n in range(600)]
    task_metrics_df = measure_tasks(
        spark, lambda: run(dedup.start_first_sightings, TICKS, backlog)
    )
    assert sum(values(task_metrics_df, "input_rows")) == 600
    assert dedup.quotes_table(str(tmp_path / "table")).read(spark).count() == 300


def test_dedup_handles_empty_batches_and_ticks_with_null_fields(spark, run):
    path = run(
        dedup.start_first_sightings,
        TICKS,
        [],
        [tick(1, coin=None), tick(2, price=None), tick(3, name="")],
    )
    assert dedup.quotes_table(path).read(spark).isEmpty() and not get_data_file_mtimes(
        path
    )
    edge_case_ticks = [
        tick(None, kafka_partition=None),
        tick(4, hours=1, last_updated=None, ingest_timestamp=None),
    ]
    run(dedup.start_first_sightings, TICKS, 2 * edge_case_ticks)
    mtimes_before = get_data_file_mtimes(path)
    run(dedup.start_first_sightings, TICKS, [], edge_case_ticks)
    assert get_data_file_mtimes(path) == mtimes_before
    assert values(dedup.quotes_table(path).read(spark), "event_ts", "kafka_offset") == [
        (at(0), None),
        (at(1), 4),
    ]


def test_dedup_recognises_quotes_left_only_in_journal_by_interrupted_compaction(
    spark, run, monkeypatch
):
    def fail_mid_write(self, df, mode):
        shutil.rmtree(next(Path(self.path).glob("event_hour=*")))
        raise OSError("killed")

    table = dedup.quotes_table(run(dedup.start_first_sightings, TICKS, [tick(0)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(ParquetTable, "write", fail_mid_write)
        updates.compact(spark, table)
    run(dedup.start_first_sightings, TICKS, [tick(1), tick(2, hours=0.5)])
    assert values(table.read(spark), "kafka_offset") == [0, 2]


def test_late_ticks_keep_all_columns_and_allowed_delay_is_configurable(spark, run):
    late_tick = tick(
        2, hours=0.9, price=3.0, kafka_timestamp=at(1.5) + timedelta(microseconds=1)
    )
    batch = [tick(1, hours=0.5, price=2.0, kafka_timestamp=at(1.5)), late_tick]
    path = run(
        lateness.start_late_tick_routing,
        TICKS,
        batch,
        [late_tick],
        allowed_delay=timedelta(minutes=30),
    )
    assert values(
        lateness.closed_prices_table(path).read(spark), "price", "n_on_time", "n_late"
    ) == [(2.0, 1, 1)]
    assert values(lateness.late_ticks_table(path).read(spark), *late_tick) == [
        tuple(late_tick.values())
    ]


def test_batch_is_cached_twice_only_when_filtering_previously_seen_ticks(
    spark, tmp_path
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def get_unseen_offsets_and_cache_count(
        batch_id: int, offsets: list[int]
    ) -> tuple[list[int], int]:
        batch = MicroBatch(
            make_df(spark, map(tick, offsets), TICKS), batch_id, "stream", False
        )
        cached_before = get_cached_rdd_ids()
        with dedup.unseen_ticks(batch, drain(tmp_path)) as unseen_df:
            return values(unseen_df, "kafka_offset"), len(
                get_cached_rdd_ids() - cached_before
            )

    assert get_unseen_offsets_and_cache_count(0, [1, 2, 2]) == ([1, 2], 1)
    assert get_unseen_offsets_and_cache_count(1, [3]) == ([3], 1)
    assert get_unseen_offsets_and_cache_count(2, [3, 4]) == ([4], 2)


def test_routing_counts_edge_case_ticks_once_and_writes_no_files_without_new_ticks(
    spark, run, tmp_path
):
    invalid_ticks = [tick(1, coin=None), tick(2, price=None), tick(3, symbol="")]
    valid_ticks = [
        tick(4, price=2.0, last_updated=None),
        tick(None, kafka_partition=None),
    ]
    path = run(lateness.start_late_tick_routing, TICKS, invalid_ticks, 2 * valid_ticks)
    mtimes_before = get_data_file_mtimes(path), get_data_file_mtimes(
        tmp_path / "checkpoint"
    )
    run(lateness.start_late_tick_routing, TICKS, valid_ticks[:1], [])
    assert (
        get_data_file_mtimes(path),
        get_data_file_mtimes(tmp_path / "checkpoint"),
    ) == mtimes_before
    assert values(
        lateness.closed_prices_table(path).read(spark), "price", "n_on_time", "n_late"
    ) == [(2.0, 2, 0)]
    assert not lateness.late_ticks_table(path).exists(spark)


def test_repair_revises_hour_only_if_its_last_tick_arrived_late(spark, run):
    on_time_ticks = [tick(0, hours=0.5), tick(1, hours=1.5), tick(2, hours=2.5)]
    late_ticks = [
        tick(n, hours=hours, price=9.0, kafka_timestamp=at(30))
        for n, hours in enumerate([0.2, 1.8, 3, -1], 3)
    ]
    path = run(lateness.start_late_tick_routing, TICKS, on_time_ticks + late_ticks)
    for _ in range(2):
        lateness.repair_late_hours(spark, path, since=at(0).date())
    assert values(
        lateness.repaired_prices_table(path).read(spark),
        "ts",
        "closed_price",
        "price",
        "is_revised",
    ) == [
        (at(0), 1.0, 1.0, False),
        (at(1), 1.0, 9.0, True),
        (at(3), None, 9.0, True),
    ]


def test_late_tick_merges_two_sessions_across_midnight(spark, run):
    path = run(
        monitoring.start_feed_sessions, TICKS, [tick(0, hours=-2), tick(1, hours=2)]
    )
    assert values(monitoring.read_sessions(spark, path), "silent_since") == [
        None,
        at(-2),
    ]
    run(monitoring.start_feed_sessions, TICKS, [tick(2, hours=0)])
    merged_df = monitoring.read_sessions(spark, path)
    assert values(merged_df, "session_start", "session_end", "n_ticks") == [
        (at(-2), at(2), 3)
    ]


def test_metrics_interval_and_null_threshold_are_configurable(spark, run):
    batch = [
        message(0, quote(market_cap=1, total_volume=1), 0.1),
        message(1, quote(), 0.9),
        message(2, quote(), 1),
    ]
    rules = QualitySettings(max_null_percentage=50, metrics_interval_seconds=3600)
    metrics_df = monitoring.metrics_table(
        run(monitoring.start_quality_metrics, MESSAGES, batch, rules=rules)
    ).read(spark)
    assert values(metrics_df, "window_start", "n_valid", "over_limit") == [
        (at(0), 2, False),
        (at(1), 1, True),
    ]


@pytest.mark.parametrize(
    "start, columns, row_at, table",
    [
        (
            prices.start_hourly_prices,
            MESSAGES,
            lambda n, hours: message(n, quote(hours=hours), hours),
            "",
        ),
        (
            lateness.start_late_tick_routing,
            TICKS,
            lambda n, hours: tick(n, hours=hours),
            "closed_prices",
        ),
    ],
)
def test_batch_reads_and_writes_only_its_own_hour_partition(
    run, start, columns, row_at, table
):
    path = Path(run(start, columns, [row_at(hour, hour) for hour in range(4)]), table)
    mtimes_before = get_data_file_mtimes(path)
    with unreadable(path, except_matching="trade_hour=3/"):
        run(start, columns, [row_at(9, 3.5)])
    assert {
        file.parts[1]
        for file in get_data_file_mtimes(path).keys() ^ mtimes_before.keys()
    } == {"trade_hour=3"}


@pytest.mark.parametrize(
    "start", [dedup.start_first_sightings, monitoring.start_feed_sessions]
)
def test_input_rows_do_not_grow_with_earlier_batches_in_same_hour(spark, run, start):
    def count_input_rows(batch_id: int) -> int:
        batch = [
            tick(n, hours=n / 3600) for n in range(600 * batch_id, 600 * (batch_id + 1))
        ]
        return sum(
            values(measure_tasks(spark, lambda: run(start, TICKS, batch)), "input_rows")
        )

    _, second_count, _, fourth_count = map(count_input_rows, range(4))
    assert 600 <= fourth_count < second_count + 100


def test_seen_offsets_are_compacted_and_duplicates_are_still_detected(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedup, "COMPACT_EVERY", 2)
    batches = [
        [tick(offset) for offset in range(first_offset, 128, 2)]
        for first_offset in (0, 1)
    ]
    path = run(monitoring.start_feed_sessions, TICKS, *batches)
    offsets_path = tmp_path / "checkpoint" / "seen_offsets"
    assert len(get_data_file_mtimes(offsets_path)) == 1 and values(
        spark.read.parquet(str(offsets_path)), "offsets"
    ) == [-1, -1]
    run(
        monitoring.start_feed_sessions, TICKS, [tick(63), tick(64), tick(128), tick(-1)]
    )
    assert values(monitoring.read_sessions(spark, path), "n_ticks") == [130]


def test_compaction_preserves_deduplicated_quotes(spark, run):
    batches = [tick(0, hours=0.1)], [tick(1, hours=0.2)]
    path = run(dedup.start_first_sightings, TICKS, *batches, compact_every=2)
    run(dedup.start_first_sightings, TICKS, [tick(2, hours=0.1)], compact_every=2)
    assert len(get_data_file_mtimes(path)) == 1 and values(
        dedup.quotes_table(path).read(spark), "kafka_offset"
    ) == [0, 1]
