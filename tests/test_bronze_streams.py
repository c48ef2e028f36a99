"""Tests for the ingest and bronze streams: restarts, crash recovery and committed offsets.

The malformed response bodies and messages are synthetic test data.
"""

import json
import os
import signal
import threading

import pytest
from pyspark.errors import StreamingQueryException

from quotelake.jobs import bronze
from quotelake.schemas import COMMITS, MESSAGES, RESPONSES
from quotelake.settings import QualitySettings, StreamSettings
from quotelake.sources.landing import LandingZone
from quotelake.sources.tables import ParquetTable
from quotelake.sources.topics import FolderTopic
from quotelake.streaming import ingest
from quotelake.streaming.bronze import (
    ProgressLog,
    reconcile_row_counts,
    ledger_table,
    metrics_table,
    start_audited_bronze,
    start_bronze,
)
from quotelake.streaming.runner import StopRequested, await_termination
from tests.support.rows import (
    at,
    get_data_file_mtimes,
    collect_dicts,
    drain,
    make_df,
    append_parquet_file,
    message,
    quote,
    response,
    values,
)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)


@pytest.fixture
def table(tmp_path):
    return bronze.bronze_table(str(tmp_path / "bronze"))


def test_ingest_resumes_from_checkpoint_and_skips_malformed_bodies(
    spark, tmp_path, topic
):
    (tmp_path / "landing").mkdir()
    landing = LandingZone(str(tmp_path / "landing"), "bodies", max_files_per_trigger=1)
    for bodies in (
        {1: json.dumps([quote("a"), quote("b")]), 2: "[{"},
        {3: json.dumps([quote("c")])},
        {},
    ):
        for file_id, body in bodies.items():
            (tmp_path / "landing" / f"{file_id}.json").write_text(body)
        await_termination(ingest.start_ingest(spark, landing, topic, drain(tmp_path)))
    assert values(topic.read(spark), "msg_key") == [b"a", b"b", b"c"]


@pytest.mark.parametrize("ordered", [False, True])
def test_ingest_preserves_landing_order_or_sorts_polls_when_ordered(
    spark, tmp_path, topic, ordered
):
    landing = LandingZone(str(tmp_path / "landing"))
    poll_order = [7 * n % 12 for n in range(12)]
    for start in (0, 12):
        append_parquet_file(
            landing.path,
            [response(start + n, [quote()], hours=start + n) for n in poll_order],
            RESPONSES,
        )
        await_termination(
            ingest.start_ingest(spark, landing, topic, drain(tmp_path), ordered=ordered)
        )
    published = collect_dicts(
        topic.read(spark).orderBy("kafka_offset") if ordered else topic.read(spark)
    )
    timestamps = [
        row["kafka_timestamp"]
        for row in published
        if ordered or row["kafka_timestamp"] < at(12)
    ]
    assert timestamps == [at(n) for n in (range(24) if ordered else poll_order)]


def test_debug_output_has_one_line_per_quote_and_no_credentials(spark, tmp_path):
    landing = LandingZone(str(tmp_path / "landing"))
    output_path = tmp_path / "lines.txt"
    append_parquet_file(
        landing.path,
        [response(1, [quote("a", name="two\nlines"), quote("b")])],
        RESPONSES,
    )

    def emit(line):
        with output_path.open("a") as output_file:
            print(line, file=output_file)

    await_termination(ingest.start_debug_output(spark, landing, drain(tmp_path), emit))
    assert [
        json.loads(line)["coin_id"] for line in output_path.read_text().splitlines()
    ] == ["a", "b"]
    assert "secret" not in output_path.read_text()


def test_bronze_partitions_by_event_hour_and_coin_and_reports_every_batch(
    spark, tmp_path, topic, table
):
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    for rows in (
        [message(0, "{")],
        [message(n, quote("007", hours=5)) for n in range(1, 8)],
    ):
        assert get_data_file_mtimes(table.path) == {}
        append_parquet_file(topic.path, rows, MESSAGES)
        query = start_bronze(
            spark, topic, table, drain(tmp_path), preview=True, on_batch=progress.add
        )
        await_termination(query)
    (data_file,) = get_data_file_mtimes(table.path)
    assert data_file.match(
        "year=2025/month=1/day=2/hour=5/coin_id=007/*.snappy.parquet"
    )
    assert query.name == "bronze"
    assert None not in values(table.read(spark), "processed_at")
    reports = values(progress.read(), "batch_id", "n_rows", "preview")
    assert [
        (batch_id, n_rows, len(preview.splitlines()))
        for batch_id, n_rows, preview in reports
    ] == [(0, 0, 0), (1, 7, 5)]


def test_restart_completes_partial_batch_and_skips_committed_batches(
    spark, tmp_path, topic, table
):
    def delete_file_and_crash(report):
        if report.batch_id == 1:
            next((tmp_path / "bronze").rglob("coin_id=c/*.parquet")).unlink()
            raise OSError("killed")

    append_parquet_file(topic.path, [message(0, quote("a"))], MESSAGES)
    await_termination(start_bronze(spark, topic, table, drain(tmp_path)))
    append_parquet_file(
        topic.path, [message(1, quote("b")), message(2, quote("c"))], MESSAGES
    )
    with pytest.raises(StreamingQueryException, match="killed"):
        await_termination(
            start_bronze(
                spark, topic, table, drain(tmp_path), on_batch=delete_file_and_crash
            )
        )
    reports = []
    for _ in range(2):
        await_termination(
            start_bronze(spark, topic, table, drain(tmp_path), on_batch=reports.append)
        )
    assert [report.batch_id for report in reports] == [1]
    assert values(table.read(spark), "coin_id") == ["a", "b", "c"]


def test_compaction_retry_preserves_batch_written_after_failed_attempt(
    spark, tmp_path, topic, table, monkeypatch
):
    def fail_write(self, rows, mode):
        raise OSError("killed")

    def run_failing_compaction(report):
        if report.batch_id == 0:
            with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
                patch.setattr(ParquetTable, "write", fail_write)
                bronze.compact(spark, table)

    for offset in (0, 1):
        append_parquet_file(topic.path, [message(offset, quote())], MESSAGES)
    await_termination(
        start_bronze(
            spark, topic, table, drain(tmp_path), on_batch=run_failing_compaction
        )
    )
    bronze.compact(spark, table)
    assert values(table.read(spark), "kafka_offset") == [0, 1]


def test_default_stream_reads_batch_once_and_counts_rows_during_write(
    spark, tmp_path, topic, table, monkeypatch
):
    for rows in (
        [message(0, "{")],
        [],
        [message(1, quote()), message(2, quote()), message(3, "{")],
    ):
        append_parquet_file(topic.path, rows, MESSAGES)
    monkeypatch.delattr("quotelake.streaming.bronze.cached")
    reports = []
    query = start_bronze(spark, topic, table, drain(tmp_path), on_batch=reports.append)
    await_termination(query)
    assert sorted(report.n_rows for report in reports) == [0, 0, 2]
    assert max(progress.numInputRows for progress in query.recentProgress) == 3


def test_empty_batch_writes_no_file_to_unpartitioned_table(spark, tmp_path, topic):
    append_parquet_file(topic.path, [message(0, "{")], MESSAGES)
    await_termination(
        start_bronze(
            spark,
            topic,
            bronze.bronze_table(str(tmp_path / "bronze"), ()),
            drain(tmp_path),
        )
    )
    assert get_data_file_mtimes(tmp_path / "bronze") == {}


def test_metrics_respect_settings_and_count_replayed_batch_once(
    spark, tmp_path, topic, table, monkeypatch
):
    metrics = metrics_table(str(tmp_path / "metrics"))
    original_write = ParquetTable.write
    rules = QualitySettings(max_null_percentage=50, metrics_interval_seconds=3600)

    def fail_metrics_write(self, rows, mode):
        if self == metrics:
            raise OSError("killed")
        original_write(self, rows, mode)

    def run_and_collect_metrics():
        await_termination(
            start_bronze(
                spark, topic, table, drain(tmp_path), rules=rules, metrics=metrics
            )
        )
        return values(
            metrics.read(spark),
            "window_start",
            "n_messages",
            "n_rejected",
            "columns_over_limit",
        )

    append_parquet_file(
        topic.path, [message(0, quote(market_cap=1), 0.1), message(1, "{", 1)], MESSAGES
    )
    assert run_and_collect_metrics() == [
        (at(0), 1, 0, "total_volume,price_change_percentage_24h"),
        (at(1), 1, 1, None),
    ]
    append_parquet_file(
        topic.path,
        [message(2, quote(total_volume=1), 0.9), message(3, quote(price=None), 0.5)],
        MESSAGES,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(ParquetTable, "write", fail_metrics_write)
        run_and_collect_metrics()
    assert run_and_collect_metrics() == [
        (at(0), 3, 1, "price_change_percentage_24h"),
        (at(1), 1, 1, None),
    ]
    assert values(table.read(spark), "kafka_offset") == [0, 2]


@pytest.mark.parametrize(
    "reset, uncommitted", [("earliest", [10, 11]), ("latest", [11])]
)
def test_consumer_group_uses_committed_offsets_on_first_start_only(
    spark, tmp_path, table, reset, uncommitted
):
    topic = FolderTopic(str(tmp_path / "topic"), group="bronze", reset=reset)

    def run_stream(committed_offset):
        commit = {
            "commit_id": 1,
            "consumer_group": "bronze",
            "kafka_partition": 0,
            "committed_at": at(0),
        }
        commits_df = make_df(
            spark, [{**commit, "next_offset": committed_offset}], COMMITS
        )
        await_termination(
            start_bronze(spark, topic, table, drain(tmp_path), commits=commits_df)
        )

    append_parquet_file(
        topic.path,
        [
            message(1, quote()),
            message(3, quote()),
            message(10, quote(), kafka_partition=1),
        ],
        MESSAGES,
    )
    run_stream(committed_offset=2)
    append_parquet_file(
        topic.path,
        [message(4, quote()), message(11, quote(), kafka_partition=1)],
        MESSAGES,
    )
    run_stream(committed_offset=99)
    assert values(table.read(spark), "kafka_offset") == [3, 4, *uncommitted]


def test_failure_between_audited_writes_creates_no_duplicates(
    spark, tmp_path, topic, table, monkeypatch
):
    tables = (
        table,
        bronze.quarantine_table(str(tmp_path / "quarantine")),
        ledger_table(str(tmp_path / "ledger")),
    )
    original_write = ParquetTable.write

    def fail_quarantine_write(self, rows, mode):
        if self == tables[1]:
            raise OSError("killed")
        original_write(self, rows, mode)

    for offset in (0, 2):
        append_parquet_file(
            topic.path, [message(offset, quote()), message(offset + 1, "{")], MESSAGES
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(ParquetTable, "write", fail_quarantine_write)
        await_termination(start_audited_bronze(spark, topic, *tables, drain(tmp_path)))
    await_termination(start_audited_bronze(spark, topic, *tables, drain(tmp_path)))
    assert values(
        reconcile_row_counts(spark, *tables), "n_bronze", "n_quarantine", "n_ledger"
    ) == [(2, 2, 4)]


def test_sigterm_stops_running_stream_gracefully(spark, tmp_path, topic, table):
    original_handler = signal.getsignal(signal.SIGTERM)
    query = start_bronze(
        spark,
        topic,
        table,
        StreamSettings(str(tmp_path / "checkpoint"), trigger_interval="1 second"),
    )
    threading.Timer(1.5, os.kill, (os.getpid(), signal.SIGTERM)).start()
    with pytest.raises(StopRequested):
        await_termination(query)
    assert (query.isActive, query.exception(), signal.getsignal(signal.SIGTERM)) == (
        False,
        None,
        original_handler,
    )
