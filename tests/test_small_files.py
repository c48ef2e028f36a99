"""Tests for appends to many partitions: their overhead and their parity with Spark's native writer."""

import json
import math
import stat
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, schema
from quotelake.scratch import cached
from quotelake.session import overridden
from quotelake.sources import files, small_files
from quotelake.sources.tables import ParquetTable
from tests.support.rows import get_data_file_mtimes, make_df, values

PRICES = schema(day=DATE, coin=STRING, item=BIGINT, price=DOUBLE, ts=TIMESTAMP)


@pytest.fixture
def table(tmp_path):
    return ParquetTable(str(tmp_path / "a table"), PRICES, ("item",), ("coin",))


def items(spark, n_items, n_coins):
    return spark.range(n_items).selectExpr(
        f"string(id % {n_coins}) AS coin", "id AS item"
    )


def test_append_does_not_spawn_a_process_per_partition(spark, table, tmp_path):
    jvm = spark._jvm
    recording = jvm.jdk.jfr.Recording()
    recording_path = jvm.java.io.File(str(tmp_path / "started.jfr")).toPath()
    recording.enable("jdk.ProcessStart")
    recording.start()
    try:
        table.append(items(spark, 600, 300))
        recording.dump(recording_path)
    finally:
        recording.close()
    assert len(get_data_file_mtimes(table.path)) == 300
    assert len(jvm.jdk.jfr.consumer.RecordingFile.readAllEvents(recording_path)) < 30


def test_partition_directories_and_rows_match_spark_writer(spark, tmp_path):
    coins = [None, "", "ü😀", "x" * 300, *(f"a{chr(code)}" for code in range(128))]
    days = [None, date(1, 1, 1), date(2025, 1, 2)]
    timestamps = [
        None,
        *(
            datetime(year, 10, 10, microsecond=1, tzinfo=timezone.utc)
            for year in (1, 1582, 9999)
        ),
    ]
    rows = [
        {"day": days[n % 3], "coin": coin, "item": n, "ts": timestamps[n % 4]}
        for n, coin in enumerate(coins)
    ]
    appended_table, reference_table = (
        ParquetTable(f"file:{tmp_path}/{name}", PRICES, ("item",), ("day", "coin"))
        for name in "aw"
    )
    appended_table.append(make_df(spark, rows, PRICES))
    reference_table.overwrite(make_df(spark, rows, PRICES))
    assert {path.parent for path in get_data_file_mtimes(tmp_path / "a")} == {
        path.parent for path in get_data_file_mtimes(tmp_path / "w")
    }
    assert values(appended_table.read(spark), *PRICES.names) == values(
        reference_table.read(spark), *PRICES.names
    )


def test_filter_treats_nan_as_greater_than_any_number(spark, table):
    table.append(
        make_df(
            spark,
            [
                {"coin": "a", "item": n, "price": p}
                for n, p in enumerate([1.0, math.nan])
            ],
            PRICES,
        )
    )
    assert values(table.read(spark).filter("price > 2"), "item") == [1]


def test_file_and_row_group_limits_apply_across_arrow_batches(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(
        str(tmp_path), PRICES, ("item",), ("coin",), max_rows_per_file=7
    )
    monkeypatch.setattr(small_files, "ROW_GROUP_BYTES", 1)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        table.append(items(spark, 36, 2))
    file_metadata = [
        pq.read_metadata(tmp_path / path) for path in get_data_file_mtimes(tmp_path)
    ]
    assert sorted(metadata.num_rows for metadata in file_metadata) == [4, 4, 7, 7, 7, 7]
    assert all(metadata.num_row_groups > 1 for metadata in file_metadata)
    assert values(table.read(spark), "item", "coin") == [
        (n, str(n % 2)) for n in range(36)
    ]


def test_failed_append_leaves_no_data_files(spark, table, monkeypatch):
    monkeypatch.setattr(
        small_files,
        "folder_name",
        lambda column, value: f"{column}={1 // (int(value) - 7)}",
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        table.append(items(spark, 2_000, 50))
    assert get_data_file_mtimes(table.path) == {}
    assert not table.exists(spark)


def test_task_commit_resumes_after_partial_failure(tmp_path):
    attempt_dir = tmp_path / "_attempt"
    destinations = ["coin=a/0.parquet", "coin=b/1.parquet"]
    attempt_dir.mkdir()
    for name, text in {
        "0": "first",
        "1": "second",
        small_files.PLACES: json.dumps(destinations),
    }.items():
        (attempt_dir / name).write_text(text)
    (tmp_path / "coin=b").touch()
    with pytest.raises(FileExistsError):
        small_files._commit_task_attempt(str(attempt_dir), str(tmp_path), 0o022)
    (tmp_path / "coin=b").unlink()
    small_files._commit_task_attempt(str(attempt_dir), str(tmp_path), 0o022)
    assert [(tmp_path / destination).read_text() for destination in destinations] == [
        "first",
        "second",
    ]


def test_file_and_directory_permissions_follow_configured_umask(
    spark, table, monkeypatch
):
    assert files.permission_mask(spark) == 0o022
    monkeypatch.setattr(files, "permission_mask", lambda spark: 0o027)
    table.append(items(spark, 1, 1))
    (file,) = Path(table.path).rglob("*.parquet")
    assert [stat.S_IMODE(path.stat().st_mode) for path in (file, file.parent)] == [
        0o640,
        0o750,
    ]


def test_append_refreshes_cached_dataframe_and_empty_append_writes_no_file(
    spark, table
):
    table.append(items(spark, 1, 1))
    with cached(table.read(spark)) as cached_df:
        assert cached_df.count() == 1
        table.append(items(spark, 2, 1))
        table.append(items(spark, 0, 1))
        assert (cached_df.count(), len(get_data_file_mtimes(table.path))) == (3, 2)
