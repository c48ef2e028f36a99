"""Tests for Parquet tables: file layout, unusual partition values, and recovery from interrupted writes."""

import os
import shutil
import threading
import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from quotelake.schemas import BIGINT, STRING, schema
from quotelake.session import overridden
from quotelake.settings import SettingError
from quotelake.sources import files, locks, partitions, updates
from quotelake.sources.partitions import PartitionSelection
from quotelake.sources.tables import ParquetTable
from quotelake.sources.updates import IdempotencyToken
from tests.support.odd_tables import COINS
from tests.support.rows import (
    get_data_file_mtimes,
    make_df,
    append_parquet_file,
    unreadable,
    values,
)

COUNTS = schema(group=STRING, item=BIGINT, n=BIGINT)


@pytest.fixture
def table(tmp_path):
    return ParquetTable(str(tmp_path / "table"), COUNTS, ("group", "item"), ("group",))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(
        spark, [dict(zip(COUNTS.names, row, strict=True)) for row in rows], COUNTS
    )


def stored(spark, table):
    return values(table.read(spark), *COUNTS.names)


def add_up(rows):
    return rows.groupBy("group", "item").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("path", [None, "", " "])
def test_missing_output_path_raises_error_naming_the_setting(path):
    with pytest.raises(SettingError, match="output_path"):
        ParquetTable(path, COUNTS, ("item",))


def test_missing_table_reads_as_empty_but_read_input_raises(spark, table):
    assert stored(spark, table) == []
    with pytest.raises(FileNotFoundError):
        table.read_input(spark)


def test_arbitrary_strings_round_trip_as_partition_values(spark, table, counts):
    groups = [*COINS, "", None, "..", "*" * 200, "line\nbreak", "back\\slash", "{a,b}"]
    groups += [
        "nul\x00",
        "a._COPYING_",
        "~sha256-0",
        "é" * 124,
        "é" * 125,
        "/" * 83,
        "/" * 84,
    ]
    table.append(counts(*((group, item, 1) for item, group in enumerate(groups))))
    assert values(table.read(spark), "item", "group") == list(enumerate(groups))


@pytest.mark.parametrize("n_unknown", [1, 1_500])
def test_read_partitions_prunes_regardless_of_selection_size(
    spark, table, counts, n_unknown
):
    table.append(counts(("007", 1, 1), ("7", 2, 1), ("x" * 300, 3, 1), (None, 4, 1)))
    selection_df = counts(
        *(
            (group, 0, 0)
            for group in [
                "007",
                "x" * 300,
                None,
                *(f"new-{n}" for n in range(n_unknown)),
            ]
        )
    )
    with unreadable(table.path, except_matching="^(?!group=7/)"):
        assert values(table.read_partitions(selection_df), "item") == [1, 3, 4]


def test_read_partitions_does_not_list_unselected_directories(spark, tmp_path, counts):
    table = ParquetTable(str(tmp_path), COUNTS, ("item",), ("n", "group"))
    table.append(counts(("a", 1, 1), ("b/c", 2, 1), ("d", 3, 1), ("a", 4, 2)))
    for groups, items, n_listed in [
        (["a"], [1], 1),
        (["b/c"], [2], 3),
        (["a", "d"], [1, 3], 2),
        (["unknown"], [], 0),
    ]:
        result_df = table.read_partitions(counts(*((group, 0, 1) for group in groups)))
        assert (values(result_df, "item"), len(result_df.inputFiles())) == (
            items,
            n_listed,
        )


def test_read_partitions_avoids_a_jvm_call_per_partition(spark, table, counts):
    table.append(counts(("7", 1, 1), ("other", 2, 1)))
    selection_df = spark.range(5_000).selectExpr("string(id) AS group")
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        result_df = table.read_partitions(selection_df)
    assert 0 < send_command_spy.call_count < 5_000
    with unreadable(table.path, except_matching="group=7/"):
        assert values(result_df, "item") == [1]


def test_parent_directory_is_listed_only_when_many_of_its_partitions_are_selected(
    counts,
):
    selection_df = counts(("a", 0, 2), *((f"g{i}", 0, 1) for i in range(101)))
    assert PartitionSelection.of(selection_df, ("n", "group")).folders("table") == [
        "table/n=1",
        "table/n=2/group=a",
    ]


def test_table_with_many_partitions_is_read_in_multiple_scans(
    spark, tmp_path, counts, monkeypatch
):
    table = ParquetTable(str(tmp_path), COUNTS, ("item",), ("n", "group"))
    partition_values = [
        (group, n) for group in ("a", "b/c", "x" * 300) for n in (None, 1, 2, 3, 4)
    ]
    rows = [(group, item, n) for item, (group, n) in enumerate(partition_values)]
    table.append(counts(*rows))
    monkeypatch.setattr(partitions, "PARTITIONS_PER_SCAN", 6)
    assert list(
        map(
            len,
            partitions.group_partition_dirs(
                spark, table.path, [table.path], table.partition_by
            ),
        )
    ) == [2, 2, 1]
    assert stored(spark, table) == rows
    assert values(table.read_partitions(counts(*rows[::2])), *COUNTS.names) == rows[::2]
    with unreadable(table.path, except_matching="n=2/group=(a/|~)"):
        assert values(table.read(spark).filter("n = 2 AND group = 'a'"), "item") == [2]


def test_read_partitions_handles_special_characters(table, counts):
    groups = [
        "it's",
        'a"b',
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "ü😀",
        "",
    ]
    table.append(
        counts(
            ("other", -1, 1), *((group, item, 1) for item, group in enumerate(groups))
        )
    )
    selection_df = counts(*((group, 0, 0) for group in groups))
    assert values(table.read_partitions(selection_df), "item", "group") == list(
        enumerate(groups)
    )
    assert values(table.read_partitions(selection_df, counts()), "item") == []


def test_filter_prunes_partitions_and_external_readers_see_original_values(
    spark, table, counts
):
    long_text = "a b" * 50
    table.append(counts(("1", 1, 1), ("2", 2, 1), ("ü😀", 3, 1), (long_text, 4, 1)))
    assert sorted(pq.read_table(table.path)["group"].to_pylist()) == [
        "1",
        "2",
        long_text,
        "ü😀",
    ]
    with unreadable(table.path, except_matching="group=(1|ü😀)/"):
        assert values(table.read(spark).filter("group IN ('1', 'ü😀')"), "item") == [
            1,
            3,
        ]


def test_export_file_count_overrides_max_rows_per_file(spark, tmp_path, counts):
    table = ParquetTable(
        str(tmp_path / "table"), COUNTS, ("item",), max_rows_per_file=2
    )
    table.append(counts(*(("a", item, 1) for item in range(9))))
    table.export(spark, str(tmp_path / "copy"), n_files=1)
    assert [
        pq.read_metadata(tmp_path / "copy" / path).num_rows
        for path in get_data_file_mtimes(tmp_path / "copy")
    ] == [9]


def test_writes_one_file_per_partition_with_aqe_disabled(spark, table):
    df = spark.range(40, numPartitions=4).selectExpr(
        "string(id % 2) AS group", "id AS item"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.append(df)
    assert sorted(path.parts[0] for path in get_data_file_mtimes(table.path)) == [
        "group=0",
        "group=1",
    ]


def test_compression_and_max_rows_per_file_are_configurable(tmp_path, counts):
    table = ParquetTable(
        str(tmp_path),
        COUNTS,
        ("item",),
        ("group",),
        compression="zstd",
        max_rows_per_file=4,
    )
    table.append(counts(*(("a", item, 1) for item in range(10))))
    footers = [
        pq.read_metadata(tmp_path / path) for path in get_data_file_mtimes(tmp_path)
    ]
    assert sorted(footer.num_rows for footer in footers) == [2, 4, 4]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.mark.parametrize(
    "mode, items",
    [
        ("append", [1, 2, 3]),
        ("overwrite", [3]),
        ("overwrite_partitions", [2, 3]),
        ("ignore", [1, 2]),
    ],
)
def test_write_modes(spark, table, counts, mode, items):
    table.append(counts(("a", 1, 1), ("b", 2, 1)))
    table.write(counts(("a", 3, 1)), mode)
    assert values(table.read(spark), "item") == items


@pytest.mark.parametrize(
    "other", ["notes.txt", "reports/notes.txt", "day=1/notes.txt", ".git/HEAD"]
)
def test_overwrite_rejects_directory_with_unrelated_files(table, counts, other):
    unrelated_file = Path(table.path, other)
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    with pytest.raises(SettingError, match="holds other data"):
        table.overwrite(counts(("a", 1, 1)))
    assert unrelated_file.read_text() == "kept"


def test_overwrite_detects_unrelated_file_at_end_of_large_listing(
    table, counts, monkeypatch
):
    names = [*(f"group={n}" for n in range(3_000)), "notes.txt"]
    table.append(counts(("0", 1, 1)))
    original_entry_names = files.entry_names
    monkeypatch.setattr(
        files,
        "entry_names",
        lambda spark, path: (
            names if path == table.path else original_entry_names(spark, path)
        ),
    )
    with pytest.raises(SettingError, match="holds other data"):
        table.overwrite(counts(("a", 1, 1)))


def test_overwrite_allows_new_partitioning_but_rejects_different_schema(
    spark, table, counts
):
    table.append(counts(("a", 1, 1)))
    with pytest.raises(SettingError, match="holds other data"):
        ParquetTable(
            table.path, schema(group=STRING, item=BIGINT), table.key
        ).overwrite(counts(("b", 2, 2)))
    assert stored(spark, table) == [("a", 1, 1)]
    ParquetTable(table.path, COUNTS, table.key, ("n",)).overwrite(counts(("b", 2, 2)))
    assert stored(spark, table) == [("b", 2, 2)]


def test_append_rejects_different_partitioning(table, counts):
    table.append(counts(("a", 1, 1)))
    with pytest.raises(SettingError, match="not partitioned by"):
        ParquetTable(table.path, COUNTS, table.key, ("n",)).append(counts(("a", 2, 1)))


def test_temporary_files_from_killed_write_are_never_committed(spark, table, counts):
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_202501020000_0001_m_000000", "group=a"
    )
    append_parquet_file(
        stale_task_dir, [{"item": 1, "n": 1}], schema(item=BIGINT, n=BIGINT)
    )
    table.append(counts(("a", 1, 1)))
    assert stored(spark, table) == [("a", 1, 1)]


def test_insert_if_absent_adds_only_new_keys(spark, table, counts):
    updates.insert_if_absent(table, counts(("a", 1, 1)))
    updates.insert_if_absent(table, counts(("a", 1, 5), ("a", 2, 5)))
    mtimes_before = get_data_file_mtimes(table.path)
    updates.insert_if_absent(table, counts(("a", 2, 9)))
    assert stored(spark, table) == [("a", 1, 1), ("a", 2, 5)]
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_insert_if_absent_scans_many_small_files_with_few_tasks(spark, table):
    df = spark.range(400).selectExpr("string(id) AS group", "id AS item")
    sc = spark.sparkContext
    table.append(df)
    mtimes_before = get_data_file_mtimes(table.path)
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", table.path)
    try:
        with overridden(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "8m",
                "spark.sql.files.minPartitionNum": "1",
            },
        ):
            updates.insert_if_absent(table, df.coalesce(1))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(table.path))
    assert (
        max(
            tracker.getStageInfo(stage).numCompletedTasks
            for job in jobs
            for stage in job.stageIds
        )
        < 200
    )
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, counts
):
    table.append(counts(("a", 1, 1), ("a", 2, 1), ("b", 1, 1)))
    unaffected_mtimes = get_data_file_mtimes(f"{table.path}/group=b")
    for batch_id in (0, 0, 1, 0):
        updates.merge(
            table, counts(("a", 1, 10)), add_up, IdempotencyToken("source", batch_id)
        )
    assert stored(spark, table) == [("a", 1, 21), ("a", 2, 1), ("b", 1, 1)]
    assert get_data_file_mtimes(f"{table.path}/group=b") == unaffected_mtimes
    assert list(Path(table.path, "_journal").iterdir()) == []


def test_merge_interrupted_after_deleting_old_files_is_recovered_by_next_merge(
    spark, table, counts, monkeypatch
):
    def delete_partition_and_fail(self, rows, mode):
        shutil.rmtree(f"{self.path}/group=a")
        raise OSError("killed")

    table.append(counts(("a", 1, 1), ("a", 2, 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(ParquetTable, "write", delete_partition_and_fail)
        updates.merge(
            table, counts(("a", 1, 10)), add_up, IdempotencyToken("source", 0)
        )
    for batch_id in (0, 1):
        updates.merge(
            table, counts(("a", 1, 10)), add_up, IdempotencyToken("source", batch_id)
        )
    assert stored(spark, table) == [("a", 1, 21), ("a", 2, 1)]


def test_recovery_preserves_rows_appended_after_interrupted_rewrite(
    spark, table, counts, monkeypatch
):
    def fail_write(self, rows, mode):
        raise OSError("killed")

    table.append(counts(("a", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(ParquetTable, "write", fail_write)
        updates.merge(table, counts(("a", 1, 10)), add_up)
    updates.insert_if_absent(table, counts(("a", 2, 1)))
    updates.recover_and_check_pending(spark, table)
    assert stored(spark, table) == [("a", 1, 11), ("a", 2, 1)]


def test_merge_failure_during_computation_leaves_table_unchanged(spark, table, counts):
    table.append(counts(("a", 1, 1)))
    with pytest.raises(Exception, match="killed"):
        failing_col = when(col("n") > 0, raise_error("killed")).otherwise(col("n"))
        updates.merge(
            table,
            counts(("a", 1, 10)),
            lambda rows: rows.withColumn("n", failing_col),
            IdempotencyToken("source", 0),
        )
    assert stored(spark, table) == [("a", 1, 1)]
    updates.merge(table, counts(("a", 1, 10)), add_up, IdempotencyToken("source", 0))
    assert stored(spark, table) == [("a", 1, 11)]


def test_replace_partitions_can_empty_a_partition(spark, table, counts):
    table.append(counts(("a", 1, 1), ("b", 1, 1), ("c", 1, 1)))
    updates.replace_partitions(
        table, counts(("a", 2, 2)), replaced=table.read(spark).filter("group <> 'c'")
    )
    assert stored(spark, table) == [("a", 2, 2), ("c", 1, 1)]


@pytest.mark.parametrize("group", ["a", "a/b [*] {%41} ü", "x" * 300])
def test_compaction_preserves_rows_appended_during_staging(
    spark, table, counts, monkeypatch, group
):
    original_write_text = files.write_text

    def write_text_with_concurrent_append(session, path, text=""):
        if path.endswith("read_files.json"):
            updates.append(table, counts((group, 1, 1), (group, 2, 1), ("other", 3, 1)))
        original_write_text(session, path, text)

    table.append(counts((group, 1, 1)))
    table.append(counts((group, 1, 1), ("other", 4, 1)))
    monkeypatch.setattr(files, "write_text", write_text_with_concurrent_append)
    updates.compact(spark, table, wanted=counts((group, 0, 0)))
    assert values(table.read(spark), "item", "group") == [
        (1, group),
        (2, group),
        (3, "other"),
        (4, "other"),
    ]


def test_append_blocks_while_compaction_replaces_files(
    spark, table, counts, monkeypatch
):
    append_thread = threading.Thread(
        target=updates.append, args=(table, counts(("a", 2, 1)))
    )
    original_write = ParquetTable.write

    def write_with_concurrent_append(self, rows, mode):
        if mode == "overwrite_partitions":
            append_thread.start()
            append_thread.join(timeout=2)
        original_write(self, rows, mode)

    table.append(counts(("a", 1, 1), ("a", 1, 1)))
    monkeypatch.setattr(ParquetTable, "write", write_with_concurrent_append)
    updates.compact(spark, table)
    append_thread.join()
    assert stored(spark, table) == [("a", 1, 1), ("a", 2, 1)]


def test_expired_lock_is_ignored_and_active_lease_is_renewed(spark, table, monkeypatch):
    expired_lock = Path(table.path, "_writers", "killed")
    expired_lock.parent.mkdir(parents=True)
    expired_lock.touch()
    os.utime(expired_lock, (0, 0))
    monkeypatch.setattr(locks, "LEASE_SECONDS", 1)
    with locks.exclusive(spark, table.path):
        (active_lock,) = set(expired_lock.parent.glob("[0-9a-z]*")) - {expired_lock}
        acquired_at = active_lock.stat().st_mtime
        time.sleep(1)
        assert active_lock.stat().st_mtime > acquired_at
    assert list(expired_lock.parent.iterdir()) == [expired_lock]
