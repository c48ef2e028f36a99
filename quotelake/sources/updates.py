"""Crash-safe updates to Parquet tables, so that a job can fail at any point and be rerun.

Overwriting partitions is not atomic: Spark removes the old files before it moves the new ones in. The new
data is therefore staged in a write-ahead journal inside the table directory, and the next writer replays
any journal that is complete but not yet applied.

Each table supports a single writer, and ``compact`` may run concurrently with it. The table lock is held only
while files are added or replaced.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.scratch import cached
from quotelake.session import overridden
from quotelake.settings import SettingError
from quotelake.sources import files
from quotelake.sources.locks import exclusive
from quotelake.sources.scans import scan_parquet
from quotelake.sources.tables import ParquetTable

# Spark's default file open cost is 4 MB, which packs only a few small files into each task.
KEY_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


class IdempotencyToken(NamedTuple):
    """Identifies a write by its ``source`` and a monotonically increasing ``number``, so it is applied only once."""

    source: str
    number: int


def append(table: ParquetTable, rows: DataFrame) -> None:
    """Append rows under the table lock, so that no concurrent or interrupted write can silently overwrite them."""
    with exclusive(rows.sparkSession, table.path):
        recover_and_check_pending(rows.sparkSession, table)
        table.append(rows)


def insert_if_absent(
    table: ParquetTable, rows: DataFrame, among: Column | None = None
) -> None:
    """Append the rows whose key is not in the table yet.

    Keys must be unique within ``rows``, and a key must always map to the same partition.
    ``among`` is a predicate that prunes the lookup; it must be true for every existing row with a matching key.
    """
    with exclusive(rows.sparkSession, table.path):
        recover_and_check_pending(rows.sparkSession, table)
        key_cols = list(table.key)
        existing_df = table.read_partitions(rows).filter(
            lit(True) if among is None else among
        )
        # Unlike ``isEmpty``, this launches no more tasks once one has found a row.
        if not existing_df.select().take(1):
            table.append(rows)
            return
        # The anti join shuffles only keys. Counting them materializes the cache, so Spark can broadcast them if small.
        new_keys_df = rows.select(key_cols).join(
            existing_df.select(key_cols), key_cols, "left_anti"
        )
        with overridden(rows.sparkSession, KEY_SCAN_SETTINGS), cached(new_keys_df):
            if new_keys_df.count():
                table.append(rows.join(new_keys_df, key_cols, "left_semi"))


def merge(
    table: ParquetTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    token: IdempotencyToken | None = None,
) -> None:
    """Upsert ``updates_df``, using ``merge_fn`` to reduce the affected partitions' old and new rows to one per key.

    A non-idempotent merge, such as one that sums counts, requires a ``token``.
    """
    if not recover_and_check_pending(updates_df.sparkSession, table, token):
        return
    with cached(updates_df):
        if not updates_df.isEmpty():
            combined_df = table.read_partitions(updates_df).unionByName(
                updates_df, allowMissingColumns=True
            )
            replace_partitions(table, merge_fn(combined_df), token)


def recover_and_check_pending(
    spark: SparkSession, table: ParquetTable, token: IdempotencyToken | None = None
) -> bool:
    """Recover any interrupted write, and return whether the write identified by ``token`` is still pending.

    Call this before reading the rows from which the input to ``replace_partitions`` is computed.
    """
    if _list_pending_journals(spark, table):
        with exclusive(spark, table.path):
            for journal_dir in _list_pending_journals(spark, table):
                _apply_journal(spark, table, journal_dir)
    last_version = (
        None
        if token is None
        else get_last_committed_version(spark, table, token.source)
    )
    return last_version is None or last_version < token.number


def replace_partitions(
    table: ParquetTable,
    rows: DataFrame,
    token: IdempotencyToken | None = None,
    replaced: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any other partitions present in ``replaced``."""
    spark = rows.sparkSession
    _require_partitioned(spark, table)
    if token is None and not table.exists(spark):
        table.append(rows.to(table.schema))
        return
    with _journaled_write(table, rows) as journal_dir:
        if replaced is not None:
            partition_cols = list(table.partition_by)
            truncated_df = replaced.select(partition_cols).subtract(
                _read_staged_rows(spark, table, journal_dir).select(partition_cols)
            )
            truncated_df.write.mode("append").parquet(f"{journal_dir}/rows")
        if token is not None:
            files.write_text(spark, f"{journal_dir}/receipt.json", json.dumps(token))


def replace_all(table: ParquetTable, rows: DataFrame) -> None:
    """Like ``ParquetTable.overwrite``, but crash-safe, and ``rows`` may be derived from the table itself."""
    recover_and_check_pending(rows.sparkSession, table)
    replace_partitions(table, rows, replaced=table.read(rows.sparkSession))


def compact(
    spark: SparkSession, table: ParquetTable, wanted: DataFrame | None = None
) -> None:
    """Compact all partitions, or only those present in ``wanted``, and deduplicate them by key.

    A stream may append concurrently. The journal records which files were read, and rows from any other files
    are staged just before it is applied.
    """
    table = table.as_stored(spark)
    _require_partitioned(spark, table)
    with exclusive(spark, table.path):
        recover_and_check_pending(spark, table)
        existing_df = (
            table.read(spark) if wanted is None else table.read_partitions(wanted)
        )
    with _journaled_write(
        table, existing_df.dropDuplicates(list(table.key))
    ) as journal_dir:
        files.write_text(
            spark,
            f"{journal_dir}/read_files.json",
            json.dumps(existing_df.inputFiles()),
        )


def record(spark: SparkSession, table: ParquetTable, token: IdempotencyToken) -> None:
    """Mark ``token`` as committed, so that ``recover_and_check_pending`` returns False for it."""
    files.write_text(spark, _token_path(table, token.source), str(token.number))


def revoke_token(spark: SparkSession, table: ParquetTable, source: str) -> None:
    """Clear a source's idempotency token, including one that an interrupted write was about to commit."""
    recover_and_check_pending(spark, table)
    if get_last_committed_version(spark, table, source) is not None:
        files.write_text(spark, _token_path(table, source))


def get_last_committed_version(
    spark: SparkSession, table: ParquetTable, source: str
) -> int | None:
    """Return the number of the last token committed by ``source``, or None if there is none."""
    version = files.read_text(spark, _token_path(table, source))
    return int(version) if version else None


def _require_partitioned(spark: SparkSession, table: ParquetTable) -> None:
    if not table.partition_by or table.as_stored(spark) != table:
        raise SettingError(
            f"{table.path} must be partitioned as declared to be changed in place"
        )


@contextmanager
def _journaled_write(table: ParquetTable, rows: DataFrame) -> Iterator[str]:
    """Stage ``rows`` in a new journal, yield its path so the caller can add to it, then apply it."""
    spark = rows.sparkSession
    with files.folder_until_success(spark, _journal_root(table)) as journal_dir:
        rows.to(table.schema).write.parquet(f"{journal_dir}/rows")
        yield journal_dir
        with exclusive(spark, table.path):
            files.write_text(spark, f"{journal_dir}/_COMPLETE")
            _apply_journal(spark, table, journal_dir)


def _list_pending_journals(spark: SparkSession, table: ParquetTable) -> list[str]:
    journal_dirs = (
        f"{_journal_root(table)}/{name}"
        for name in files.entry_names(spark, _journal_root(table))
    )
    complete_dirs = (
        journal_dir
        for journal_dir in journal_dirs
        if files.exists(spark, f"{journal_dir}/_COMPLETE")
    )
    return [
        journal_dir
        for journal_dir in complete_dirs
        if not files.exists(spark, f"{journal_dir}/_APPLIED")
    ]


def _apply_journal(spark: SparkSession, table: ParquetTable, journal_dir: str) -> None:
    if input_files_json := files.read_text(spark, f"{journal_dir}/read_files.json"):
        _stage_concurrent_appends(
            spark, table, journal_dir, set(json.loads(input_files_json))
        )
    table.write(_read_staged_rows(spark, table, journal_dir), "overwrite_partitions")
    if token_json := files.read_text(spark, f"{journal_dir}/receipt.json"):
        record(spark, table, IdempotencyToken(*json.loads(token_json)))
    files.write_text(spark, f"{journal_dir}/_APPLIED")


def _stage_concurrent_appends(
    spark: SparkSession, table: ParquetTable, journal_dir: str, input_files: set[str]
) -> None:
    """Stage rows with new keys that were appended to a compaction's partitions after it listed ``input_files``."""
    staged_df = _read_staged_rows(spark, table, journal_dir)
    key_cols = list(table.key)
    if new_files := set(table.read_partitions(staged_df).inputFiles()) - input_files:
        new_df = (
            table.read_files(new_files, staged_df)
            .join(staged_df.select(key_cols), key_cols, "left_anti")
            .dropDuplicates(key_cols)
        )
        new_df.to(table.schema).write.mode("append").parquet(f"{journal_dir}/rows")


def _read_staged_rows(
    spark: SparkSession, table: ParquetTable, journal_dir: str
) -> DataFrame:
    return scan_parquet(spark, f"{journal_dir}/rows", table.schema)


def _journal_root(table: ParquetTable) -> str:
    return f"{table.path}/_journal"


def _token_path(table: ParquetTable, source: str) -> str:
    return f"{table.path}/_receipts/{source}"
