"""Efficient appends to a large number of partition directories on a local or mounted filesystem.

Without its native library, Hadoop spawns a ``chmod`` process for each local file and directory it creates, which takes
far longer than writing a small file. Here Spark still shuffles and sorts the rows, but its tasks write with Arrow.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from quotelake.session import enable_pickle_by_value
from quotelake.sources import files
from quotelake.sources.partitions import folder_name

# Compression codecs that Arrow and Spark interpret identically.
CODECS = ("snappy", "gzip", "zstd", "none")
ROW_GROUP_BYTES = 64 * 2**20

# A row's partition values are joined with NUL, which cannot appear in a directory name.
PARTITION, SEPARATOR = "_partition", "\x00"
PLACES = "places.json"


def append(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    compression: str,
    max_rows_per_file: int,
) -> None:
    """Append ``rows`` using the same partition directory layout as Spark.

    Each task attempt writes to its own hidden staging directory. Once all tasks finish, the files of the successful
    attempts are moved into the table, so a failed write adds no data and task retries create no duplicates.
    """
    spark = rows.sparkSession
    files.make_dirs(spark, path)
    table_dir = files.absolute_local_path(spark, path)
    mask = files.permission_mask(spark)
    key_col = concat_ws(
        SEPARATOR,
        *(coalesce(col(name).cast("string"), lit("")) for name in partition_by),
    )
    sorted_df = (
        rows.sortWithinPartitions(*partition_by)
        .withColumn(PARTITION, key_col)
        .drop(*partition_by)
    )

    def stage_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, manifest = uuid.uuid4().hex, []
        with _override_umask(mask):
            os.mkdir(f"{staging_dir}/{attempt_id}")
            for (key, file_index), chunks in groupby(
                _split_by_file(batches, max_rows_per_file), itemgetter(0)
            ):
                _write_file(
                    f"{staging_dir}/{attempt_id}/{len(manifest)}",
                    map(itemgetter(1), chunks),
                    compression,
                )
                partition_dir = "/".join(
                    map(folder_name, partition_by, key.split(SEPARATOR))
                )
                manifest.append(
                    f"{partition_dir}/part-{attempt_id}.c{file_index:03}.{compression}.parquet"
                )
            Path(staging_dir, attempt_id, PLACES).write_text(json.dumps(manifest))
        yield pa.record_batch({"attempt": [attempt_id]})

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch["id"].to_pylist():
                _commit_task_attempt(
                    f"{staging_dir}/{attempt_ids[task_index]}", table_dir, mask
                )
            yield batch

    enable_pickle_by_value()
    with tempfile.TemporaryDirectory(
        prefix="_staging-", dir=table_dir, ignore_cleanup_errors=True
    ) as staging_dir:
        os.chmod(staging_dir, 0o777 & ~mask)
        attempt_ids = [
            attempt_id
            for (attempt_id,) in sorted_df.mapInArrow(
                stage_files, "attempt string"
            ).collect()
        ]
        spark.range(len(attempt_ids)).mapInArrow(commit_files, "id bigint").collect()
    files.write_text(spark, f"{path}/_SUCCESS")
    spark.catalog.refreshByPath(path)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[PARTITION])
        data = batch.drop_columns(PARTITION)
        start = 0
        for partition_key, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield partition_key, data.slice(start, end - start)
            start = end


def _split_by_file(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split sorted batches at file boundaries, yielding ``((partition_key, file_index), chunk)`` pairs."""
    for partition_key, runs in groupby(_split_by_partition(batches), itemgetter(0)):
        n_rows = 0
        for _, remaining in runs:
            while len(remaining):
                chunk = remaining.slice(0, max_rows - n_rows % max_rows)
                yield (partition_key, n_rows // max_rows), chunk
                n_rows = n_rows + len(chunk)
                remaining = remaining.slice(len(chunk))


def _iter_row_groups(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        if n_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
        buffer.append(chunk)
        n_bytes += chunk.nbytes
    yield pa.Table.from_batches(buffer)


def _write_file(path: str, chunks: Iterable[pa.RecordBatch], compression: str) -> None:
    row_groups = _iter_row_groups(chunks)
    row_group = next(row_groups)
    # Arrow omits NaN from min/max statistics. Spark sorts NaN above all numbers, so pushdown would wrongly skip it.
    stats_columns = [
        field.name for field in row_group.schema if not pa.types.is_floating(field.type)
    ]
    options = {
        "write_statistics": stats_columns,
        "write_page_checksum": True,
        "store_schema": False,
    }
    with (
        pa.output_stream(path, compression=None, buffer_size=2**16) as stream,
        pq.ParquetWriter(
            stream, row_group.schema, compression=compression, **options
        ) as writer,
    ):
        writer.write_table(row_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _commit_task_attempt(attempt: str, table_dir: str, mask: int) -> None:
    """Move a task attempt's staged files into the table. Idempotent: a retry moves only the remaining files."""
    with _override_umask(mask):
        for index, relative_path in enumerate(
            json.loads(Path(attempt, PLACES).read_text())
        ):
            target = f"{table_dir}/{relative_path}".encode()
            if not os.path.exists(target):
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(f"{attempt}/{index}", target)


@contextmanager
def _override_umask(mask: int) -> Iterator[None]:
    previous_mask = os.umask(mask)
    try:
        yield
    finally:
        os.umask(previous_mask)
