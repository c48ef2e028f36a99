"""Plain partitioned Parquet tables with an explicit schema."""

from __future__ import annotations

import dataclasses
import re
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_count,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from quotelake.functions.columns import all_of
from quotelake.schemas import STRING, schema
from quotelake.session import overridden
from quotelake.settings import (
    SettingError,
    require_non_blank,
    require_choice,
    require_positive,
)
from quotelake.sources import files, small_files
from quotelake.sources.partitions import (
    ESCAPED_CHARACTER,
    PartitionSelection,
    find_first_data_file,
    group_partition_dirs,
    infer_partition_columns,
)
from quotelake.sources.scans import (
    MAX_FILES_PER_TRIGGER,
    empty_dataframe,
    scan_parquet,
    stream_parquet,
)

WRITE_MODES = ("append", "overwrite", "overwrite_partitions", "error", "ignore")

# Maximum length of a directory name in bytes. Each character that Spark escapes takes three.
MAX_NAME_BYTES = 255

# Partition values that do not round-trip through a directory name in Spark, or that would be mistaken for a hash.
HASH_MARKER = "~sha256-"
UNSAFE_PARTITION_VALUE_PATTERN = (
    rf"\A(?:__HIVE_DEFAULT_PARTITION__)?\z|\A{HASH_MARKER}|\x00|\._COPYING_\z"
)

# Prefixes of the non-partition entries in a table directory: data files, marker files and staging directories.
TABLE_ENTRY_PREFIXES = ("part-", "_", ".spark-staging-")

# Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# The rebalance before a write splits skewed partitions and coalesces small ones. Opening a file costs
# more than writing its rows, so even a small batch is spread across all cores.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# On a local filesystem Hadoop writes a checksum file for every file, although Parquet pages have their own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Local listing is too fast to justify a job for each hour's coin partitions, so have each task list whole hours.
NESTED_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "8"
}


@dataclass(frozen=True)
class ParquetTable:
    """The location, schema and file layout of a Parquet table.

    ``key`` is the primary key. Its last column must be non-null and not a partition column: a stored row where
    it is null is a placeholder that keeps a cleared partition empty, and is filtered out on read.

    A string partition value that is not a valid directory name, such as an overlong coin id, is replaced by its
    hash. The original is stored in the data column ``<name>_exact`` and restored on read. A filter on the partition
    column prunes all non-matching partitions except the few hashed ones; ``read_partitions`` prunes those too.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    compression: str = "snappy"
    max_rows_per_file: int = 5_000_000

    def __post_init__(self) -> None:
        require_non_blank(output_path=self.path, compression=self.compression)
        require_positive(max_rows_per_file=self.max_rows_per_file)
        for name in self.partition_by:
            require_choice(
                "partition_by",
                name,
                tuple(n for n in self.schema.names if n != self.key[-1]),
            )

    @classmethod
    def inside(
        cls,
        base_dir: str,
        name: str,
        table_schema: StructType,
        key: tuple[str, ...],
        partition_by: tuple[str, ...] = (),
    ) -> ParquetTable:
        """Return the table called ``name`` under ``base_dir``, a directory shared by several tables."""
        require_non_blank(output_path=base_dir)
        return cls(f"{base_dir}/{name}", table_schema, key, partition_by)

    def exists(self, spark: SparkSession) -> bool:
        return infer_partition_columns(spark, self.path) is not None

    def as_stored(self, spark: SparkSession) -> ParquetTable:
        """Return this table with the partition columns inferred from its files, or unchanged if it has no files."""
        partition_columns = infer_partition_columns(spark, self.path)
        return (
            self
            if partition_columns is None
            else dataclasses.replace(self, partition_by=partition_columns)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows using the stored partitioning. Return an empty DataFrame if the table does not exist yet."""
        return self._read(spark, ())

    def read_input(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but raise if the path is missing, so a typo cannot wipe a job's output."""
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"no table at {self.path}")
        return self.read(spark)

    def read_partitions(self, *filter_dfs: DataFrame) -> DataFrame:
        """Read the partitions common to all ``filter_dfs``, matching each on the partition columns it contains.

        When the partition paths can be built directly, the rest of the table is not even listed.
        """
        return self._read(filter_dfs[0].sparkSession, filter_dfs)

    def first_partitions(self, spark: SparkSession) -> DataFrame:
        """Return the values of the first partition column (numeric or date), parsed from top-level directory names."""
        field = self.schema[self.partition_by[0]]
        entries = (name.partition("=") for name in files.entry_names(spark, self.path))
        values = pa.array(
            [unquote(value) for name, _, value in entries if name == field.name],
            pa.string(),
        )
        values_df = spark.createDataFrame(pa.table({field.name: values}))
        return values_df.select(col(field.name).try_cast(field.dataType))

    def read_files(self, uris: Collection[str], filter_df: DataFrame) -> DataFrame:
        """Like ``read_partitions``, but read only ``uris``, given in the format of ``DataFrame.inputFiles``."""
        paths = [re.sub(r"[{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in uris]
        stored_df = scan_parquet(
            filter_df.sparkSession, self.path, self._file_schema(), paths
        )
        return self._from_files(
            PartitionSelection.of(self._to_files(filter_df), self.partition_by).keep(
                stored_df
            )
        )

    def stream(
        self, spark: SparkSession, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    ) -> DataFrame:
        """Stream rows from both existing and newly arriving files."""
        table = self.as_stored(spark)
        return table._restored(
            stream_parquet(
                spark, table.path, table._file_schema(), max_files_per_trigger
            )
        )

    def write(self, df: DataFrame, mode: str) -> None:
        """Write the columns of ``df`` that are in the table schema; missing columns are read back as null.

        ``overwrite_partitions`` replaces the partitions that ``df`` touches. ``overwrite`` replaces all rows,
        but raises if the directory contains unrelated data, so a mistyped path cannot cause data loss.
        """
        require_choice("mode", mode, WRITE_MODES)
        if (
            mode in ("append", "overwrite_partitions")
            and self.as_stored(df.sparkSession) != self
        ):
            raise SettingError(
                f"{self.path} is not partitioned by {list(self.partition_by)}"
            )
        projected_df = df.select(
            *(name for name in self.schema.names if name in df.columns)
        )
        with overridden(
            df.sparkSession, PARTITIONED_WRITE_SETTINGS if self.partition_by else {}
        ):
            self._save(
                self._to_files(projected_df).hint("rebalance", *self.partition_by),
                mode,
                self.max_rows_per_file,
            )

    def append(self, df: DataFrame) -> None:
        self.write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        self.write(df, "overwrite")

    def export(self, spark: SparkSession, path: str, n_files: int) -> None:
        """Overwrite ``path`` with an unpartitioned copy of this table in at most ``n_files`` files, sorted by key."""
        require_positive(n_files=n_files)
        sorted_df = (
            self.read_input(spark)
            .repartitionByRange(n_files, *self.key)
            .sortWithinPartitions(*self.key)
        )
        dataclasses.replace(self, path=path, partition_by=())._save(
            sorted_df, "overwrite", max_rows_per_file=0
        )

    def _save(self, df: DataFrame, mode: str, max_rows_per_file: int) -> None:
        spark = df.sparkSession
        if mode == "overwrite" and not self._holds_nothing_else(spark):
            raise SettingError(
                f"{self.path} holds other data than this table and is not overwritten"
            )
        is_local = files.is_local_path(spark, self.path)
        # Unlike dates and buckets, string partition columns grow in cardinality with the data volume.
        if (
            mode == "append"
            and is_local
            and self._text_partitions()
            and self.compression in small_files.CODECS
        ):
            small_files.append(
                df, self.path, self.partition_by, self.compression, max_rows_per_file
            )
            return
        writer = (
            df.write.mode(mode.removesuffix("_partitions"))
            .partitionBy(*self.partition_by)
            .option("compression", self.compression)
            .option("maxRecordsPerFile", max_rows_per_file)
            .option(
                "partitionOverwriteMode",
                "dynamic" if mode == "overwrite_partitions" else "static",
            )
            # With the default attempt id of 0, this write would also commit files left behind by a killed write.
            .option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
            )
            .options(**(NO_CHECKSUM_OPTIONS if is_local else {}))
        )
        with overridden(spark, WRITE_SETTINGS):
            writer.parquet(self.path)

    def _holds_nothing_else(self, spark: SparkSession) -> bool:
        """Check that the directory is empty or holds only this table, based on entry names and one file's schema."""
        prefixes = (*TABLE_ENTRY_PREFIXES, *(f"{name}=" for name in self.schema.names))
        if not all(
            name.startswith(prefixes) or name.endswith(".crc")
            for name in files.entry_names(spark, self.path)
        ):
            return False
        sample_file = find_first_data_file(spark, self.path)
        columns = (
            spark.read.parquet(f"{self.path}/{sample_file}").columns
            if sample_file
            else []
        )
        return {name.removesuffix("_exact") for name in columns} <= set(
            self.schema.names
        )

    def _text_partitions(self) -> list[str]:
        return [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]

    def _file_schema(self) -> StructType:
        return schema(
            self.schema, **{f"{name}_exact": STRING for name in self._text_partitions()}
        )

    def _read(self, spark: SparkSession, filter_dfs: Sequence[DataFrame]) -> DataFrame:
        partition_columns = infer_partition_columns(spark, self.path)
        if partition_columns is None:
            return empty_dataframe(spark, self.schema)
        table = dataclasses.replace(self, partition_by=partition_columns)
        selections = [
            PartitionSelection.of(table._to_files(df), partition_columns)
            for df in filter_dfs
        ]
        folders = selections[0].folders(self.path) if selections else [self.path]
        folders = [folder for folder in folders if files.exists(spark, folder)]
        if not folders:
            return empty_dataframe(spark, self.schema)
        is_nested = len(partition_columns) > 1 and table._text_partitions() == [
            partition_columns[-1]
        ]
        groups = (
            group_partition_dirs(spark, self.path, folders, partition_columns)
            if is_nested
            else [folders]
        )
        with overridden(
            spark,
            (
                NESTED_LISTING_SETTINGS
                if is_nested and files.is_local_path(spark, self.path)
                else {}
            ),
        ):
            scans = [
                scan_parquet(spark, self.path, table._file_schema(), group)
                for group in groups
            ]
        for selection in selections:
            subsets = map(selection.within, groups) if len(groups) > 1 else [selection]
            scans = [
                subset.keep(scan) for subset, scan in zip(subsets, scans, strict=True)
            ]
        return table._from_files(reduce(lambda acc, df: acc.union(df), scans))

    def _to_files(self, df: DataFrame) -> DataFrame:
        columns: dict[str, Column] = {}
        for name in (name for name in self._text_partitions() if name in df.columns):
            is_safe = self._fits_folder_name(df.sparkSession, name)
            columns[name] = when(is_safe, col(name)).otherwise(
                concat(lit(HASH_MARKER), sha2(name, 256))
            )
            columns[f"{name}_exact"] = when(~is_safe, col(name))
        return df.withColumns(columns) if columns else df

    def _fits_folder_name(self, spark: SparkSession, name: str) -> Column:
        unsafe_pattern = (
            UNSAFE_PARTITION_VALUE_PATTERN
            if files.supports_unicode_names(spark, self.path)
            else rf"{UNSAFE_PARTITION_VALUE_PATTERN}|\P{{ASCII}}"
        )
        n_bytes = (
            len(f"{name}=")
            + octet_length(name)
            + 2 * regexp_count(name, lit(ESCAPED_CHARACTER))
        )
        return (
            (n_bytes <= MAX_NAME_BYTES)
            & is_valid_utf8(name)
            & ~col(name).rlike(unsafe_pattern)
        )

    def _from_files(self, stored_df: DataFrame) -> DataFrame:
        """Decode stored rows, reading hashed partitions separately so partition pruning still applies to the rest."""
        string_columns = self._text_partitions()
        if not string_columns:
            return self._restored(stored_df)
        is_unhashed = all_of(
            col(name).isNull() | ~col(name).startswith(HASH_MARKER)
            for name in string_columns
        )
        unhashed_df = stored_df.filter(
            is_unhashed & col(self.key[-1]).isNotNull()
        ).select(*self.schema.names)
        return unhashed_df.union(self._restored(stored_df.filter(~is_unhashed)))

    def _restored(self, stored_df: DataFrame) -> DataFrame:
        restored_columns = {
            name: coalesce(f"{name}_exact", name).alias(name)
            for name in self._text_partitions()
        }
        valid_df = stored_df.filter(col(self.key[-1]).isNotNull())
        return valid_df.select(
            *(restored_columns.get(name, name) for name in self.schema.names)
        )
