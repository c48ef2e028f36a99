"""Batch and streaming file scans with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.session import overridden
from quotelake.settings import require_positive
from quotelake.sources import files

MAX_FILES_PER_TRIGGER = 1000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str] = ()
) -> DataFrame:
    """Read a file, a directory, or only the given ``folders`` in it. Listing uses one task per core, not per directory."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    reader = spark.read.schema(schema)
    with overridden(spark, conf):
        if not folders or path in folders:
            return reader.parquet(path)
        return reader.option("basePath", path).parquet(*folders)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream a directory or a single file. The file source only accepts a single file as a glob pattern."""
    if files.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(max_files_per_trigger))
        .parquet(path)
    )


def file_stream_options(max_files_per_trigger: int) -> dict[str, str]:
    """Return options that limit the micro-batch size and ignore files deleted by retention."""
    require_positive(max_files_per_trigger=max_files_per_trigger)
    return {
        "maxFilesPerTrigger": str(max_files_per_trigger),
        "ignoreMissingFiles": "true",
    }
