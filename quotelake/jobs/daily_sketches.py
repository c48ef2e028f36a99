"""Store daily sketches of distinct coins and quotes, which can be merged without rescanning the ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import sketches
from quotelake.schemas import BIGINT, BINARY, DATE, schema
from quotelake.sources.tables import ParquetTable

SKETCHES_SCHEMA = schema(arrival_date=DATE, n_rows=BIGINT, coins=BINARY, quotes=BINARY)


def sketch_table(path: str) -> ParquetTable:
    return ParquetTable(
        path, SKETCHES_SCHEMA, ("arrival_date", "n_rows"), ("arrival_date",)
    )


def store(ticks: DataFrame, path: str) -> None:
    """Overwrite the sketches for the dates in ``ticks``, which must contain all ticks for those dates."""
    sketch_table(path).write(
        sketches.build_daily_sketches(ticks), "overwrite_partitions"
    )


def estimate_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    return sketches.distinct_estimates(sketch_table(path).read(spark))
