"""Helpers for materializing intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import overridden
from quotelake.settings import SettingError
from quotelake.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# A single row can be several megabytes, so keep row groups small and check their size from the first row.
SCRATCH_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SettingError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the checkpoint directory. It is deleted when the application exits."""
    return files.create_temp_dir(spark, get_checkpoint_dir(spark), label)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _materialize_to_parquet(df: DataFrame, parent_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back. The files are deleted when the application exits.

    Unlike a checkpoint, the Parquet copy is compressed, supports column pruning and gives the planner size
    statistics. Upstream shuffle files are cleaned up immediately.
    """
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose files are deleted when the block exits successfully."""
    with files.folder_until_success(
        spark, create_scratch_dir(spark, "tables")
    ) as parent_dir:
        yield lambda df: _materialize_to_parquet(df, parent_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lineage is preserved, so lost cache blocks are recomputed."""
    # Without this setting, AQE does not coalesce or split skewed partitions in the last shuffle before the cache.
    with overridden(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
