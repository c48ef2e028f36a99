"""SparkSession creation and configuration."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, cloudpickle
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.metricsEnabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh or micro-batch overflows the default codegen cache of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Applications are single-user, so skip the per-session lookup of every class referenced by generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quotelake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Set resources and shuffle sizing via ``spark-submit`` or ``conf``."""
    spark_conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SESSION_DEFAULTS, **(conf or {})}.items()))
    )
    if master:
        spark_conf.setMaster(master)
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_pickle_by_value() -> None:
    """Pickle this package's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
