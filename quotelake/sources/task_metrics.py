"""Collect Spark task metrics for a single action from a dedicated event log."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reduce

from quotelake.scratch import create_scratch_dir

# Tags the stages of the measured action, since the log also captures stages from other threads.
LABEL_PROPERTY = "quotelake_measurement"

# The fields read from stage-submitted and task-end events.
TASK_EVENT_SCHEMA = f"""
    `Stage ID` int, `Task End Reason` struct<Reason: string>,
    `Task Info` struct<Accumulables: array<struct<Name: string, Update: string>>>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint, `Shuffle Records Written`: bigint>>,
    `Stage Info` struct<`Stage ID`: int>, Properties struct<{LABEL_PROPERTY}: string>
"""


@contextmanager
def _capture_event_log(spark: SparkSession, folder: str, label: str) -> Iterator[None]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = getattr(jvm, "org.apache.hadoop.fs.Path")(folder).toUri()
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        label,
        context.applicationAttemptId(),
        log_uri,
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    spark.sparkContext.setLocalProperty(LABEL_PROPERTY, label)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        spark.sparkContext.setLocalProperty(LABEL_PROPERTY, None)
        context.removeSparkListener(listener)
        listener.stop()


def measure_tasks(spark: SparkSession, action: Callable[[], None]) -> DataFrame:
    """Run ``action`` and return metrics for each successful task. Requires neither the web UI nor a session-wide log.

    ``output_rows`` is the sum of the "number of output rows" metric across the task's operators.
    """
    log_dir = create_scratch_dir(spark, "events")
    label = uuid.uuid4().hex
    with _capture_event_log(spark, log_dir, label):
        action()
    events_df = spark.read.schema(TASK_EVENT_SCHEMA).json(log_dir)
    stages_df = events_df.filter(col("Properties")[LABEL_PROPERTY] == label).select(
        "`Stage Info`.`Stage ID`"
    )
    metrics = col("Task Metrics")
    shuffle_read = metrics["Shuffle Read Metrics"]
    shuffle_write = metrics["Shuffle Write Metrics"]
    row_counts = F.filter(
        "`Task Info`.Accumulables",
        lambda metric: metric["Name"] == "number of output rows",
    )
    output_rows = reduce(
        row_counts["Update"].cast("array<bigint>"),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return (
        events_df.filter(col("Task End Reason")["Reason"] == "Success")
        .join(stages_df, "Stage ID", "left_semi")
        .select(
            col("Stage ID").alias("stage"),
            metrics["Executor Run Time"].alias("run_ms"),
            metrics["Input Metrics"]["Records Read"].alias("input_rows"),
            (
                shuffle_read["Remote Bytes Read"] + shuffle_read["Local Bytes Read"]
            ).alias("shuffle_read_bytes"),
            shuffle_write["Shuffle Bytes Written"].alias("shuffle_write_bytes"),
            shuffle_write["Shuffle Records Written"].alias("shuffle_write_rows"),
            output_rows.alias("output_rows"),
        )
    )
