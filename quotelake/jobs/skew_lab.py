"""Benchmark a skewed join with no mitigation, with salting, and with adaptive query execution (AQE)."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    try_divide,
    when,
)

from quotelake.functions.numbers import finite_or_null
from quotelake.operators.skew import salted_join
from quotelake.scratch import reliable_checkpoint
from quotelake.session import overridden
from quotelake.settings import require_choice
from quotelake.sources.task_metrics import measure_tasks

log = logging.getLogger(__name__)

STRATEGIES = ("naive", "salted", "adaptive")
TASKS_PER_CORE = 4
SHUFFLED_BYTES_PER_ROW = 12
MAX_SPLIT_BYTES = 64 * 2**20


def get_strategy_conf(
    strategy: str, n_partitions: int, split_bytes: int
) -> dict[str, str]:
    """Return the Spark conf for a strategy. Broadcast joins are disabled, as they would skip the shuffle under test."""
    require_choice("strategy", strategy, STRATEGIES)
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": str(strategy == "adaptive").lower(),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(split_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            max(1, split_bytes // 4)
        ),
    }


def category_figures(joined: DataFrame) -> DataFrame:
    """Aggregate the join output by category. The result is the same for every strategy."""
    return joined.groupBy("category").agg(
        count("*").alias("n_rows"),
        count_distinct("coin_id").alias("n_coins"),
        avg(finite_or_null("total_volume")).alias("mean_volume"),
    )


def task_figures(joined: DataFrame) -> DataFrame:
    """Run the join and summarize its Spark task metrics: total shuffle volume and task skew in the final stage."""
    tasks = reliable_checkpoint(
        measure_tasks(
            joined.sparkSession, joined.write.format("noop").mode("overwrite").save
        )
    )
    is_join_stage = col("stage") == tasks.select(F.max("stage")).scalar()
    output_rows, read_bytes, run_ms = (
        when(col("joins"), col(name))
        for name in ("output_rows", "shuffle_read_bytes", "run_ms")
    )
    return tasks.withColumn("joins", is_join_stage).agg(
        count_if("joins").alias("n_partitions"),
        F.sum(output_rows).alias("n_rows"),
        F.max(output_rows).alias("max_task_rows"),
        try_divide(F.max(output_rows), avg(output_rows)).alias("max_to_mean_rows"),
        *(
            F.sum(name).alias(name)
            for name in (
                "shuffle_write_rows",
                "shuffle_write_bytes",
                "shuffle_read_bytes",
            )
        ),
        F.max(read_bytes).alias("max_task_read_bytes"),
        median(run_ms).alias("median_task_ms"),
        F.max(run_ms).alias("max_task_ms"),
        F.sum("run_ms").alias("total_task_ms"),
    )


def benchmark_join_strategies(
    ticks: DataFrame,
    catalog: DataFrame,
    strategies: Sequence[str] = STRATEGIES,
    figures: Callable[[DataFrame], DataFrame] = category_figures,
) -> DataFrame:
    """Run the join once per strategy and return the metrics computed by ``figures``, plus ``elapsed_seconds``.

    The AQE skew threshold scales with the input size, so that partitions are also split on small tables.
    The session conf is restored after each run.
    """
    spark = ticks.sparkSession
    facts = ticks.select("coin_id", "total_volume")
    dimension = catalog.select("coin_id", "category")
    total_bytes = SHUFFLED_BYTES_PER_ROW * facts.count()
    n_partitions = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        total_bytes // MAX_SPLIT_BYTES,
    )
    log.info(
        "%d partitions, executor memory %s",
        n_partitions,
        spark.conf.get("spark.executor.memory", "unset"),
    )
    results = []
    for strategy in strategies:
        start_time = time.perf_counter()
        with overridden(
            spark,
            get_strategy_conf(
                strategy, n_partitions, max(1, total_bytes // n_partitions)
            ),
        ):
            if strategy == "salted":
                result = reliable_checkpoint(
                    figures(salted_join(facts, dimension, "coin_id"))
                )
            else:
                result = reliable_checkpoint(figures(facts.join(dimension, "coin_id")))
        elapsed = time.perf_counter() - start_time
        log.info("%s join took %.2f s", strategy, elapsed)
        results.append(
            result.select(
                lit(strategy).alias("strategy"),
                "*",
                lit(elapsed).alias("elapsed_seconds"),
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df), results)
