"""Skew mitigations distribute hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from quotelake.jobs import skew_lab
from quotelake.models.anomalies import score_ticks
from quotelake.operators import skew
from quotelake.plans.skew import skew_lab_task_report
from quotelake.session import overridden
from tests.support.compare import assert_same_rows
from tests.support.rows import collect_dicts, values

ROWS = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are exact duplicates of one key, and a sixth have a null key."""
    row_id = col("id")
    coin_id = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 500).cast("string")
    )
    volume = when(row_id % 3 == 0, 1.0).otherwise(row_id.cast("double"))
    return spark.range(ROWS, numPartitions=16).select(
        coin_id.alias("coin_id"), volume.alias("total_volume")
    )


@pytest.fixture
def coins(spark):
    rows = [
        ("hot", "a"),
        ("hot", "listed twice"),
        (None, "b"),
        *((str(n), "c") for n in range(400)),
    ]
    return spark.createDataFrame(rows, "coin_id string, category string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(facts, coins, how):
    assert_same_rows(
        skew.salted_join(facts, coins, "coin_id", how),
        facts.join(coins, "coin_id", how),
    )


def test_only_hot_keys_are_salted_in_proportion_to_row_count(facts):
    assert values(skew.find_hot_keys(facts, "coin_id", 20), "coin_id", "salts") == [
        (None, 4),
        ("hot", 7),
    ]


def test_salted_join_splits_hot_keys_across_tasks(spark, facts, coins):
    with overridden(spark, skew_lab.get_strategy_conf("salted", 16, 1)):
        joined_df = skew.salted_join(
            facts, coins.dropDuplicates(["coin_id"]), "coin_id", "left"
        )
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
            < ROWS / 6
        )


def test_salting_and_aqe_shrink_largest_task_and_restore_spark_conf(spark, large_dir):
    original_conf = spark.conf.getAll
    naive, salted, adaptive = collect_dicts(skew_lab_task_report(spark, large_dir))
    assert spark.conf.getAll == original_conf
    assert naive["n_rows"] == salted["n_rows"] == adaptive["n_rows"]
    assert (
        max(salted["max_task_rows"], adaptive["max_task_rows"]) < naive["max_task_rows"]
    )
    assert all(
        run["elapsed_seconds"] > 0 and run["max_task_ms"] > 0
        for run in (naive, salted, adaptive)
    )
    assert (
        salted["shuffle_write_bytes"]
        > naive["shuffle_write_bytes"]
        == naive["shuffle_read_bytes"]
        > 0
    )
    assert (
        salted["shuffle_write_rows"]
        > naive["shuffle_write_rows"]
        == adaptive["shuffle_write_rows"]
    )
    assert adaptive["shuffle_read_bytes"] > adaptive["shuffle_write_bytes"]


def test_anomaly_scoring_splits_hot_coin_day_across_tasks(spark):
    ticks_df = spark.range(ROWS, numPartitions=16).selectExpr(
        "0L AS kafka_partition",
        "id AS kafka_offset",
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS coin_id",
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("kafka_timestamp", "event_ts")
        ),
        *(
            f"1D + id AS {name}"
            for name in ("current_price", "market_cap", "total_volume")
        ),
        "1000 * id AS ingest_timestamp",
    )
    conf = skew_lab.get_strategy_conf("adaptive", 16, 100_000)
    with overridden(
        spark, {**conf, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        task_counts_df = (
            score_ticks(ticks_df)
            .groupBy(spark_partition_id())
            .agg(count_if(col("score") >= 0).alias("n"))
        )
        assert max(values(task_counts_df, "n")) < ROWS / 6
