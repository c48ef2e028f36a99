"""Tests for topics, the landing zone, settings and the shared checkpoint directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from quotelake import scratch
from quotelake.operators import responses
from quotelake.schemas import BIGINT, BINARY, INT, MESSAGES, STRING, TIMESTAMP, schema
from quotelake.session import overridden
from quotelake.settings import QualitySettings, SettingError, StreamSettings
from quotelake.sources import topics
from quotelake.sources.landing import LandingZone
from quotelake.sources.topics import FolderTopic, KafkaTopic
from tests.support.rows import (
    at,
    collect_dicts,
    make_df,
    append_parquet_file,
    message,
    quote,
    values,
)


@pytest.mark.parametrize(
    "make, named",
    [
        (lambda: KafkaTopic("", None), "servers, topic"),
        (lambda: KafkaTopic("broker:9092", "markets").stream_options(), "group"),
        (
            lambda: KafkaTopic("broker:9092", "markets", "bronze").stream_options(
                {0: 5}
            ),
            "partitions",
        ),
        (lambda: KafkaTopic("broker:9092", "markets", reset="newest"), "reset"),
        (lambda: StreamSettings(""), "checkpoint"),
        (lambda: LandingZone(None), "source"),
        (lambda: QualitySettings(max_null_percentage=101), "max_null_percentage"),
        (
            lambda: QualitySettings(metrics_interval_seconds=0),
            "metrics_interval_seconds",
        ),
    ],
)
def test_invalid_setting_raises_error_with_setting_name(make, named):
    with pytest.raises(SettingError, match=named):
        make()


def test_consumer_options():
    assert KafkaTopic(
        "broker:9092", "markets", "bronze", max_offsets_per_trigger=500
    ).stream_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "markets",
        "kafka.group.id": "bronze",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "500",
    }


def test_partitions_without_starting_offset_use_reset_policy():
    options = KafkaTopic(
        "broker:9092", "markets", "bronze", "earliest", partitions=3
    ).stream_options({1: 40})
    assert json.loads(options["startingOffsets"]) == {
        "markets": {"0": -2, "1": 40, "2": -2}
    }


def test_producer_options():
    assert KafkaTopic("broker:9092", "markets").write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "markets",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "5",
        "kafka.compression.type": "snappy",
    }


def test_kafka_records_convert_to_and_from_messages(spark):
    kafka_schema = schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=BIGINT,
        timestamp=TIMESTAMP,
    )
    record = {
        "key": b"k",
        "value": b"v",
        "topic": "markets",
        "partition": 2,
        "offset": 7,
        "timestamp": at(0),
    }
    messages_df = topics.from_kafka_records(make_df(spark, [record], kafka_schema))
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    assert values(messages_df, *MESSAGES.names) == [
        (2, 7, at(0), "markets", b"k", b"v")
    ]
    assert collect_dicts(topics.to_kafka_records(messages_df)) == [
        {"key": b"k", "value": b"v"}
    ]


def test_landing_zone_reads_multiline_response_bodies(spark, tmp_path):
    (tmp_path / "17.json").write_text(
        json.dumps([quote("alpha"), None, quote("beta")], indent=2)
    )
    (tmp_path / "cut-off.json").write_text('[{"id": "gamma"}')
    responses_df = LandingZone(str(tmp_path), "bodies").read(spark)
    assert responses_df.count() == 2
    assert values(
        responses.explode_quotes(responses_df), "response_id", "position", "coin_id"
    ) == [
        (17, 0, "alpha"),
        (17, 2, "beta"),
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_input_is_repartitioned_before_parsing_only_when_requested(
    spark, tmp_path, capsys, spread
):
    append_parquet_file(tmp_path, [message(0, quote())], MESSAGES)
    for source in (
        FolderTopic(str(tmp_path), spread=spread),
        LandingZone(str(tmp_path), spread=spread),
    ):
        source.read(spark).explain()
        assert ("Exchange" in capsys.readouterr().out) == spread


def test_each_non_null_key_goes_to_one_producer_task_in_poll_order(spark):
    keys = [b"a", b"b", b"c", None]
    rows = [
        message(
            n % 2,
            "",
            hours=-(n // 8),
            kafka_partition=n // 2 % 2,
            msg_key=keys[n % 7 % 4],
        )
        for n in range(80)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_rows = collect_dicts(
            topics.repartition_and_sort_by_key(
                make_df(spark, rows, MESSAGES)
            ).withColumn("task", spark_partition_id())
        )
    for key in keys:
        key_rows = [row for row in output_rows if row["msg_key"] == key]
        sort_keys = [tuple(row[name] for name in topics.POLL_ORDER) for row in key_rows]
        assert (
            len({row["task"] for row in key_rows}) == 1
            and sort_keys == sorted(sort_keys)
        ) == (key is not None)


def test_overridden_conf_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError):
        with overridden(
            spark,
            {
                "spark.sql.shuffle.partitions": "1",
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_checkpoint_dir_is_read_from_conf_and_required_on_cluster():
    def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        scratch.get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_cluster_session({}))
