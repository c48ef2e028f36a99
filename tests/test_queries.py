"""Compare each registered query with its reference SQL, on generated data and on edge-case tables."""

import importlib.util
import json

import pytest

from quotelake.plans import ingest, ingest_sql, live, live_sql, messages, messages_sql
from quotelake.plans.registry import discover_queries
from quotelake.schemas import WIRE_FIELDS
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.rows import collect_dicts

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


def test_published_messages_contain_all_wire_fields_and_no_credentials(spark, data_dir):
    published_df = ingest.markets_to_topic(spark, data_dir)
    assert_matches_sql(
        published_df.drop("msg_value"), ingest_sql.PUBLISHED_QUOTES, data_dir
    )
    for row in collect_dicts(published_df):
        payload = json.loads(row["msg_value"])
        assert list(payload) == WIRE_FIELDS.names
        assert (payload["id"], payload["current_price"]) == (
            row["msg_key"],
            row["current_price"],
        )
        assert (payload["market_cap"], type(payload["market_cap"])) == (
            row["market_cap"],
            type(row["market_cap"]),
        )
        assert payload["sourceUrl"] == row["source_url"]


def test_ordered_publish_keeps_each_coin_in_one_partition_in_poll_order(
    spark, data_dir
):
    published_df = ingest.topic_ordered_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("kafka_partition", "kafka_offset"),
        ingest_sql.ORDERED_QUOTES,
        data_dir,
    )
    pdf = published_df.toPandas()
    assert (pdf.groupby("msg_key").kafka_partition.nunique() == 1).all()
    assert (
        4 <= pdf.dropna().kafka_partition.nunique()
        and pdf.kafka_partition.between(0, 7).all()
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for _, offsets in pdf.groupby("kafka_partition").kafka_offset
    )


def test_replayed_ticks_decode_to_stored_values(spark, data_dir):
    replayed_df = messages.ticks_to_json_records(spark, data_dir)
    assert_matches_sql(
        replayed_df.drop("msg_value"), messages_sql.REPLAYED_TICKS, data_dir
    )
    stored_ticks = {
        (r["kafka_partition"], r["kafka_offset"]): r
        for r in run_sql("FROM market_ticks", data_dir).to_pylist()
    }
    for row in collect_dicts(replayed_df):
        payload, tick = (
            json.loads(row["msg_value"]),
            stored_ticks[row["kafka_partition"], row["kafka_offset"]],
        )
        assert len(payload) == 10
        assert (payload["id"], payload["ingestTimestamp"]) == (
            tick["coin_id"],
            tick["ingest_timestamp"],
        )
        assert all(
            payload[name] == tick[name]
            for name in ("symbol", "name", "market_cap_rank", "last_updated")
        )
        assert not isinstance(payload["total_volume"], float)


def test_stream_dedup_keeps_one_source_row_per_quote(spark, data_dir):
    source_rows = {
        tuple(row.values())
        for row in run_sql(live_sql.QUOTE_COPIES, data_dir).to_pylist()
    }
    deduplicated_rows = [
        tuple({**row, "event_ts": row["event_ts"].replace(tzinfo=None)}.values())
        for row in collect_dicts(live.stream_tick_dedup(spark, data_dir))
    ]
    assert set(deduplicated_rows) <= source_rows
    assert sorted(row[:2] for row in deduplicated_rows) == sorted(
        {row[:2] for row in source_rows}
    )
