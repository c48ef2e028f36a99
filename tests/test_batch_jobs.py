"""Tests for the batch jobs' on-disk output and rerun behavior.

The malformed messages are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from quotelake.jobs import (
    bronze,
    camel_case,
    catalog,
    gold,
    medallion,
    silver,
    versions,
)
from quotelake.operators import features, quality
from quotelake.schemas import (
    BARS,
    CAMEL_CASE_TICKS,
    CATALOG,
    FEATURES,
    MESSAGES,
    RESPONSES,
    TICKS,
    WATCHLIST,
)
from quotelake.settings import QualitySettings
from quotelake.sources.landing import LandingZone
from quotelake.sources.topics import FolderTopic
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    bar,
    get_data_file_mtimes,
    collect_dicts,
    make_df,
    append_parquet_file,
    message,
    to_epoch_millis,
    quote,
    response,
    tick,
    unreadable,
    values,
)


def test_validation_can_reject_flag_or_be_disabled(spark):
    ticks_df = make_df(spark, [tick(0), tick(1, coin=None, price=None)], TICKS)

    def run_validation(**settings):
        return values(
            quality.validate(ticks_df, QualitySettings(**settings)),
            "kafka_offset",
            "is_valid",
            "failed_rules",
        )

    assert run_validation() == [(0, True, None)]
    assert run_validation(reject_invalid=False) == [
        (0, True, None),
        (1, False, "coin_id,current_price"),
    ]
    assert run_validation(validate=False) == [(0, True, None), (1, True, None)]


def test_backfill_preserves_raw_bytes_and_appends_only_new_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_path = str(tmp_path / "raw")
    # The corrupt bytes are synthetic test data.
    append_parquet_file(
        topic.path,
        [message(0, b"\xff\x00", msg_key=b"\xfe"), message(1, None), message(2, " é ")],
        MESSAGES,
    )
    bronze.backfill_raw(spark, topic, raw_path)
    append_parquet_file(topic.path, [message(3, b"")], MESSAGES)
    bronze.backfill_raw(spark, topic, raw_path)
    bronze.backfill_raw(spark, topic, raw_path)
    assert_same_rows(bronze.read_raw_messages(spark, raw_path), topic.read(spark))
    assert len(set(values(bronze.raw_table(raw_path).read(spark), "ingest_ts"))) == 2


def test_fail_fast_reports_first_malformed_message_and_writes_nothing(spark, tmp_path):
    table = bronze.bronze_table(str(tmp_path))
    rows = [
        message(1, quote()),
        message(7, "{", 2),
        message(5, "[]", 1),
        message(6, b"", 1),
    ]
    messages_df = make_df(spark, rows, MESSAGES)
    with pytest.raises(bronze.MalformedMessageError, match="partition 0 at offset 5"):
        bronze.load_strict(messages_df, table, fail_fast=True)
    assert not table.exists(spark)


def test_quarantine_recovery_is_idempotent_and_adds_only_quoted_prices(spark, tmp_path):
    table = bronze.bronze_table(str(tmp_path / "b"))
    quarantine = bronze.quarantine_table(str(tmp_path / "q"))
    payloads = [
        quote(),
        quote(price=" 2.5", market_cap="7.5"),
        quote(price="n/a"),
        quote(price="3", name=""),
        "{",
    ]
    bronze.load_with_quarantine(
        make_df(spark, map(message, range(5), payloads), MESSAGES), table, quarantine
    )
    for _ in range(2):
        bronze.recover_quoted_prices(spark, quarantine, table)
    assert values(table.read(spark), "kafka_offset", "current_price", "market_cap") == [
        (0, 1.0, None),
        (1, 2.5, 7.5),
    ]
    assert values(quarantine.read(spark), "kafka_offset") == [1, 2, 3, 4]


def test_scan_prunes_partitions_by_hour_and_coin(spark, tmp_path):
    rows = [
        tick(10 * hour + n, coin, hour + 0.5)
        for hour in range(4)
        for n, coin in enumerate(["007", "a/b", "7"])
    ]
    bronze.write_ticks(make_df(spark, rows, TICKS), bronze.bronze_table(str(tmp_path)))
    watchlist_df = make_df(
        spark, [{"coin_id": coin} for coin in ("007", "007", "a/b", None)], WATCHLIST
    )
    with unreadable(tmp_path, except_matching="hour=[12]/coin_id=(007|a%2Fb)/"):
        result_df = bronze.scan_hours(
            spark, str(tmp_path), at(1.25), at(3), watchlist_df
        )
        assert values(result_df, "kafka_offset", "coin_id") == [
            (10, "007"),
            (11, "a/b"),
            (20, "007"),
            (21, "a/b"),
        ]


def test_compaction_merges_files_and_deduplicates_selected_partitions(spark, tmp_path):
    table = bronze.bronze_table(str(tmp_path), bronze.BY_ARRIVAL, max_rows_per_file=3)
    for offsets in ([0, 1], [1, 2], [3]):
        bronze.write_ticks(
            make_df(spark, [*map(tick, offsets), tick(9, hours=30)], TICKS), table
        )

    def get_partition_stats():
        return values(
            bronze.build_partition_report(spark, table),
            "arrival_date",
            "n_rows",
            "n_files",
        )

    bronze.compact(spark, table, "arrival_date = '2025-01-02'")
    assert get_partition_stats() == [(date(2025, 1, 2), 4, 2), (date(2025, 1, 3), 3, 3)]
    bronze.compact(spark, table)
    assert get_partition_stats() == [(date(2025, 1, 2), 4, 2), (date(2025, 1, 3), 1, 1)]


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    versions.append_version(make_df(spark, [tick(0)], TICKS), str(tmp_path), 1)
    v1_mtimes = get_data_file_mtimes(tmp_path)
    versions.append_version(
        make_df(spark, [tick(0)], TICKS).selectExpr("*", "2.5D AS high_24h"),
        str(tmp_path),
        2,
    )
    assert v1_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert all(
        "high_24h" not in pq.read_schema(tmp_path / path).names for path in v1_mtimes
    )
    merged_df = versions.versioned_table(str(tmp_path)).read(spark)
    assert values(merged_df, "schema_version", "high_24h") == [(1, None), (2, 2.5)]


def test_legacy_import_is_idempotent_and_preserves_existing_rows(spark, tmp_path):
    base_row = {
        "coinId": "007",
        "symbol": "s",
        "name": "n",
        "currentPrice": 2.5,
        "priceChangePercentage24h": -1.0,
    }
    kafka_row = {
        **base_row,
        "currentPrice": 3.5,
        "kafkaPartition": 0,
        "kafkaOffset": 4,
        "kafkaTimestamp": to_epoch_millis(at(4.5)),
    }
    partition_values = {"year": 2025, "month": 1, "day": 2, "hour": 5}
    rows = [
        {**row, **partition_values}
        for row in (
            base_row,
            base_row,
            kafka_row,
            {**kafka_row, "coinId": "7"},
            {**base_row, "name": ""},
        )
    ]
    append_parquet_file(tmp_path / "rows", rows, CAMEL_CASE_TICKS)
    legacy_df = make_df(spark, rows, CAMEL_CASE_TICKS).withColumn(
        "kafkaPartition", col("kafkaPartition").cast("int")
    )
    legacy_df.write.partitionBy(*partition_values, "coinId").parquet(
        str(tmp_path / "folders")
    )
    legacy_mtimes = get_data_file_mtimes(tmp_path / "folders")
    table = bronze.bronze_table(str(tmp_path / "new"))
    bronze.write_ticks(make_df(spark, [tick(4, "007", 4.2)], TICKS), table)

    assert camel_case.import_legacy_table(spark, str(tmp_path / "folders"), table) == 1
    next((tmp_path / "new").rglob("coin_id=7/*.parquet")).unlink()
    assert camel_case.import_legacy_table(spark, str(tmp_path / "rows"), table) == 1
    bronze.compact(spark, table)
    assert values(
        camel_case.read_imported_rows(spark, table),
        "coin_id",
        "kafka_offset",
        "kafka_timestamp",
        "hour",
    ) == [
        *[("007", None, None, 5)] * 2,
        ("007", 4, at(4.5), 4),
        ("7", 4, at(4.5), 4),
    ]
    assert get_data_file_mtimes(tmp_path / "folders") == legacy_mtimes
    with unreadable(table.path, except_matching="hour=4/coin_id=007/"):
        assert values(
            table.read(spark).filter("coin_id = '007' AND hour = 4"), "current_price"
        ) == [1.0, 3.5]
    silver.build_prices(spark, table.path, str(tmp_path / "silver"))
    bars_df = silver.read_bars(spark, str(tmp_path / "silver"))
    assert values(bars_df, "coin_id", "ts", "price") == [
        ("007", at(4), 3.5),
        ("007", at(5), 2.5),
        ("7", at(4), 3.5),
    ]


def test_silver_rebuild_overwrites_table_with_one_file_per_coin(spark, tmp_path):
    prices_path = str(tmp_path / "silver")
    append_parquet_file(tmp_path / "first", [tick(0, "gone")], TICKS)
    append_parquet_file(
        tmp_path / "second",
        [tick(n, coin, n) for n, coin in enumerate(["007", "7"] * 20)],
        TICKS,
    )
    for source in ("first", "second", "second"):
        silver.build_prices(spark, str(tmp_path / source), prices_path)
    assert sorted(path.parts[0] for path in get_data_file_mtimes(prices_path)) == [
        "coin_id=007",
        "coin_id=7",
    ]
    assert silver.read_bars(spark, prices_path).count() == 40


@pytest.mark.parametrize("layout", [silver.BY_COIN, silver.BY_DATE])
def test_merge_load_upserts_out_of_order_loads_idempotently(spark, tmp_path, layout):
    prices_path = str(tmp_path)
    silver.import_archive(
        make_df(spark, [bar("alpha", 0, 9.0, 9.0), bar("alpha", -48, 8.0)], BARS),
        prices_path,
        layout,
    )
    silver.merge_load(
        make_df(spark, [tick(5, hours=0.5, price=2.0)], TICKS), prices_path, 2
    )
    silver.merge_load(
        make_df(spark, [tick(9, hours=0.2, price=3.0), tick(8, hours=1)], TICKS),
        prices_path,
        1,
    )
    mtimes_before = get_data_file_mtimes(prices_path)
    silver.merge_load(
        make_df(spark, [tick(5, hours=0.5, price=2.0)], TICKS), prices_path, 2
    )
    assert get_data_file_mtimes(prices_path) == mtimes_before
    assert values(
        silver.prices_table(prices_path).read(spark),
        "ts",
        "price",
        "market_cap",
        "last_load",
    ) == [
        (at(-48), 8.0, None, 0),
        (at(0), 2.0, None, 2),
        (at(1), 1.0, None, 1),
    ]


def test_rebuild_day_prunes_partitions_and_does_not_rewrite_other_coins(
    spark, tmp_path
):
    prices_path = str(tmp_path / "silver")
    ticks_table = bronze.bronze_table(str(tmp_path / "bronze"))
    archive_rows = [
        bar("alpha", -1, 1.0),
        bar("alpha", 3, 1.0),
        bar("emptied", 3, 1.0),
        bar("other", 3, 1.0),
    ]
    silver.import_archive(make_df(spark, archive_rows, BARS), prices_path)
    other_coin_mtimes = get_data_file_mtimes(f"{prices_path}/coin_id=other")
    ticks_df = make_df(
        spark,
        [tick(0, "alpha", 5, 2.0), tick(1, "alpha", 24, 2.0), tick(2, "other", 5, 2.0)],
        TICKS,
    )
    watchlist_df = make_df(
        spark, [{"coin_id": "alpha"}, {"coin_id": "emptied"}], WATCHLIST
    )
    bronze.write_ticks(ticks_df, ticks_table)
    for _ in range(2):
        with unreadable(ticks_table.path, except_matching="day=2/.*/coin_id=alpha/"):
            silver.rebuild_day(
                ticks_table.path, prices_path, watchlist_df, date(2025, 1, 2)
            )
        assert values(
            silver.read_bars(spark, prices_path), "coin_id", "ts", "price"
        ) == [
            ("alpha", at(-1), 1.0),
            ("alpha", at(5), 2.0),
            ("other", at(3), 1.0),
        ]
    assert get_data_file_mtimes(f"{prices_path}/coin_id=other") == other_coin_mtimes


def test_feature_upsert_matches_full_rebuild_and_rewrites_only_for_late_bars(
    spark, tmp_path
):
    table = gold.features_table(str(tmp_path))
    history = [
        bar("steady", hour, 10 + hour % 7) for hour in range(-400, 0) if hour != -300
    ]
    history += [bar("returning", hour, 10 + hour % 5) for hour in range(-9000, -8900)]
    gold.write_features(make_df(spark, history, BARS), str(tmp_path))

    def upsert_and_get_rewritten_partitions(*bars):
        mtimes_before = get_data_file_mtimes(table.path)
        gold.upsert_features(make_df(spark, bars, BARS), str(tmp_path))
        history.extend(bars)
        expected_df = features.hourly_features(
            make_df(spark, history, BARS), "market_cap", "volume"
        )
        assert_same_rows(table.read(spark).select(*FEATURES.names), expected_df)
        return {
            path.parts[0]
            for path, _ in mtimes_before.items()
            - get_data_file_mtimes(table.path).items()
        }

    assert upsert_and_get_rewritten_partitions(bar("steady", 0, 5.0)) == set()
    assert (
        upsert_and_get_rewritten_partitions(
            bar("steady", 0, 5.0), bar("returning", 1, 5.0), bar("fresh", 1, 5.0)
        )
        == set()
    )
    assert len(upsert_and_get_rewritten_partitions(bar("steady", -300, 99.0))) == 4


def test_export_overwrites_previous_export_with_unpartitioned_files(spark, tmp_path):
    lake = medallion.LakePaths(str(tmp_path))
    append_parquet_file(
        lake.silver, [bar(f"coin-{n % 9}", n, 1.0 + n) for n in range(90)], BARS
    )
    gold.build_features(spark, lake.silver, lake.gold)
    gold.build_movers(spark, lake.silver, lake.gold)
    for n_files in (3, 1):
        gold.export(spark, lake.gold, lake.export, n_files)
        assert [len(path.parts) for path in get_data_file_mtimes(lake.export)] == [
            2
        ] * 2 * n_files
    assert pq.read_table(f"{lake.export}/features_hourly").num_rows == 90
    assert pq.read_table(f"{lake.export}/top_movers_24h")[
        "mover_rank"
    ].to_pylist() == list(range(1, 10))


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    catalog_df = make_df(
        spark,
        [{"coin_id": "alpha", "ath": 5.0, "ath_date": at(-9), "blurb": "kept"}],
        CATALOG,
    )
    ticks_df = make_df(
        spark, [tick(0, "alpha", 1, 5.0), tick(1, "beta", 2, 3.0)], TICKS
    )
    snapshots = []
    for _ in range(2):
        catalog.merge_ticks(ticks_df, catalog_df, str(tmp_path))
        snapshots.append(
            collect_dicts(
                catalog.coins_table(str(tmp_path)).read(spark).orderBy("coin_id")
            )
        )
    assert snapshots[0] == snapshots[1]
    merged_rows = [
        (coin["blurb"], coin["ath_date"], coin["is_new"]) for coin in snapshots[0]
    ]
    assert merged_rows == [("kept", at(-9), False), (None, at(2), True)]


def test_pipeline_stops_at_first_failure(spark, tmp_path):
    with pytest.raises(AnalysisException):
        medallion.run_from_topic(
            spark,
            FolderTopic(str(tmp_path / "missing")),
            medallion.LakePaths(str(tmp_path)),
        )
    assert list(Path(tmp_path).iterdir()) == []


def test_pipeline_rerun_ingests_only_new_responses(spark, tmp_path):
    landing = LandingZone(str(tmp_path / "landing"))
    lake = medallion.LakePaths(str(tmp_path / "lake"))
    for i, price in enumerate([2.0, 3.0]):
        append_parquet_file(
            landing.path, [response(i, [quote(hours=i, price=price)], i)], RESPONSES
        )
        medallion.run_from_responses(spark, landing, lake)
    assert bronze.bronze_table(lake.bronze).read(spark).count() == 2
    assert values(gold.movers_table(lake.gold).read(spark), "n_bars", "ret_24h") == [
        (2, 0.5)
    ]
