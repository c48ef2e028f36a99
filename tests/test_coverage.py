"""Tests for bar-to-tick reconciliation and watchlist feed status."""

from quotelake.operators import coverage
from quotelake.schemas import BARS, TICKS, WATCHLIST
from tests.support.rows import at, bar, make_df, tick, values


def test_reconciliation_reports_only_mismatched_bars(spark):
    ticks = [tick(hour, hours=hour + 0.5) for hour in (0, 1, 2, 3)]
    bars = [bar("alpha", hour, 1.0) for hour in (-1, 0, 4, 4)] + [
        bar("alpha", 1, 2.0),
        bar("alpha", 2, 1.0, 5.0),
    ]
    mismatches_df = coverage.reconcile_bars(
        make_df(spark, bars, BARS), make_df(spark, ticks, TICKS)
    )
    assert values(mismatches_df, "ts", "finding", "stored_price", "tick_price") == [
        (at(1), "stale", 2.0, 1.0),
        (at(2), "stale", 1.0, 1.0),
        (at(3), "missing", None, 1.0),
        (at(4), "unbacked", 1.0, None),
    ]


def test_feed_status_is_live_stuck_silent_or_never_seen(spark):
    ticks = [
        tick(0, "a", 9),
        tick(1, "b", 2, kafka_timestamp=at(10)),
        tick(2, "c", 8.9),
        tick(3, "d", 10, None),
    ]
    watchlist_df = make_df(
        spark,
        [{"coin_id": coin} for coin in ("a", "a", "b", "c", "d", None)],
        WATCHLIST,
    )
    status_df = coverage.compute_feed_status(make_df(spark, ticks, TICKS), watchlist_df)
    assert values(status_df, "coin_id", "status") == [
        ("a", "live"),
        ("b", "stuck"),
        ("c", "silent"),
        ("d", "never_seen"),
    ]
