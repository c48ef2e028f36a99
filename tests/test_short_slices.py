"""Queries over hourly series return the same rows when time slices are shorter than their windows."""

from datetime import timedelta

import pytest

from quotelake.operators import bars
from quotelake.plans import bar_history, bar_history_sql, gold, gold_sql, live, live_sql
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            gold.gold_features_hourly, gold_sql.GOLD_FEATURES_HOURLY, id="features"
        ),
        pytest.param(
            bar_history.features_gap_aware,
            bar_history_sql.FEATURES_GAP_AWARE,
            id="clock-features",
        ),
        pytest.param(
            live.stream_sliding_movers,
            live_sql.STREAM_SLIDING_MOVERS,
            id="sliding-movers",
        ),
    ],
)
def test_ten_hour_slices_do_not_change_results(
    spark, small_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(bars, "SLICE_LENGTH", timedelta(hours=10))
    assert_matches_sql(query(spark, small_dir), sql, small_dir)
