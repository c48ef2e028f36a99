"""Tests that compare sketches with exact counts, and models with direct solutions and held-out outcomes."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from quotelake.models import anomalies, clusters, factor, forecasts
from quotelake.operators import sketches
from quotelake.operators.ticks import filter_usable_ticks
from quotelake.plans import estimates, estimates_sql
from quotelake.schemas import BARS, TICKS
from quotelake.sources.dataset import Dataset
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.rows import at, bar, collect_dicts, make_df, tick, values


def assert_quantiles(row: dict, sorted_values: list, quantiles: dict) -> None:
    n = len(sorted_values)
    for name, q in quantiles.items():
        min_rank = max(1, math.floor((q - 0.002) * n))
        max_rank = min(n, math.ceil((q + 0.002) * n + 1))
        assert sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]


def test_hot_keys_are_complete_and_within_error_bound(spark, data_dir):
    hot_keys = {
        (r["arrival_date"], r["coin_id"]): r
        for r in collect_dicts(estimates.approx_hot_keys(spark, data_dir))
    }
    for exact in run_sql(estimates_sql.DAILY_COIN_ROWS, data_dir).to_pylist():
        row = hot_keys.get((exact["day"], exact["coin_id"]))
        share = exact["n"] / exact["total"]
        assert share >= 0.008 if row else share < 0.01
        if row:
            assert (
                row["date_rows"] == exact["total"]
                and abs(row["est_rows"] - exact["n"]) <= 0.002 * exact["total"]
            )


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    coin_id_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 129 = 1 THEN 'warm' ELSE string(id) END AS coin_id"
    ticks_df = spark.range(300_000).selectExpr(
        coin_id_expr, "timestamp_seconds(0) AS kafka_timestamp"
    )
    assert values(sketches.find_frequent_coins(ticks_df), "coin_id", "est_rows") == [
        ("hot", pytest.approx(3000, abs=600))
    ]


def test_daily_and_overall_distinct_counts_are_within_tolerance(spark, data_dir):
    counts_by_date = {
        row["arrival_date"]: row
        for row in collect_dicts(estimates.approx_distinct_counts(spark, data_dir))
    }
    for exact in run_sql(estimates_sql.DISTINCT_COUNTS, data_dir).to_pylist():
        row = counts_by_date.pop(exact["day"])
        assert row["n_rows"] == exact["n"]
        assert row["est_coins"] == pytest.approx(exact["coins"], rel=0.05, abs=2)
        assert row["est_quotes"] == pytest.approx(exact["quotes"], rel=0.05, abs=2)
    assert counts_by_date == {}


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    rows = collect_dicts(
        estimates.approx_ingest_latency(spark, data_dir).orderBy(
            "arrival_date", "kafka_partition"
        )
    )
    for row, exact in zip(
        rows, run_sql(estimates_sql.SORTED_DELAYS, data_dir).to_pylist(), strict=True
    ):
        assert (row["n_rows"], row["max_ms"]) == (
            len(exact["delays"]),
            exact["delays"][-1],
        )
        assert_quantiles(row, exact["delays"], sketches.LATENCY_QUANTILES)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    rows = collect_dicts(
        estimates.approx_return_quantiles(spark, data_dir).orderBy("trade_date")
    )
    for row, exact in zip(
        rows,
        run_sql(estimates_sql.SORTED_RETURNS, data_dir)[0].to_pylist(),
        strict=True,
    ):
        assert row["n_returns"] == len(exact)
        assert_quantiles(row, exact, sketches.RETURN_QUANTILES)


def assert_leading_singular_vector(loadings_df, data_dir: str) -> None:
    returns = run_sql(estimates_sql.HOURLY_RETURNS, data_dir).to_pandas()
    matrix = returns.pivot(index="ts", columns="coin_id", values="ret")
    matrix = matrix.loc[:, (matrix.count() >= 24) & (matrix.min() < matrix.max())]
    _, singular_values, vectors = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0), full_matrices=False
    )
    actual = loadings_df.toPandas().set_index("coin_id").sort_index()
    assert actual["n_returns"].to_dict() == matrix.count().to_dict()
    assert (
        np.linalg.norm(actual["loading"] - vectors[0] * np.sign(vectors[0].sum()))
        < 1e-6
    )
    assert actual["explained_share"].to_numpy() == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_factor_loadings_match_direct_svd(spark, data_dir):
    assert_leading_singular_vector(
        estimates.market_factor_loadings(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("size", [1, 5, 17, 100])
def test_eigensolver_limits_block_size_even_for_small_matrices(size):
    spectrum = np.linspace(1, 0.1, size)

    def multiply(block):
        assert block.shape[1] <= factor.NUM_TRIAL_VECTORS
        return spectrum[:, None] * block

    eigenvalue, eigenvector = factor.compute_leading_eigenpair(multiply, size)
    assert (eigenvalue, abs(eigenvector[0])) == pytest.approx((1, 1))


@pytest.mark.parametrize("runner_up", [0.5, 0.999, 1.0])
def test_eigensolver_handles_close_and_repeated_eigenvalues(runner_up):
    spectrum = np.array([1.0, *np.linspace(runner_up, 0, 899)])
    eigenvalue, eigenvector = factor.compute_leading_eigenpair(
        lambda block: spectrum[:, None] * block, len(spectrum)
    )
    assert eigenvalue == pytest.approx(1.0)
    assert np.linalg.norm(eigenvector[spectrum < 1]) < 1e-6


def test_volatility_forecast_covers_last_day(spark, data_dir):
    result_df = estimates.volatility_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"), estimates_sql.FORWARD_MEAN_ABS_RETURNS, data_dir
    )
    assert all(0 <= forecast < math.inf for forecast in values(result_df, "forecast"))


def test_volatility_forecast_beats_mean_baseline_on_holdout(spark, large_dir):
    holdout = estimates.volatility_forecast(spark, large_dir).toPandas().dropna()
    assert (holdout.forecast - holdout.actual).abs().mean() <= 0.8 * (
        holdout.actual - holdout.actual.mean()
    ).abs().mean()


def test_large_move_probabilities_cover_last_day(spark, data_dir):
    result_df = estimates.large_move_classifier(spark, data_dir)
    assert_matches_sql(
        result_df.drop("probability"), estimates_sql.LARGE_MOVE_LABELS, data_dir
    )
    assert all(
        0 <= probability <= 1 for probability in values(result_df, "probability")
    )


def test_large_move_classifier_meets_auc_threshold_on_holdout(spark, large_dir):
    holdout = pd.DataFrame(
        collect_dicts(estimates.large_move_classifier(spark, large_dir).dropna())
    )
    positive_ranks = holdout.probability.rank()[holdout.moved]
    n_positive = holdout.moved.sum()
    assert (positive_ranks.mean() - (n_positive + 1) / 2) / (
        len(holdout) - n_positive
    ) >= 0.78


@pytest.mark.parametrize(
    "model, output",
    [
        (forecasts.forecast_volatility, "forecast"),
        (forecasts.forecast_large_moves, "probability"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, model, output):
    returns = np.random.default_rng(1).normal(0, [[0.005], [0.02], [0.04]], (3, 150))
    prices = np.cumprod(1 + returns, axis=1)

    def predict_first_holdout_hour(series):
        bars_df = make_df(
            spark,
            [bar(f"coin-{n}", hour, p) for (n, hour), p in np.ndenumerate(series)],
            BARS,
        )
        return [
            value
            for ts, _, value in values(model(bars_df), "ts", "coin_id", output)
            if ts == at(126)
        ]

    perturbed_prices = prices * np.where(
        np.arange(150) > 126, 1 + np.arange(150) % 2, 1
    )
    assert predict_first_holdout_hour(perturbed_prices) == pytest.approx(
        predict_first_holdout_hour(prices)
    )


def test_models_learn_from_small_training_set(spark):
    """Low- and high-volatility hours alternate, a pattern only a fitted model can predict."""
    prices = np.cumprod([1.05 if hour % 2 else 1.001 for hour in range(75)])
    bars_df = make_df(
        spark, [bar("alpha", hour, price) for hour, price in enumerate(prices)], BARS
    )
    move_predictions = collect_dicts(forecasts.forecast_large_moves(bars_df).dropna())
    assert all((row["probability"] > 0.5) == row["moved"] for row in move_predictions)
    volatility_predictions = collect_dicts(
        forecasts.forecast_volatility(bars_df, horizon_hours=1).dropna()
    )
    assert all(
        (row["forecast"] > 0.007) == (row["actual"] > 0.007)
        for row in volatility_predictions
    )


@pytest.mark.parametrize("n_bars", [31, 33])
def test_volatility_model_fits_single_or_identical_training_rows(spark, n_bars):
    bars_df = make_df(spark, [bar("flat", hour, 1.0) for hour in range(n_bars)], BARS)
    assert values(forecasts.forecast_volatility(bars_df), "forecast") == pytest.approx(
        [0] * 24, abs=1e-9
    )


def test_forecasts_are_produced_without_training_data(spark):
    bars_df = make_df(spark, [bar("alpha", 0, 1.0), bar("alpha", 1, 1.1)], BARS)
    assert all(
        forecast > 0
        for forecast in values(forecasts.forecast_volatility(bars_df), "forecast")
    )
    assert all(
        0 < probability < 1
        for probability in values(
            forecasts.forecast_large_moves(bars_df), "probability"
        )
    )


def test_cluster_profiles_match_sql(spark, data_dir):
    profiles_df = clusters.compute_coin_profiles(
        Dataset(spark, data_dir).bars(positive=True)
    )
    assert_matches_sql(profiles_df, estimates_sql.COIN_PROFILES, data_dir)


@pytest.mark.parametrize("size", ["small_dir", "large_dir"])
def test_clusters_converge_with_low_inertia(spark, request, size):
    coins = estimates.coin_behaviour_clusters(
        spark, request.getfixturevalue(size)
    ).toPandas()
    features = coins[list(clusters.FEATURE_COLUMNS)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(coins.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == coins.cluster).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(coins)), coins.cluster].sum()
        <= 0.3 * (points**2).sum().sum()
    )


@pytest.mark.parametrize(
    "volatilities, n_clusters", [([1.0] * 5, 1), ([1.0] * 60 + [1.001, 1.002, 9.0], 4)]
)
def test_each_distinct_profile_gets_own_cluster_up_to_k(
    spark, volatilities, n_clusters
):
    profiles_df = spark.createDataFrame(
        [(value, 0.5) for value in volatilities], "volatility double, turnover double"
    )
    assert set(values(clusters.cluster_profiles(profiles_df), "cluster")) == set(
        range(n_clusters)
    )


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    rng = random.Random(6)
    rows = [
        tick(
            n,
            f"coin-{n % 3}",
            n / 20,
            10 ** (n % 3) * rng.gauss(1, 0.01),
            market_cap=1e6,
            total_volume=1e4,
        )
        for n in range(900)
    ]
    faults = {
        100: ("price", {"current_price": 10 * rows[100]["current_price"]}),
        200: ("price", {"current_price": 0.0}),
        300: ("market_cap", {"market_cap": 1e3}),
        400: ("volume", {"total_volume": 1e7}),
        500: ("delay", {"kafka_timestamp": at(40)}),
    }
    for offset, (_, overrides) in faults.items():
        rows[offset].update(overrides)
    scored_df = anomalies.score_ticks(
        filter_usable_ticks(make_df(spark, rows + rows[:50], TICKS))
    )
    assert scored_df.count() == len(rows)
    assert values(scored_df.where("is_anomaly"), "kafka_offset", "signal") == [
        (n, f[0]) for n, f in faults.items()
    ]


def test_every_tick_gets_finite_score(spark, data_dir):
    scored_df = estimates.learned_tick_anomalies(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("score", "signal", "is_anomaly"),
        estimates_sql.SCORED_TICKS,
        data_dir,
    )
    assert all(
        0 <= score <= anomalies.MAX_SCORE for score in values(scored_df, "score")
    )
