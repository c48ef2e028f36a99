"""Tests that compare tiled correlation and connected components with direct computations."""

import random

import numpy as np
import pytest

from quotelake.operators import comovement
from quotelake.operators.components import find_connected_components
from quotelake.plans import market_sql
from quotelake.schemas import BARS, CATALOG
from quotelake.sources.dataset import Dataset
from tests.support.compare import assert_matches_sql
from tests.support.rows import bar, make_df, values


def test_long_chains_resolve_to_minimum_node(spark):
    rng = random.Random(4)
    chains = [rng.sample(range(start, 150, 3), 50) for start in range(3)]
    edges = [
        (a, b) for chain in chains for a, b in zip(chain, chain[1:], strict=False)
    ] + [(500, 500)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    assert values(roots_df, "node", "root") == [
        (node, node % 3) for node in range(3, 150)
    ]


def test_groups_match_sql_with_small_blocks(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    groups_df = comovement.find_comovement_groups(
        dataset.bars(positive=True), dataset.read("coin_catalog"), coins_per_block=2
    )
    assert_matches_sql(groups_df, market_sql.COMOVEMENT_GROUPS, data_dir)


@pytest.mark.parametrize("coins_per_block", [3, 1000])
def test_transitively_linked_coins_form_one_group(spark, coins_per_block):
    """Each coin's returns are phase-shifted 20 degrees from the previous coin's, giving a correlation of 0.94."""
    phases = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    prices = {
        f"coin-{n}": np.cumprod([1, *(1 + 0.01 * np.sin(phases + np.radians(20 * n)))])
        for n in range(8)
    }
    bars_df = make_df(
        spark,
        [
            bar(coin, hour, p)
            for coin, series in prices.items()
            for hour, p in enumerate(series)
        ],
        BARS,
    )
    catalog_df = make_df(
        spark, [{"coin_id": coin, "category": "chain"} for coin in prices], CATALOG
    )
    groups_df = comovement.find_comovement_groups(
        bars_df, catalog_df, coins_per_block=coins_per_block
    )
    assert values(groups_df, "coin_id", "group_id", "group_size", "n_links") == [
        (f"coin-{n}", "coin-0", 8, 1 if n in (0, 7) else 2) for n in range(8)
    ]


def test_identical_series_are_linked_but_deduplicated_before_comparison(
    spark, monkeypatch
):
    base_returns = np.random.default_rng(0).normal(0, 0.01, (2, 60))
    returns_by_coin = {
        **{f"copy-{n}": base_returns[0] for n in range(5)},
        "near": base_returns[0] + base_returns[1] / 10,
        "other": base_returns[1],
    }
    rows = [
        bar(coin, hour, price)
        for coin, returns in returns_by_coin.items()
        for hour, price in enumerate(np.cumprod(1 + returns))
    ]
    catalog_df = make_df(
        spark,
        [{"coin_id": coin, "category": "wrapped"} for coin in returns_by_coin],
        CATALOG,
    )
    compared_dfs = []
    original_in_blocks = comovement.in_blocks
    monkeypatch.setattr(
        comovement,
        "in_blocks",
        lambda df, size: compared_dfs.append(df) or original_in_blocks(df, size),
    )
    groups_df = comovement.find_comovement_groups(
        make_df(spark, rows, BARS), catalog_df, coins_per_block=1
    )
    assert values(groups_df, "group_id", "group_size", "n_links") == [
        ("copy-0", 6, 5)
    ] * 6 + [("other", 1, 0)]
    assert values(compared_dfs[0], "coin_id") == ["copy-0", "near", "other"]


def test_tiles_are_pruned_by_angle_and_time_range(spark):
    phases = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    starts_and_angles = [(0, 0), (0, 20), (0, 40), (0, 90), (30, 170), (100, 0)]
    rows = [
        (
            "one",
            f"coin-{n}",
            list(range(start, start + 60)),
            np.sin(phases + np.radians(angle)).tolist(),
        )
        for n, (start, angle) in enumerate(starts_and_angles)
    ]
    series_df = spark.createDataFrame(
        rows,
        "category string, coin_id string, times array<long>, returns array<double>",
    )
    tiles_df = comovement.find_candidate_tiles(
        comovement.in_blocks(series_df, 1), 0.9
    ).filter("left < right")
    assert values(tiles_df, "left", "right") == [
        (0, 1),
        (0, 4),
        (1, 2),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
