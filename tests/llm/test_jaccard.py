import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries, queries_sql
from quotelake.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from quotelake.llm.jaccard_tile import Tile
from quotelake.settings import SettingError
from quotelake.sources.task_metrics import measure_tasks
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    bag,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    make_numbered_documents,
    generate_text,
)
from tests.support.compare import assert_matches_sql


def shingle_set(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    } - {()}


def brute_force_clusters(texts, config):
    sets = [shingle_set(text, config.shingle_words) for text in texts]
    roots, n_links = list(range(len(sets))), [0] * len(sets)
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= config.fraction * len(
            sets[i] | sets[j]
        ):
            n_links[i] += 1
            n_links[j] += 1
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return bag(zip(range(len(sets)), map(len, sets), roots, n_links))


def make_mixed_corpus():
    rng = random.Random(0)
    chain_words = generate_text(99, 200).split()
    passages = [generate_text(500 + i, 25) for i in range(5)]
    return [
        *(apply_random_edits(generate_text(i % 4, 90), i, i % 7) for i in range(80)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        *(" ".join(rng.sample(passages, rng.randint(1, 5))) for _ in range(30)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(40)),
        *(f"{generate_text(7, 40)} serial{i}" for i in range(15)),
        *[generate_text(8, 30)] * 20,
        *[
            "Short Text",
            "short\x0btext",
            "SHORT TEXT",
            "short\xa0text",
            "É",
            "é",
            "",
            None,
            " ",
        ],
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(text_block_bytes=6_000, block_sets=5, block_shingles=300),
        JaccardJoinConfig(shingle_words=2, threshold=0.5, block_sets=16),
        JaccardJoinConfig(shingle_words=1, threshold=1),
    ],
    ids=["default", "tiny blocks", "loose", "equal word sets"],
)
def test_similarity_join_matches_brute_force(spark, join):
    texts = make_mixed_corpus()
    assert bag(
        cluster_similar_documents(make_numbered_documents(spark, texts), join)
    ) == brute_force_clusters(texts, join)


def test_threshold_is_inclusive_and_links_are_not_transitive(spark):
    base_text = generate_text(1, 16)
    unlinked_text = generate_text(2, 16)
    texts = [
        base_text,
        *(
            f"{text} a{i} b c d"
            for text in (base_text, unlinked_text)
            for i in range(2)
        ),
        f"{base_text} v w x y z",
    ]
    clusters_df = cluster_similar_documents(make_numbered_documents(spark, texts))
    assert bag(clusters_df) == brute_force_clusters(texts, JaccardJoinConfig())
    assert [(row.component_id, row.n_links) for row in sorted(clusters_df.collect())][
        :4
    ] == [(0, 2), (0, 1), (0, 1), (3, 0)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(9, 10)]),
)
def test_candidate_filters_have_no_false_negatives(sets, threshold):
    sets.sort(key=len)
    tile = Tile(
        np.array([len(shingles) for shingles in sets]),
        pa.chunked_array([[sorted(shingles) for shingles in sets]]),
        threshold,
    )
    for probe, probe_set in enumerate(sets):
        expected = [
            candidate
            for candidate in range(probe)
            if len(probe_set & sets[candidate])
            >= threshold * len(probe_set | sets[candidate])
        ]
        assert (
            tile.verified(
                probe, tile.candidates(probe, np.ones(len(sets), bool))
            ).tolist()
            == expected
        )


def test_suffix_filter_prunes_pair_matching_only_in_prefix():
    sets = [[*range(10), *range(100, 130)], [*range(10), *range(200, 230)]]
    tile = Tile(np.array([40, 40]), pa.chunked_array([sets]), Fraction(3, 4))
    assert tile.candidates(1, np.ones(2, bool)).tolist() == []


def test_large_duplicate_clusters_avoid_quadratic_shuffle(spark):
    texts = [
        *[generate_text(0, 100)] * 1_500,
        *(apply_random_edits(generate_text(1, 100), seed, 1) for seed in range(1_500)),
    ]
    cluster_rows = []
    task_metrics = measure_tasks(
        spark,
        lambda: cluster_rows.extend(
            cluster_similar_documents(make_numbered_documents(spark, texts)).collect()
        ),
    )
    assert bag((row.component_id, row.n_links) for row in cluster_rows) == {
        (0, 1_499): 1_500,
        (1_500, 1_499): 1_500,
    }
    assert sum(task.shuffle_write_rows for task in task_metrics.collect()) < 30 * len(
        texts
    )


def test_near_duplicates_keep_links_to_less_similar_and_related_documents(spark):
    original = generate_text(1, 200)
    related = apply_random_edits(original, 0, 4)
    texts = [
        *(
            apply_random_edits(text, seed, 1)
            for text in (original, related)
            for seed in range(45)
        ),
        *(apply_random_edits(original, seed, 2 + seed % 7) for seed in range(100, 130)),
        *[original] * 3,
    ]
    config = JaccardJoinConfig(block_sets=8)
    assert bag(
        cluster_similar_documents(make_numbered_documents(spark, texts), config)
    ) == brute_force_clusters(texts, config)


def test_near_duplicates_are_not_replicated_across_blocks(spark):
    texts = [
        apply_random_edits(generate_text(1, 200), seed, 2) for seed in range(1_000)
    ]
    cluster_rows = []
    config = JaccardJoinConfig(block_sets=16)
    task_metrics = measure_tasks(
        spark,
        lambda: cluster_rows.extend(
            cluster_similar_documents(
                make_numbered_documents(spark, texts), config
            ).collect()
        ),
    )
    assert bag((row.component_id, row.n_links) for row in cluster_rows) == {
        (0, 999): 1_000
    }
    assert sum(task.shuffle_write_bytes for task in task_metrics.collect()) < 10 * sum(
        map(len, texts)
    )


def test_hot_key_rows_are_aggregated_before_shuffle(spark, tmp_path):
    hot_key_rows = [(0, generate_text(i % 500, 20)) for i in range(3_000)]
    documents(
        spark, [*hot_key_rows, (1, min(hot_key_rows)[1]), (2, max(hot_key_rows)[1])]
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    deduplicated_rows = []
    task_metrics = measure_tasks(
        spark, lambda: deduplicated_rows.extend(drop_near_duplicates(docs).collect())
    )
    assert bag(deduplicated_rows) == bag([min(hot_key_rows), (2, max(hot_key_rows)[1])])
    assert sum(task.shuffle_write_rows for task in task_metrics.collect()) < 100


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (20, VERY_LONG_TEXT + " and more"),
                (21, "a row without an id"),
            ],
        )
    )
    rows_by_id = {row.doc_id: row for row in cluster_similar_documents(docs).collect()}
    assert rows_by_id.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None} | {
        20,
        21,
    }
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items() if row.n_links
    } == {20: 20, 2**63 - 1: 20}
    assert [rows_by_id[doc_id].n_shingles for doc_id in (1, 2, 3, 4, 7, 8)] == [
        0,
        0,
        0,
        1,
        1,
        2,
    ]


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    duplicates = [
        (30, generate_text(3, 80)),
        (31, generate_text(3, 80)),
        (29, generate_text(3, 81)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS[:-1], *duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = set(EDGE_CASE_ROWS[:-1]) - {(8, "one id with two texts")} | {
        duplicates[2]
    }
    assert deduplicated_df.columns == docs.columns and bag(deduplicated_df) == bag(
        add_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_above_one():
    with pytest.raises(SettingError, match="threshold"):
        JaccardJoinConfig(threshold=1.5)


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, small_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
        small_dir,
    )
