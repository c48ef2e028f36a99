import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from quotelake.llm.fingerprints import (
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.texts import (
    VERY_LONG_TEXT,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def compute_similarities(spark, pairs, sketch):
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(
                sketch.fingerprint("one"), sketch.fingerprint("other")
            )
        ).collect()
    ]


def simulate_collision_rate(left, right, sketch, n_trials=3_000):
    """Estimate the Order MinHash collision rate from its definition, using random permutations of occurrence-numbered k-mers."""

    def iter_numbered_kmers(text):
        occurrences = Counter()
        for start in range(len(text) - sketch.kmer_length + 1):
            kmer = text[start : start + sketch.kmer_length]
            occurrences[kmer] += 1
            yield start, (kmer, occurrences[kmer])

    rng = random.Random(0)
    kmer_lists = [list(iter_numbered_kmers(text)) for text in (left, right)]

    def collides():
        ranks = {key: rng.random() for kmers in kmer_lists for _, key in kmers}
        lowest_ranked = (
            sorted(kmers, key=lambda entry: ranks[entry[1]])[: sketch.tuple_size]
            for kmers in kmer_lists
        )
        left_kmers, right_kmers = (
            [kmer for _, (kmer, _) in sorted(selected)] for selected in lowest_ranked
        )
        return left_kmers == right_kmers

    return sum(collides() for _ in range(n_trials)) / n_trials


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(4, 2, 3_000), OrderMinHash(3, 3, 3_000)]
)
def test_similarity_matches_simulated_collision_rate(spark, sketch):
    prefix = generate_text(0, 12)
    suffix = generate_text(1, 12)
    pairs = [
        (prefix + suffix, suffix + prefix),
        (prefix + suffix, prefix + generate_text(2, 12)),
        (prefix, prefix * 3),
        ("a" * 40 + prefix, "a" * 5 + prefix),
        (prefix, suffix),
    ]
    expected = [simulate_collision_rate(*pair, sketch) for pair in pairs]
    assert compute_similarities(spark, pairs, sketch) == pytest.approx(
        expected, abs=0.04
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(0, 2_000)
    similarities = compute_similarities(
        spark,
        [(text, apply_random_edits(text, 0, n)) for n in (0, 40, 200, 1_000)],
        OrderMinHash(n_hashes=512),
    )
    assert (
        similarities[0] == 1
        and similarities[0] > similarities[1] > similarities[2] > similarities[3]
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark):
    midpoint = len(VERY_LONG_TEXT) // 2
    pairs = [
        (VERY_LONG_TEXT, VERY_LONG_TEXT[:midpoint] + VERY_LONG_TEXT[midpoint:].upper()),
        (VERY_LONG_TEXT, VERY_LONG_TEXT[midpoint:] + VERY_LONG_TEXT[:midpoint]),
    ]
    half_changed, swapped = compute_similarities(
        spark, pairs, OrderMinHash(kmer_length=24, n_hashes=128)
    )
    assert half_changed == pytest.approx(1 / 9, abs=0.08) and swapped == pytest.approx(
        1 / 2, abs=0.13
    )


def test_edge_case_rows_share_fingerprint_only_when_texts_are_equal(spark):
    docs = make_edge_case_documents(spark)
    result_df = with_fingerprint(docs)
    assert result_df.columns == docs.columns
    pairs = {
        (row[0] or "", row[1])
        for row in result_df.select("text", fingerprint_to_hex("fingerprint")).collect()
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_hex_encoding_uses_eight_digits_per_tuple(spark):
    assert (
        spark.range(1)
        .select(fingerprint_to_hex(lit([0, 255, -1, -(2**31)])))
        .first()[0]
        == "00000000000000ffffffffff80000000"
    )
