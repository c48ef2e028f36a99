import math
import re
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.benchmark_index import split_question_answer
from quotelake.llm.corpus import Corpus
from quotelake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    summarize_leaks,
)
from quotelake.llm.wand import BlockMaxIndex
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

# The benchmark items are synthetic.
QUESTION = generate_text(100, 20)
ANSWER = generate_text(101, 30)
LONG_QUESTION = generate_text(102, 400)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, "42"),
    (3, "Wie heißt der größte Mond?", None),
    (4, "Yes", "No"),
    (5, None, None),
    (None, "", generate_text(103, 12)),
    *(
        (10 + i, generate_text(200 + i, 15), generate_text(300 + i, 5))
        for i in range(30)
    ),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("seed", range(10))
def test_block_max_wand_matches_exhaustive_scoring(seed, block_size):
    rng = np.random.default_rng(seed)
    weights = rng.random((25, 80)) ** 3 * (rng.random((25, 80)) < rng.random((25, 1)))
    query_term_mask = rng.random((60, 25)) < rng.random((60, 1))
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(
        terms.astype(np.uint64), entries, weights[terms, entries], block_size
    )
    query_ids, query_terms = (
        np.tile(indices, 2) for indices in np.nonzero(query_term_mask)
    )
    is_indexed, term_ids = index.look_up(query_terms.astype(np.uint64))
    scores = query_term_mask @ weights
    for threshold in (0.01, 1.5, 4):
        hits = sorted(index.search(query_ids[is_indexed], term_ids, threshold))
        assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
        assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_passage_score_is_matched_fraction_of_item_bm25_weight(spark):
    questions = ["a b c d e f g h a b k l", "a b c x y z", "c d e p q r s t"]
    bigram_counts = [
        Counter(zip(question.split(), question.split()[1:])) for question in questions
    ]
    mean_length = sum(counts.total() for counts in bigram_counts) / 3

    def bm25_weight(bigram):
        doc_freq = sum(bigram in counts for counts in bigram_counts)
        term_freq = bigram_counts[0][bigram]
        saturation = term_freq + 1.2 * (
            0.25 + 0.75 * bigram_counts[0].total() / mean_length
        )
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / saturation
        )

    rows = [(item_id, question, None) for item_id, question in enumerate(questions)]
    (leak,) = find_leaks(
        make_numbered_documents(spark, ["a b c d e f g h"]), items(spark, rows)
    ).collect()
    assert leak.bm25_share == pytest.approx(
        sum(map(bm25_weight, zip("abcdefg", "bcdefgh")))
        / sum(map(bm25_weight, bigram_counts[0]))
    )
    assert (leak.item_id, leak.overlap, leak.answer_overlap) == (
        0,
        pytest.approx(8 / 12),
        None,
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(shard_words=300)],
    ids=["one shard", "several"],
)
def test_detects_full_edited_and_partial_leaks_without_false_positives(spark, search):
    full_item = f"{QUESTION} {ANSWER}"
    snippets = [
        full_item.upper().replace(" ", ",\n"),
        apply_random_edits(full_item, 0, 3),
        QUESTION,
        ANSWER,
        LONG_QUESTION,
        "WIE HEISST DER GRÖSSTE MOND",
        generate_text(103, 12),
        " ".join(reversed(full_item.split())),
        " ".join(full_item.split()[:9]),
        "Yes No",
    ]
    docs = make_numbered_documents(
        spark,
        [
            f"{generate_text(seed, 120)} {snippet} {generate_text(50, 70)}"
            for seed, snippet in enumerate(snippets)
        ],
    )
    leaks = sorted(find_leaks(docs, items(spark), search).collect())
    assert [(leak.doc_id, leak.item_id) for leak in leaks] == list(
        enumerate([1, 1, 1, 1, 2, 3, None])
    )
    overlaps = [(leak.question_overlap, leak.answer_overlap) for leak in leaks]
    assert [overlaps[0], *overlaps[2:]] == [
        (1, 1),
        (1, 0),
        (0, 1),
        (1, 0),
        (1, None),
        (None, 1),
    ]
    assert leaks[0].first_word == 120 and 0.5 < leaks[1].overlap < 1


def test_detects_leaks_across_passage_boundaries(spark):
    docs = make_numbered_documents(
        spark,
        [f"{generate_text(0, offset)} {QUESTION} {ANSWER}" for offset in range(200)],
    )
    leaks = sorted(find_leaks(docs, items(spark)).collect())
    assert [(leak.first_word, leak.bm25_share) for leak in leaks] == [
        (n, pytest.approx(1)) for n in range(200)
    ]


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    contaminated_rows = [
        (8, QUESTION),
        (None, ANSWER),
        (40, f"{VERY_LONG_TEXT} {QUESTION}"),
        (41, QUESTION),
        (41, QUESTION),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    clean_df = drop_contaminated(docs, add_conflicting_columns(items(spark)))
    assert clean_df.columns == docs.columns and bag(clean_df) == bag(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_summary_evaluates_each_row_independently(spark):
    contaminated_rows = [
        (8, QUESTION, 1),
        (None, ANSWER, 1),
        (40, f"{QUESTION} {LONG_QUESTION}", 2),
        *[(41, QUESTION, 1)] * 2,
    ]
    summary_df = summarize_leaks(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows)),
        items(spark),
    )
    expected = [
        *((doc_id, 0, None) for doc_id, _ in EDGE_CASE_ROWS),
        *((doc_id, n, n) for doc_id, _, n in contaminated_rows),
    ]
    assert bag(summary_df.select("doc_id", "n_items", "worst.item_id")) == bag(expected)


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert (
        find_leaks(
            make_numbered_documents(spark, [QUESTION]), items(spark, [])
        ).collect()
        == []
    )
    assert drop_contaminated(documents(spark, []), items(spark)).collect() == []
    assert summarize_leaks(documents(spark, []), items(spark, [])).collect() == []


def test_splits_text_into_question_and_answer(spark):
    texts = [
        "Why? Really?\nBecause.",
        "Add 1.5 and 2. ANSWER: 3.5",
        "One. Two! Three.",
        "Just one sentence.",
        "",
        None,
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )
    assert [
        row[1:]
        for row in sorted(
            split_question_answer(add_conflicting_columns(benchmark_df)).collect()
        )
    ] == [
        ("Why? Really?", "Because."),
        ("Add 1.5 and 2. ", "3.5"),
        ("One. Two!", "Three."),
        ("Just one sentence.", ""),
        ("", ""),
        ("", ""),
    ]


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    corpus = Corpus(spark, small_dir)
    item_texts = [normalize(row.text) for row in corpus.read("benchmark").collect()]
    texts_by_id = {
        row.doc_id: normalize(row.text) for row in corpus.read("documents").collect()
    }
    expected = bag(
        (doc_id, any(item_text in text for item_text in item_texts))
        for doc_id, text in texts_by_id.items()
    )
    assert (
        bag(queries.benchmark_leaks(spark, small_dir).select("doc_id", "contaminated"))
        == expected
    )
