"""Compute BM25 weights for a benchmark's test items in Spark, using statistics over all items.

Terms are word bigrams. Any passage shares dozens of unigrams with a benchmark but only a few bigrams, which lets
WAND skip nearly all postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
)

from quotelake.llm.arrays import flatten_lists, hash_words, ngram_hashes
from quotelake.llm.tasks import apply_text_udf, sanitize_text
from quotelake.operators import slices
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import Materializer
from quotelake.session import enable_pickle_by_value

WORDS_PER_TERM = 2
ITEMS_PER_SLICE = 10_000

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# A question ends at an "Answer:" label, else at its last question mark, else before the last sentence.
QUESTION_PATTERNS = (
    r"(?is)^(.*)(?=\banswer\s*:)",
    r"(?s)^(.*\?)",
    r"(?s)^(.*[.!])\s+(?=[\p{L}\p{N}])",
    r"(?s)^(.*)",
)


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens and return the token hashes and per-text offsets."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return hash_words(pc.split_pattern_regex(casefolded, r"[^\pL\pM\pN]+"))


def split_question_answer(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split each benchmark text into (item_id, question, answer). A single sentence gets an empty answer."""
    text = sanitize_text(text_column)
    question = coalesce(
        *(
            nullif(regexp_extract(text, pattern, 1), lit(""))
            for pattern in QUESTION_PATTERNS
        ),
        lit(""),
    )
    return benchmark.select(
        col(id_column).alias("item_id"), text.alias("text"), question.alias("question")
    ).select(
        "item_id",
        "question",
        regexp_replace(
            substr("text", length("question") + 1), r"(?i)^(answer\s*:)?\s*", ""
        ).alias("answer"),
    )


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    hashes, offsets = tokenize_and_hash(texts)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _split_terms_into_entries(words: np.ndarray, entry_words: int) -> list[np.ndarray]:
    """Split a text's terms into evenly sized index entries that each fit in a passage."""
    terms = ngram_hashes(words.view(np.uint64), WORDS_PER_TERM).view(np.int64)
    return np.array_split(terms, -(-len(terms) // (entry_words - WORDS_PER_TERM + 1)))


def _entries(items: DataFrame, entry_words: int, min_question_words: int) -> DataFrame:
    """Return (item, entry, terms) rows for each full item, and for its question if long enough to leak on its own."""

    def split_into_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            all_words, offsets = flatten_lists(batch["words"])
            entries = []
            for words, n_question in zip(
                np.split(all_words, offsets[1:-1]), batch["n_question"].to_pylist()
            ):
                parts = (
                    [words, words[:n_question]]
                    if min_question_words <= n_question < len(words)
                    else [words]
                )
                entries.append(
                    [
                        terms
                        for part in parts
                        for terms in _split_terms_into_entries(part, entry_words)
                    ]
                )
            yield pa.record_batch({"item": batch["item"], "entries": entries})

    enable_pickle_by_value()
    item_entries = items.select("item", "words", "n_question").mapInArrow(
        split_into_entries, "item long, entries array<array<long>>"
    )
    return item_entries.select("item", posexplode("entries").alias("entry", "terms"))


def _compute_bm25_weights(entries: DataFrame) -> DataFrame:
    """Return each item's ``entries`` as lists of (term, weight), where weight is the term's BM25 score in the entry."""
    n_entries, mean_length = entries.select(count("*"), avg(size("terms"))).first()
    postings = (
        entries.select(
            "item",
            "entry",
            size("terms").alias("length"),
            explode("terms").alias("term"),
        )
        .groupBy("item", "entry", "length", "term")
        .agg(count("*").alias("frequency"))
    )
    term_freq = col("frequency")
    doc_freq = col("n_entries")
    idf = log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (BM25_K1 + 1)
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length))
    )
    return (
        postings.join(
            aggregate_for_skew_join(postings, ["term"], count("*").alias("n_entries")),
            "term",
        )
        .groupBy("item", "entry")
        .agg(
            sort_array(collect_list(struct("term", weight.alias("weight")))).alias(
                "postings"
            )
        )
        .groupBy("item")
        .agg(collect_list("postings").alias("entries"))
    )


def build_weighted_items(
    items: DataFrame,
    materialize: Materializer,
    entry_words: int,
    min_item_words: int,
    min_question_words: int,
) -> DataFrame:
    """Return one row per distinct item with at least ``min_item_words`` words, including its BM25-weighted entries.

    The columns are ``item_id``, ``words``, ``n_question``, ``entries`` and ``words_so_far``. The last is a running
    total of item lengths, used to split the items into shards of bounded size.
    """
    question, answer = (
        apply_text_udf(column, _to_word_hash_lists, pa.list_(pa.int64()))
        for column in ("question", "answer")
    )
    hashed = materialize(
        items.select(
            "item_id",
            concat(question, answer).alias("words"),
            size(question).alias("n_question"),
        )
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    ).filter(size("words") >= min_item_words)
    sliced = hashed.withColumn(
        slices.SLICE_COLUMN, slices.slice_by_number("item", ITEMS_PER_SLICE)
    )
    with_totals = slices.with_running_aggregates(
        sliced, [], ["item"], words_so_far=slices.total(size("words"))
    )
    weighted = _compute_bm25_weights(
        materialize(_entries(hashed, entry_words, min_question_words))
    )
    return materialize(
        with_totals.join(weighted, "item").drop("item", slices.SLICE_COLUMN)
    )
