"""Detect benchmark test items that have leaked into training documents.

Each document is split into overlapping passages, and each passage is run as a query against a BM25 index of the items.
Block-max WAND retrieves all items that score above a threshold. Each candidate is then verified by comparing the text
around the passage with the item's question and answer word by word.

The index is broadcast, so the documents are never shuffled. It is split into shards of bounded size, and the
documents are scanned once per shard.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, struct, xxhash64, zeroifnull

from quotelake.functions.numbers import floor_div
from quotelake.llm.arrays import flatten_lists, ngram_hashes, lengths_to_offsets
from quotelake.llm.benchmark_index import (
    WORDS_PER_TERM,
    build_weighted_items,
    tokenize_and_hash,
)
from quotelake.llm.tasks import apply_text_udf, broadcast_model, sanitize_text
from quotelake.llm.wand import BlockMaxIndex
from quotelake.scratch import scratch_tables, stored
from quotelake.settings import SettingError, require_positive

LEAK_EVIDENCE_FIELDS = {
    "first_word": pa.int64(),
    "bm25_share": pa.float64(),
    "overlap": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}


@dataclass(frozen=True)
class LeakSearchConfig:
    """Retrieval and overlap thresholds for detecting leaked test items.

    Passages start every ``stride_words`` words and are two strides long. A passage retrieves an item if it scores at
    least ``min_bm25_share`` of what the item's own text would score. An item word matches if it is part of an n-gram
    of ``run_words`` words that also occurs in the document. The item has leaked if at least ``min_overlap`` of all
    its words or ``min_question_overlap`` of its question words match, and the matches cover at least ``min_words``
    words or the whole item. Items shorter than one n-gram are ignored because they could match anywhere by chance.

    Each index shard holds at most ``shard_words`` words in addition to its first item. Sharding does not affect results.
    """

    stride_words: int = 64
    min_bm25_share: float = 0.3
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_words: int = 8
    shard_words: int = 1_000_000

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if min(self.stride_words, self.run_words, self.min_words) < WORDS_PER_TERM:
            raise SettingError(
                f"stride_words, run_words and min_words must be at least {WORDS_PER_TERM}"
            )


class _IndexShard:
    """A BM25 index over a subset of the items, with weights normalized to sum to 1 per entry."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._search = config
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._offsets = flatten_lists(items["words"])
        self._n_question = np.asarray(items["n_question"])
        entries = items["entries"].combine_chunks()
        self._item_of_entry = np.asarray(pc.list_parent_indices(entries))
        entry_ids = np.asarray(pc.list_parent_indices(entries.flatten()))
        terms, weights = map(np.asarray, entries.flatten().flatten().flatten())
        self._index = BlockMaxIndex(
            terms.view(np.uint64),
            entry_ids,
            weights / np.bincount(entry_ids, weights)[entry_ids],
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words, offsets = tokenize_and_hash(texts)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in self._retrieve(words, offsets).items():
            passages, scores = zip(*hits)
            item_length = self._offsets[item_idx + 1] - self._offsets[item_idx]
            stride = self._search.stride_words
            start = max(min(passages) * stride - item_length, 0)
            context_words = words[offsets[text_idx] : offsets[text_idx + 1]][
                start : (max(passages) + 2) * stride + item_length
            ]
            if evidence := self._verify(item_idx, context_words, start):
                leaks[text_idx].append(
                    {
                        "item_id": self._item_ids[item_idx],
                        "bm25_share": min(max(scores), 1),
                        **evidence,
                    }
                )
        return leaks

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each candidate (text index, item index) pair to the (passage, score) hits that retrieved it."""
        stride = self._search.stride_words
        positions, terms = self._index.look_up(ngram_hashes(words, WORDS_PER_TERM))
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + WORDS_PER_TERM <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_indices = text_indices[in_bounds]
        passage_offsets = lengths_to_offsets(-(-np.diff(offsets) // stride))
        # Passages overlap, so a term belongs to both the passage starting in its stride and the previous one.
        passage_ids = (
            passage_offsets[text_indices]
            + (positions - offsets[text_indices]) // stride
        )
        has_previous = passage_ids > passage_offsets[text_indices]
        passage_ids = np.append(passage_ids, passage_ids[has_previous] - 1)
        terms = np.append(terms, terms[has_previous])
        candidates = defaultdict(list)
        for passage_id, entry_id, score in self._index.search(
            passage_ids, terms, self._search.min_bm25_share
        ):
            text_idx = np.searchsorted(passage_offsets, passage_id, side="right") - 1
            candidates[text_idx, self._item_of_entry[entry_id]].append(
                (passage_id - passage_offsets[text_idx], score)
            )
        return candidates

    def _verify(
        self, item_idx: int, context_words: np.ndarray, start: int
    ) -> dict | None:
        config = self._search
        item_words = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].view(np.uint64)
        item_ngrams, text_ngrams = (
            ngram_hashes(words, config.run_words)
            for words in (item_words, context_words)
        )
        is_matched = np.convolve(
            np.isin(item_ngrams, text_ngrams), np.ones(config.run_words, bool)
        )
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None
            for part in np.split(is_matched, [self._n_question[item_idx]])
        )
        meets_threshold = (
            is_matched.mean() >= config.min_overlap
            or (question_overlap or 0) >= config.min_question_overlap
        )
        if not meets_threshold or is_matched.sum() < min(
            config.min_words, len(item_words)
        ):
            return None
        return {
            "first_word": start + np.isin(text_ngrams, item_ngrams).argmax(),
            "overlap": is_matched.mean(),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
        }


def _find_leaks_in_shard(
    items: DataFrame, config: LeakSearchConfig, text: Column
) -> Column:
    table = items.toArrow()
    get_shard = broadcast_model(items.sparkSession, _IndexShard(table, config))
    leak_type = pa.struct({"item_id": table["item_id"].type, **LEAK_EVIDENCE_FIELDS})
    return apply_text_udf(
        text, lambda texts: get_shard().leaks(texts), pa.list_(leak_type)
    )


def _search_shards(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Search every index shard and return one row per leak, with the ``document`` column of ``texts`` first."""
    with scratch_tables(texts.sparkSession) as materialize:
        weighted = build_weighted_items(
            items, materialize, config.stride_words, config.run_words, config.min_words
        )
        shard_col = floor_div(col("words_so_far") - 1, config.shard_words)
        shard_ids = [
            shard_id for (shard_id,) in weighted.select(shard_col).distinct().collect()
        ] or [0]
        leak_columns = [
            _find_leaks_in_shard(
                weighted.filter(shard_col == shard_id), config, texts["text"]
            )
            for shard_id in shard_ids
        ]
    return reduce(
        DataFrame.union,
        (texts.select("document", inline(leaks)) for leaks in leak_columns),
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a composite join key of id and text hash that distinguishes documents with null or duplicate ids."""
    return struct(
        col(id_column).alias("doc_id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and an item (item_id, question, answer) that leaked into it.

    The output has ``doc_id``, ``item_id``, the ``first_word`` position of the leak, the best passage's ``bm25_share``,
    and the fraction of matched words: ``overlap`` for the whole item, plus ``question_overlap`` and ``answer_overlap``,
    which are null if that part is empty. Matching ignores case and punctuation. Null texts, questions and answers are
    treated as empty, null ids are passed through, and items are deduplicated. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    texts = docs.select(
        col(id_column).alias("document"), col(text_column).alias("text")
    )
    return _search_shards(texts, items, config).withColumnRenamed("document", "doc_id")


def summarize_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its number of leaked items (``n_items``), and its ``worst`` leak or null.

    The worst leak has the highest overlap, with ties broken by the highest item id. Rows with a null or duplicate id
    are evaluated independently, and duplicate rows are preserved. Otherwise the semantics match ``find_leaks``.
    """
    texts = docs.select(
        _document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    )
    evidence = struct(
        "overlap",
        "item_id",
        "question_overlap",
        "answer_overlap",
        "bm25_share",
        "first_word",
    )
    leaks = (
        _search_shards(texts, items, config)
        .groupBy("document", "item_id")
        .agg(F.max(evidence).alias("leak"))
    )
    leak_summary = stored(
        leaks.groupBy("document").agg(
            count("*").alias("n_items"), F.max("leak").alias("worst")
        )
    )
    joined = texts.join(leak_summary, "document", "left")
    return joined.select(
        "document.doc_id", zeroifnull("n_items").alias("n_items"), "worst"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose text contains a leaked item. All others are unchanged, including null texts, null ids and duplicates."""
    document_key = _document_key(id_column, text_column).alias("document")
    texts = docs.select(document_key, col(text_column).alias("text"))
    contaminated_keys = stored(
        _search_shards(texts, items, config).select("document").distinct()
    )
    return (
        docs.select(document_key, struct("*").alias("row"))
        .join(contaminated_keys, "document", "anti")
        .select("row.*")
    )
