"""Block-max WAND over an inverted index, vectorized across thousands of queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). This variant uses a fixed
threshold and returns every entry that meets it. Each loop iteration performs one WAND step for every active query.
"""

from __future__ import annotations

import numpy as np

from quotelake.llm.arrays import is_run_start

# Floating-point sums depend on summation order. This tolerance stops rounding errors from pruning a valid match.
ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index of (term, entry, weight) postings, sorted by entry within each term, with per-block maxima."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ) -> None:
        order = np.lexsort((entries, terms))
        self._terms, self._starts, term_ids = np.unique(
            terms[order], return_index=True, return_inverse=True
        )
        self._entries = entries[order]
        self._weights = weights[order]
        self._ends = np.append(self._starts[1:], len(order))
        self._no_entry = int(entries.max(initial=0)) + 1
        self._keys = self._key(term_ids, self._entries)
        self._term_max = np.maximum.reduceat(self._weights, self._starts)
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - self._starts[term_ids]) % block_size == 0
        )
        self._block_max = np.append(np.maximum.reduceat(self._weights, block_starts), 0)
        self._block_keys = np.append(
            np.maximum.reduceat(self._keys, block_starts), np.iinfo(np.int64).max
        )

    def _key(self, term_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        return term_ids * (self._no_entry + 1) + entry_ids

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the terms present in the index, and their term ids."""
        term_ids = np.searchsorted(self._terms, terms)
        positions = np.flatnonzero(term_ids < len(self._terms))
        positions = positions[self._terms[term_ids[positions]] == terms[positions]]
        return positions, term_ids[positions]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return all (query, entry, score) tuples with a score of at least ``threshold``.

        ``query_ids`` and ``term_ids`` are parallel arrays. Duplicate terms within a query count once.
        """
        pair_keys = np.sort(query_ids * len(self._terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pair_keys[is_run_start(pair_keys)], max(len(self._terms), 1)
        )
        cursors, results = self._starts[term_ids], []
        while len(cursors):
            order = np.argsort(query_ids * self._no_entry + self._entries[cursors])
            query_ids, term_ids, cursors = (
                query_ids[order],
                term_ids[order],
                cursors[order],
            )
            pivots = self._pivots(query_ids, term_ids, cursors, threshold)
            query_ids, term_ids, cursors, pivots = (
                values[pivots < self._no_entry]
                for values in (query_ids, term_ids, cursors, pivots)
            )
            cursors = self._move(
                query_ids, term_ids, cursors, pivots, threshold, results
            )
            query_ids, term_ids, cursors = (
                values[cursors < self._ends[term_ids]]
                for values in (query_ids, term_ids, cursors)
            )
        return results

    def _pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return the query's pivot for each cursor: the first entry whose score upper bound meets the threshold."""
        segment_starts, segment_ids = _get_query_segments(query_ids)
        max_weights = self._term_max[term_ids]
        cumulative = np.cumsum(max_weights)
        meets_threshold = (
            cumulative - (cumulative - max_weights)[segment_starts][segment_ids]
            >= threshold - ROUNDING_TOLERANCE
        )
        return np.minimum.reduceat(
            np.where(meets_threshold, self._entries[cursors], self._no_entry),
            segment_starts,
        )[segment_ids]

    def _move(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: float,
        results: list,
    ) -> np.ndarray:
        """Score each pivot whose block-max bound meets the threshold; otherwise skip ahead to a block boundary.

        Appends matches to ``results`` and returns the advanced cursors.
        """
        segment_starts, segment_ids = _get_query_segments(query_ids)
        is_leading = self._entries[cursors] <= pivots
        pivot_keys = self._key(term_ids, pivots)
        block_ids = np.searchsorted(self._block_keys, pivot_keys)
        block_last_entry = np.minimum(
            self._block_keys[block_ids] - self._key(term_ids, 0), self._no_entry
        )
        upper_bounds = np.add.reduceat(
            self._block_max[block_ids]
            * (is_leading & (block_last_entry < self._no_entry)),
            segment_starts,
        )
        is_candidate = (upper_bounds >= threshold - ROUNDING_TOLERANCE)[segment_ids]

        to_score = np.flatnonzero(
            is_leading & is_candidate & (block_last_entry < self._no_entry)
        )
        postings = np.searchsorted(self._keys, pivot_keys[to_score])
        scores = np.bincount(
            segment_ids[to_score],
            self._weights[postings] * (self._keys[postings] == pivot_keys[to_score]),
        )
        hits = np.flatnonzero(scores >= threshold)
        results += zip(
            query_ids[segment_starts[hits]].tolist(),
            pivots[segment_starts[hits]].tolist(),
            scores[hits].tolist(),
        )

        next_boundary = np.minimum.reduceat(
            np.where(is_leading, block_last_entry + 1, self._entries[cursors]),
            segment_starts,
        )[segment_ids]
        target_entries = np.minimum(
            np.where(is_candidate, pivots + 1, next_boundary), self._no_entry
        )
        return np.where(
            is_leading,
            np.searchsorted(self._keys, self._key(term_ids, target_entries)),
            cursors,
        )


def _get_query_segments(query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's segment of cursors, and the segment id of each cursor."""
    is_start = is_run_start(query_ids)
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1
