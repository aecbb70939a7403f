"""A BM25 inverted index that uses block-max WAND to find all items above a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. Here a block
holds a term's postings for one range of item IDs, and cursors advance for many queries at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import counts_to_offsets, concat_ranges, run_starts

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 32
# Upper bounds are floating-point sums, so allow for rounding to avoid pruning a valid hit.
_SCORE_TOLERANCE = 1e-9


class Hits(NamedTuple):
    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


def word_score_fractions(
    items: np.ndarray, terms: np.ndarray, idf: np.ndarray, mean_length: float
) -> np.ndarray:
    """Return each word's fraction of its item's maximum BM25 score.

    A term's contribution is split evenly across its occurrences in the item.
    """
    lengths = np.bincount(items)
    keys = terms * len(lengths) + items
    _, posting_ids, term_freqs = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    length_norm = _K1 * (1 - _B + _B * lengths[items] / mean_length)
    impacts = idf[terms] * (_K1 + 1) / (term_freqs[posting_ids] + length_norm)
    return impacts / np.bincount(items, impacts)[items]


class Bm25Index:
    """A BM25 index normalized so that an item scores 1 when a query contains all of its terms.

    `items` and `terms` hold the item ID and term ID of each word; both are dense and zero-based.
    `idf` and `mean_length` describe the whole collection, even if the index holds only one shard.
    `scales` holds optional per-item multipliers for the search threshold.
    """

    def __init__(
        self,
        items: np.ndarray,
        terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        scales: np.ndarray | None = None,
    ):
        lengths = np.bincount(items)
        weights = word_score_fractions(items, terms, idf, mean_length)
        postings, posting_ids = np.unique(
            terms * len(lengths) + items, return_inverse=True
        )
        terms, items = np.divmod(postings, len(lengths))
        self._scales = np.ones(len(lengths)) if scales is None else scales
        self._impacts = np.bincount(posting_ids, weights) / self._scales[items]
        self._slots = items % _BLOCK_ITEMS

        # Each posting list ends with an empty sentinel block past the last range to stop cursors.
        self._end = (len(lengths) - 1) // _BLOCK_ITEMS + 1
        keys = terms * (self._end + 1) + items // _BLOCK_ITEMS
        self._keys = np.union1d(keys, np.arange(len(idf)) * (self._end + 1) + self._end)
        block_terms, self._ranges = np.divmod(self._keys, self._end + 1)
        self._starts = np.searchsorted(keys, self._keys)
        self._sizes = np.diff(self._starts, append=len(keys))
        self._block_max = np.zeros(len(self._keys))
        np.maximum.at(self._block_max, np.searchsorted(self._keys, keys), self._impacts)
        self._first_blocks = np.flatnonzero(run_starts(block_terms))
        self._term_max = np.maximum.reduceat(self._block_max, self._first_blocks)[
            block_terms
        ]

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return all items scoring at least `threshold` per query, given its distinct terms."""
        hits = [Hits(queries[:0], terms[:0], np.empty(0))]
        cursors = self._first_blocks[terms]
        threshold = threshold - _SCORE_TOLERANCE
        while len(cursors):
            queries, cursors, pivots = self._pivots(queries, cursors, threshold)

            lagging = np.flatnonzero(self._ranges[cursors] < pivots)
            targets = (
                self._keys[cursors[lagging]]
                + pivots[lagging]
                - self._ranges[cursors[lagging]]
            )
            cursors[lagging] = np.searchsorted(self._keys, targets)

            at_pivot = np.flatnonzero(self._ranges[cursors] == pivots)
            upper_bounds = np.bincount(
                queries[at_pivot], self._block_max[cursors[at_pivot]]
            )
            candidates = at_pivot[upper_bounds[queries[at_pivot]] >= threshold]
            hits.append(
                self._score(queries[candidates], cursors[candidates], threshold)
            )
            cursors[at_pivot] += 1

            active = np.flatnonzero(self._ranges[cursors] < self._end)
            queries = queries[active]
            cursors = cursors[active]
        return Hits(*map(np.concatenate, zip(*hits)))

    def _pivots(self, queries: np.ndarray, cursors: np.ndarray, threshold: float):
        """Sort each query's cursors and find its pivot range.

        The pivot is the first range where the cumulative term upper bounds reach the threshold, so
        no earlier item can match. Queries without a pivot are exhausted and are dropped.
        """
        shift = len(cursors).bit_length()
        sort_keys = (queries * (self._end + 1) + self._ranges[cursors]) << shift
        order = np.sort(sort_keys | np.arange(len(cursors))) & ((1 << shift) - 1)
        queries, cursors = queries[order], cursors[order]

        query_offsets = np.append(np.flatnonzero(run_starts(queries)), len(queries))
        prefix_sums = np.concatenate([[0.0], np.cumsum(self._term_max[cursors])])
        pivots = (
            np.searchsorted(prefix_sums, prefix_sums[query_offsets[:-1]] + threshold)
            - 1
        )
        has_pivot = pivots < query_offsets[1:]
        counts = np.diff(query_offsets)[has_pivot]
        active = concat_ranges(query_offsets[:-1][has_pivot], counts)
        return (
            queries[active],
            cursors[active],
            self._ranges[cursors[pivots[has_pivot]]].repeat(counts),
        )

    def _score(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> Hits:
        """Return hits with exact scores. A query's cursors must all point to the same range."""
        is_first = run_starts(queries)
        query_starts = np.flatnonzero(is_first)
        sizes = self._sizes[cursors]
        postings = concat_ranges(self._starts[cursors], sizes)
        score_offsets = np.repeat(
            (counts_to_offsets(is_first)[1:] - 1) * _BLOCK_ITEMS, sizes
        )
        scores = np.bincount(
            score_offsets + self._slots[postings], self._impacts[postings]
        )
        hit_indices = np.flatnonzero(scores >= threshold)
        query_indices = query_starts[hit_indices // _BLOCK_ITEMS]
        items = (
            self._ranges[cursors[query_indices]] * _BLOCK_ITEMS
            + hit_indices % _BLOCK_ITEMS
        )
        return Hits(
            queries[query_indices], items, scores[hit_indices] * self._scales[items]
        )
