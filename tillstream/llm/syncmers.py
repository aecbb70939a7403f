"""Document fingerprinting with closed syncmers (Edgar, 2021), and position-aware similarity.

A k-mer is a closed syncmer if its minimum-hash s-mer is its first or last. This depends only on the
k-mer, so a passage has the same *anchors* regardless of its position, and any `k - s` consecutive
k-mers include at least one.

A fingerprint is a string of eight hexadecimal digits per anchor: six for the k-mer's hash and two
for its distance in bytes from the previous anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillstream.llm.arrays import (
    PackedTexts,
    byte_ngram_hashes,
    run_starts,
    segment_ids,
    sliding_min,
    span_hashes,
)
from tillstream.llm.corpus import split_into_blocks, map_blocks


@dataclass(frozen=True)
class Syncmers:
    """A fingerprinter that selects `k`-byte anchors by the hashes of their `s`-byte substrings.

    Methods process full texts row by row, so duplicate rows, extra columns and empty input need no
    special handling. A k-mer also qualifies if its first or last s-mer ties for the minimum hash.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k < 256:
            raise ValueError("Expected 0 < s < k < 256")

    def fingerprint(self, text: str | Column) -> Column:
        """Return each text's fingerprint, or '' for null or empty text.

        A text too short to contain an anchor is treated as a single anchor.
        """

        @arrow_udf("string")
        def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
            blocks = split_into_blocks([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [pa.array(self.fingerprints(block["text"])) for block in blocks]
            )

        return syncmer_fingerprint(text)

    def compare(
        self, df: DataFrame, text_col: str, other_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the similarity of `text_col` to each of `other_cols`.

        Combines `fingerprint` and `likeness` in a single pass over small blocks. The text columns
        are replaced by the arrays `fingerprints` and `likeness`, which also overwrite any columns
        with those names. All other columns are passed through.
        """
        text_cols = [text_col, *other_cols]
        passthrough_schema = df.drop(*text_cols, "fingerprints", "likeness").schema

        def compare_block(block: pa.RecordBatch) -> list:
            fingerprints = list(
                zip(*(self.fingerprints(block[name]) for name in text_cols))
            )
            scores = [
                [likeness_of(base, other) for other in rest]
                for base, *rest in fingerprints
            ]
            return [
                *block.select(passthrough_schema.names).columns,
                fingerprints,
                scores,
            ]

        ddl = f"{passthrough_schema.toDDL()}, fingerprints array<string>, likeness array<double>"
        return map_blocks(df, compare_block, ddl.lstrip(", "), 1 << 20)

    def anchors(self, texts: PackedTexts) -> np.ndarray:
        """Return the starting byte position of each closed syncmer."""
        smer_hashes = (byte_ngram_hashes(texts.data, self.s) >> 32).astype(np.uint32)
        min_hashes = sliding_min(smer_hashes, self.k - self.s + 1)
        is_closed = (smer_hashes == min_hashes) | (
            np.roll(smer_hashes, self.s - self.k) == min_hashes
        )
        return np.flatnonzero(is_closed & texts.window_starts(self.k))

    def fingerprints(self, column: pa.Array) -> list[str]:
        texts = PackedTexts.of(column)
        starts = self.anchors(texts)
        offsets, sizes = np.searchsorted(starts, texts.offsets), np.diff(texts.offsets)
        unanchored = np.flatnonzero((np.diff(offsets) == 0) & (sizes > 0))
        lengths = np.insert(
            np.full(len(starts), self.k), offsets[unanchored], sizes[unanchored]
        )
        starts = np.insert(starts, offsets[unanchored], texts.offsets[unanchored])

        offsets = np.searchsorted(starts, texts.offsets)
        gaps = np.minimum(
            np.diff(starts, prepend=0), starts - texts.offsets[segment_ids(offsets)]
        )
        anchors = span_hashes(texts.data, starts, lengths) << 8 | gaps.astype(np.uint64)
        hex_digits = anchors.astype(">u4").tobytes().hex()
        return [
            hex_digits[8 * start : 8 * end] for start, end in pairwise(offsets.tolist())
        ]


def likeness(left_col: str | Column, right_col: str | Column) -> Column:
    """Apply `likeness_of` to two fingerprint columns, treating nulls as empty fingerprints."""

    @arrow_udf("double")
    def syncmer_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.fill_null("").to_pylist(), right.fill_null("").to_pylist())
        return pa.array([likeness_of(*pair) for pair in pairs], pa.float64())

    return syncmer_likeness(left_col, right_col)


def likeness_of(left: str, right: str) -> float:
    """Return the fraction of two fingerprints' anchors in shared passages, or 1 if they are equal.

    The n-th occurrence of a hash in `left` is paired with its n-th occurrence in `right`. A pair
    matches only if its byte shift is zero or equals that of an adjacent pair. Moved passages
    therefore match, while equal hashes at unrelated positions don't.
    """
    if left == right:
        return 1.0
    (left_keys, left_pos), (right_keys, right_pos) = _index_anchor_occurrences(
        left
    ), _index_anchor_occurrences(right)
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    shifts = (right_pos[right_idx] - left_pos[left_idx])[np.argsort(left_pos[left_idx])]
    same_as_previous = ~run_starts(shifts)
    n_matched = np.count_nonzero(
        same_as_previous | np.roll(same_as_previous, -1) | (shifts == 0)
    )
    return 2 * n_matched / (len(left_keys) + len(right_keys))


def _index_anchor_occurrences(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors' sorted (hash, occurrence index) keys and their byte positions."""
    anchors = np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.int64)
    sorted_anchors = np.sort(anchors >> 8 << 32 | np.cumsum(anchors & 0xFF))
    hashes = sorted_anchors >> 32
    occurrence_idx = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return hashes << 32 | occurrence_idx, sorted_anchors & 0xFFFFFFFF
