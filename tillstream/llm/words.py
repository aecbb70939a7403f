"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    mix64,
    run_starts,
    span_hashes,
    translate,
)

_SPACE, _LETTER, _MARK = range(3)
_CHAR_CLASSES = bytes(
    (
        _SPACE
        if char in string.whitespace
        else _MARK if char in string.punctuation else _LETTER
    )
    for char in map(chr, range(256))
)


class Words(NamedTuple):
    """Word tokens in text order. Text `i` has the tokens at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def tokenize_whitespace(texts: PackedTexts) -> Words:
    """Split texts into tokens on ASCII whitespace."""
    return _runs(texts, translate(texts.data, _CHAR_CLASSES) != _SPACE, texts.offsets)


def tokenize_normalized(column: pa.Array, keep_marks: bool = False) -> Words:
    """Split texts into lowercase alphanumeric tokens, plus punctuation runs if `keep_marks` is set.

    Chinese and Japanese are written without spaces, so each of their characters is a token.
    """
    texts = PackedTexts.of(pc.utf8_lower(column))
    data = texts.data
    char_classes = translate(texts.data, _CHAR_CLASSES)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    lead_bytes = data[lead_offsets]
    next_bytes = data[lead_offsets + 1]
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    char_classes[lead_offsets[lead_bytes == 0xC2, None] + np.arange(2)] = _MARK
    char_classes[
        lead_offsets[np.isin(lead_bytes, (0xE2, 0xE3)) & (next_bytes == 0x80), None]
        + np.arange(3)
    ] = _MARK
    cjk_offsets = lead_offsets[(lead_bytes >= 0xE3) & (lead_bytes <= 0xE9)]
    split_offsets = np.concatenate([texts.offsets, cjk_offsets, cjk_offsets + 3])
    return _runs(
        texts, char_classes if keep_marks else char_classes == _LETTER, split_offsets
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of the n-gram of length `size` starting at each position."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(size):
        combined *= HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def _runs(
    texts: PackedTexts, char_classes: np.ndarray, split_offsets: np.ndarray
) -> Words:
    """Return runs of bytes of the same nonzero class, always splitting at `split_offsets`."""
    is_boundary = np.append(run_starts(char_classes), True)
    is_boundary[split_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(char_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    lengths = boundaries[token_indices + 1] - starts
    hashes = span_hashes(texts.data, starts, lengths)
    return Words(starts, lengths, hashes, np.searchsorted(starts, texts.offsets))
