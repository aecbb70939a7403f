"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006.
"""

from __future__ import annotations

import numpy as np

from tillstream.llm.arrays import (
    LOW_BYTE_MASKS,
    PackedTexts,
    sliding_uint64,
    run_starts,
)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sample an empty suffix too if needed, so that the mod-1 group always ends in padding.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    order, ranks = _sort_and_rank(
        _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    )
    if ranks[order[-1]] < len(sample):
        order = build_suffix_array(ranks)
    sample = sample[order[int(size % 3 == 1) :]]
    return _merge_remaining(text, sample, np.arange(0, size, 3))


def min_owner_per_window(
    fragments: PackedTexts, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each `length`-byte window, return the minimum owner id of the fragments containing it.

    Suffixes with a common prefix are adjacent in the suffix array, so comparing the bytes of
    adjacent prefixes finds every group of equal windows.
    """
    is_window = fragments.window_starts(length)
    suffixes = build_suffix_array(fragments.data.astype(np.int64) + 1)
    suffixes = suffixes[is_window[suffixes]]

    packed_bytes = sliding_uint64(fragments.data)
    is_group_start = np.zeros(len(suffixes), bool)
    for offset in range(0, length, 8):
        is_group_start |= run_starts(
            packed_bytes[suffixes + offset] & LOW_BYTE_MASKS[min(length - offset, 8)]
        )

    owner_by_position = np.repeat(owners, np.diff(fragments.offsets))
    min_owners = np.minimum.reduceat(
        owner_by_position[suffixes], np.flatnonzero(is_group_start)
    )
    owner_by_position[suffixes] = min_owners[np.cumsum(is_group_start) - 1]
    return owner_by_position[is_window]


def _merge_remaining(
    text: np.ndarray, sample: np.ndarray, non_sample: np.ndarray
) -> np.ndarray:
    """Sort the non-sample suffixes using the sample ranks, and merge them with the sorted sample.

    Any two suffixes both reach sample positions within two symbols, where the ranks break the tie.
    """
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pack_sort_keys(text[:-2], ranks[1:-1])
    triple_keys = _pack_sort_keys(text[:-2], text[1:-1], ranks[2:])

    non_sample = non_sample[_order(pair_keys[non_sample])]
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        pair_keys[sample.compress(is_mod1)], pair_keys[non_sample]
    )
    positions += np.searchsorted(
        triple_keys[sample.compress(~is_mod1)], triple_keys[non_sample]
    )

    merged = np.full(len(sample) + len(non_sample), -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _pack_sort_keys(keys: np.ndarray, *secondary_keys: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer per row, preserving their lexicographic order."""
    for column in secondary_keys:
        if _bits(keys) + _bits(column) > 63:
            _, keys = _sort_and_rank(keys)
        keys = keys << _bits(column) | column
    return keys


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's 1-based dense rank."""
    order = _order(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_starts(keys[order]))
    return order, ranks


def _order(keys: np.ndarray) -> np.ndarray:
    """Argsort the keys, using a much faster value sort when key and index pack into 63 bits."""
    shift = len(keys).bit_length()
    if _bits(keys) + shift > 63:
        return np.argsort(keys)
    return np.sort(keys << shift | np.arange(len(keys))) & ((1 << shift) - 1)


def _bits(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
