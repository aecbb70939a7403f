"""Vectorized NumPy helpers that process a block of texts as one contiguous byte array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class PackedTexts(NamedTuple):
    """Texts concatenated into one buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> PackedTexts:
        """Pack an Arrow string or binary column, treating nulls as empty texts."""
        column = combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return a mask of start positions where a `length`-byte window fits within one text."""
        sizes = np.diff(self.offsets)
        window_counts = np.maximum(sizes - length + 1, 0)
        run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    values = np.sort(values)
    return values[run_starts(values)]


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each forward window of `width` values, truncated at the array's end."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset through `len(data) + padding`."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def byte_ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` bytes that starts at each position."""
    uint64_view = sliding_uint64(data, length)
    hashes = np.zeros(len(data), np.uint64)
    for offset in range(0, length, 8):
        hashes += (
            uint64_view[offset : offset + len(data)]
            & LOW_BYTE_MASKS[min(length - offset, 8)]
        )
        hashes ^= hashes >> 29
        hashes *= HASH_MULTIPLIER
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    uint64_view = sliding_uint64(data)
    heads = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * HASH_MULTIPLIER)

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, counts)
    tails = uint64_view[np.repeat(starts[long_spans], counts) + tail_offsets]
    tails &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], counts) - tail_offsets, 8)
    ]
    tails = mix64(tails - tail_offsets.astype(np.uint64) * HASH_MULTIPLIER)
    hashes[long_spans] += np.add.reduceat(tails, counts_to_offsets(counts)[:-1])
    return hashes
