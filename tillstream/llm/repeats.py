"""Exact substring deduplication across documents, using a sharded suffix array.

Only suffixes that start with the same *window* of bytes need to be co-located. A window's *anchor*
is its minimizer, the inner substring with the smallest hash. Equal windows have equal anchors, so
the corpus suffix array can be partitioned by anchor into independent shards. Documents are
hash-partitioned into blocks of bounded size, and each block makes two requests to the shards:

1. It sends its distinct anchors to find out which occur in multiple documents. Suffixes with any
   other anchor cannot match another document.
2. It sends the distinct text *fragments* around the shared anchors. Each shard sorts their
   suffixes with the difference-cover algorithm, compares adjacent prefixes, and reports which
   windows occur in an earlier document.

Hashes are used only for routing; every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillstream.llm.arrays import (
    PackedTexts,
    distinct,
    byte_ngram_hashes,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    sliding_min,
    span_hashes,
    combine_chunks,
)
from tillstream.llm.corpus import select_texts_with_id
from tillstream.llm.suffix_array import min_owner_per_window

_PRIVATE, _SHARED, _HOT = range(3)
_BLOCKS_PER_SHARD = 2
_BYTES_PER_PAIR = 8192
_FRAGMENT_WINDOWS = 256
_SORT_BYTES = 1 << 15

_ROUTING_SCHEMA = "block bigint, shard bigint"
_ANCHOR_SCHEMA = f"{_ROUTING_SCHEMA}, keys array<int>, n_documents array<int>"
_FRAGMENT_SCHEMA = (
    f"{_ROUTING_SCHEMA}, keys array<int>, owners array<bigint>, fragments array<binary>"
)
_RESPONSE_SCHEMA = f"{_ROUTING_SCHEMA}, answers binary"
_SPAN_TYPE = "struct<start bigint, end bigint>"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, removed array<{_SPAN_TYPE}>, kept binary"
)


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    block_bytes: int = 1 << 23,
    hot_anchor: int = 4096,
) -> DataFrame:
    """Remove every `length`-byte window that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `removed` (the maximal spans of removed UTF-8 bytes, end-exclusive)
    and `kept` (the remaining bytes, which may split a character). Matches are found in the original
    input and never cross document boundaries. To limit skew, an anchor found in more than
    `hot_anchor` documents is spread over all shards. Neither `hot_anchor` nor `block_bytes`, the
    maximum mean block size, affects the result.

    Rows without an id are dropped, null texts are treated as empty, and long texts are not
    truncated. Rows that share an id each get a result and are not deduplicated against each other.
    Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts_with_id(documents)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Small blocks are faster, but each writes to every shard, so block size grows with the corpus.
    n_blocks = max(
        isqrt(total_bytes // _BYTES_PER_PAIR), total_bytes // block_bytes + 1, n_cores
    )
    search = _DuplicateSearch(
        length, max(n_blocks // _BLOCKS_PER_SHARD, n_cores), hot_anchor
    )

    # All three consumers of `blocks` reuse the same shuffle of the texts.
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), n_blocks))
    anchors = _apply_per_group("block", search.list_anchors, blocks, _ANCHOR_SCHEMA)
    anchor_status = _apply_per_group(
        "shard", search.count_anchors, anchors, _RESPONSE_SCHEMA
    )
    fragments = _apply_cogrouped(
        search.list_fragments, blocks, anchor_status, _FRAGMENT_SCHEMA
    )
    duplicates = _apply_per_group(
        "shard", search.find_repeats, fragments, _RESPONSE_SCHEMA
    )
    responses = anchor_status.withColumn("is_census", lit(True)).unionByName(
        duplicates.withColumn("is_census", lit(False))
    )
    return _apply_cogrouped(search.cut_repeats, blocks, responses, _RESULT_SCHEMA)


def _apply_per_group(key: str, func: Callable, df: DataFrame, schema: str) -> DataFrame:
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def _apply_cogrouped(
    func: Callable, blocks: DataFrame, responses: DataFrame, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a routing key."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    def pick(self, indexer: np.ndarray) -> _WindowRuns:
        return _WindowRuns(
            self.starts[indexer], self.counts[indexer], self.keys[indexer]
        )


class _Fragments(NamedTuple):
    """A block's shared runs, sorted by key.

    `names` holds each run's index into `contents`, the distinct fragments in first-seen order.
    `owners` holds the smallest document id for each distinct fragment.
    """

    runs: _WindowRuns
    doc_ids: np.ndarray
    names: np.ndarray
    contents: list[bytes]
    owners: np.ndarray

    def per_name(self, values: np.ndarray) -> np.ndarray:
        """Return one value per distinct fragment. All runs of a fragment must have equal values."""
        fragment_values = np.empty(len(self.contents), values.dtype)
        fragment_values[self.names] = values
        return fragment_values


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-block and per-shard stages. Responses hold a byte per queried item, in request order."""

    length: int
    n_shards: int
    hot_anchor: int

    def list_anchors(self, block: pa.Table) -> pa.Table:
        texts = PackedTexts.of(block["text"])
        runs = self._runs(texts)
        keys, key_ids = np.unique(runs.keys, return_inverse=True)
        key_doc_pairs = distinct(key_ids * len(block) + texts.owners(runs.starts))
        n_documents = np.bincount(key_doc_pairs // len(block)).astype(np.int32)
        return self._questions(block, keys, n_documents=n_documents)

    def count_anchors(self, shard: pa.Table) -> pa.Table:
        _, key_ids = np.unique(
            _flatten_list_column(shard, "keys").to_numpy(), return_inverse=True
        )
        totals = np.bincount(
            key_ids, _flatten_list_column(shard, "n_documents").to_numpy()
        )
        status = np.select(
            [totals > self.hot_anchor, totals > 1], [_HOT, _SHARED], _PRIVATE
        )
        return _build_responses(
            shard, status.astype(np.uint8)[key_ids], _get_item_offsets(shard)
        )

    def list_fragments(self, block: pa.Table, anchor_status: pa.Table) -> pa.Table:
        fragments = self._fragments(*_sort_block(block), anchor_status)
        contents = pa.array(fragments.contents, pa.binary())
        keys = fragments.per_name(fragments.runs.keys)
        return self._questions(block, keys, owners=fragments.owners, fragments=contents)

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        keys = _flatten_list_column(shard, "keys").to_numpy()
        owners = _flatten_list_column(shard, "owners").to_numpy()
        fragments = _flatten_list_column(shard, "fragments")
        counts = pc.binary_length(fragments).to_numpy() - self.length + 1
        offsets = counts_to_offsets(counts)
        is_duplicate = np.zeros(offsets[-1], np.uint8)
        for chunk in _split_at_key_boundaries(keys, counts + self.length):
            encoded = fragments.take(chunk).dictionary_encode()
            fragment_ids = encoded.indices.to_numpy()
            contents = PackedTexts.of(encoded.dictionary)
            min_owners = min_owner_per_window(
                contents, _min_by_group(fragment_ids, owners[chunk]), self.length
            )
            window_offsets = counts_to_offsets(
                np.diff(contents.offsets) - self.length + 1
            )[fragment_ids]
            in_earlier_doc = min_owners[
                concat_ranges(window_offsets, counts[chunk])
            ] < owners[chunk].repeat(counts[chunk])
            is_duplicate[concat_ranges(offsets[chunk], counts[chunk])] = in_earlier_doc
        return _build_responses(shard, is_duplicate, offsets[_get_item_offsets(shard)])

    def cut_repeats(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, texts = _sort_block(block)
        fragments = self._fragments(
            doc_ids, texts, responses.filter(pc.field("is_census"))
        )
        counts = fragments.runs.counts
        window_offsets = counts_to_offsets(fragments.per_name(counts))[fragments.names]
        is_duplicate = (
            _concat_responses(responses.filter(~pc.field("is_census")))[
                concat_ranges(window_offsets, counts)
            ]
            > 0
        )
        # Responses cover only a fragment's first document in the block; later ones are duplicates.
        is_duplicate |= np.repeat(
            fragments.doc_ids > fragments.owners[fragments.names], counts
        )
        window_starts = np.sort(
            concat_ranges(fragments.runs.starts, counts)[is_duplicate]
        )
        return _remove_windows(doc_ids, texts, window_starts, self.length)

    def _runs(self, texts: PackedTexts) -> _WindowRuns:
        """Group windows into runs by anchor. Longer anchors are rarer but produce shorter runs."""
        anchor_length = max(2 * self.length // 5, 1)
        min_hashes = sliding_min(
            byte_ngram_hashes(texts.data, anchor_length),
            self.length - anchor_length + 1,
        )
        is_window = texts.window_starts(self.length)
        is_boundary = np.append(run_starts(min_hashes) | run_starts(is_window), True)
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        runs = _WindowRuns(
            bounds[:-1], np.diff(bounds), mix64(min_hashes[bounds[:-1]])
        ).pick(is_window[bounds[:-1]])

        n_chunks = (runs.counts - 1) // _FRAGMENT_WINDOWS + 1
        offsets = concat_ranges(0, n_chunks) * _FRAGMENT_WINDOWS
        starts, counts, keys = (np.repeat(column, n_chunks) for column in runs)
        return _WindowRuns(
            starts + offsets, np.minimum(counts - offsets, _FRAGMENT_WINDOWS), keys
        )

    def _fragments(
        self, doc_ids: np.ndarray, texts: PackedTexts, anchor_status: pa.Table
    ) -> _Fragments:
        """Extract fragments for shared anchors, routing hot-anchor windows by their own hashes."""
        runs = self._runs(texts)
        status = _concat_responses(anchor_status)[
            np.unique(runs.keys, return_inverse=True)[1]
        ]
        hot_starts = concat_ranges(
            runs.starts[status == _HOT], runs.counts[status == _HOT]
        )
        ones = np.ones_like(hot_starts)
        hot_runs = _WindowRuns(
            hot_starts, ones, span_hashes(texts.data, hot_starts, ones * self.length)
        )
        runs = _WindowRuns(
            *map(np.concatenate, zip(runs.pick(status == _SHARED), hot_runs))
        )
        runs = runs.pick(np.argsort(runs.keys, kind="stable"))

        data, seen = texts.data.tobytes(), {}
        ends = runs.starts + runs.counts + self.length - 1
        spans = zip(memoryview(runs.starts), memoryview(ends))
        fragment_ids = np.fromiter(
            (seen.setdefault(data[a:b], len(seen)) for a, b in spans), np.int64
        )
        doc_ids = doc_ids[texts.owners(runs.starts)]
        return _Fragments(
            runs,
            doc_ids,
            fragment_ids,
            list(seen),
            _min_by_group(fragment_ids, doc_ids),
        )

    def _questions(self, block: pa.Table, keys: np.ndarray, **columns) -> pa.Table:
        """Build one request row per target shard from sorted keys.

        A key's upper 32 bits select the shard; only the lower 32 bits are sent.
        """
        shards = ((keys >> 32) * self.n_shards >> 32).astype(np.int64)
        starts = np.flatnonzero(run_starts(shards))
        offsets = np.append(starts, len(keys))
        routing = {
            "block": pa.repeat(block["block"][0], len(starts)),
            "shard": shards[starts],
        }
        columns = {"keys": keys.astype(np.int32)} | columns
        return pa.table(
            routing
            | {name: to_list_array(offsets, items) for name, items in columns.items()}
        )


def _sort_block(block: pa.Table) -> tuple[np.ndarray, PackedTexts]:
    """Return a block's ids and texts in an order that is deterministic across task retries."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), PackedTexts.of(block["text"])


def _flatten_list_column(requests: pa.Table, column: str) -> pa.Array:
    return combine_chunks(pc.list_flatten(requests[column]))


def _get_item_offsets(requests: pa.Table) -> np.ndarray:
    return counts_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())


def _build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    responses = PackedTexts(values, offsets).to_arrow()
    return requests.select(["block", "shard"]).append_column("answers", responses)


def _concat_responses(responses: pa.Table) -> np.ndarray:
    return PackedTexts.of(responses.sort_by("shard")["answers"]).data


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each group id 0, 1, 2, ..."""
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _split_at_key_boundaries(keys: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split a shard's fragments at key boundaries into chunks that can be sorted in CPU cache."""
    order = np.argsort(keys)
    key_starts = np.flatnonzero(run_starts(keys[order]))
    chunk_starts = key_starts[
        run_starts(counts_to_offsets(sizes[order])[key_starts] // _SORT_BYTES)
    ]
    return [order[start:end] for start, end in pairwise([*chunk_starts, len(order)])]


def _remove_windows(
    doc_ids: np.ndarray, texts: PackedTexts, window_starts: np.ndarray, length: int
) -> pa.Table:
    """Remove the windows at the sorted `window_starts` and build the result rows."""
    rows = texts.owners(window_starts)
    is_span_start = run_starts(rows)
    is_span_start[1:] |= np.diff(window_starts) > length
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + length
    rows = rows[is_span_start]

    span_offsets = np.searchsorted(rows, np.arange(len(doc_ids) + 1))
    bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
    removed_spans = to_list_array(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    deduplicated = PackedTexts(
        np.delete(texts.data, concat_ranges(starts, ends - starts)),
        texts.offsets - counts_to_offsets(ends - starts)[span_offsets],
    )
    columns = [doc_ids, np.diff(texts.offsets), removed_spans, deduplicated.to_arrow()]
    return pa.table(columns, names=["doc_id", "n_bytes", "removed", "kept"])
