"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two documents share cancel in the XOR of their sketches, so its population count measures the
few that differ. The estimate is most precise at high similarity.

Documents that share a band and have similar sketches form candidate clusters. Text is fetched only
for those candidates, once per cluster rather than per pair, to verify matches on full shingle sets.
A hot bucket is added to a cluster in full, and large clusters are first split by an exact prefix
filter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tillstream.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    distinct,
    to_list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
)
from tillstream.llm.corpus import select_texts_with_id, map_blocks
from tillstream.llm.linking import (
    components_to_groups,
    link_within_groups,
    screen_groups,
)
from tillstream.llm.prefix_filter import find_candidate_groups
from tillstream.llm.words import hash_ngrams, tokenize_whitespace
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

_SKETCHES_SCHEMA = (
    "doc_id bigint, digest string, n_bytes bigint, n_shingles bigint, "
    "bands array<bigint>, parity binary"
)
_TILE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityCriteria:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band about once in a million times.
    Underestimating its similarity by more than `margin` is rarer still.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 50
    band_samples: int = 5
    sketch_bits: int = 512
    margin: float = 0.21

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def sketch(self, block: pa.RecordBatch) -> list:
        """Compute the LSH band keys and odd sketch of each text."""
        texts = pc.ascii_lower(block["text"]).cast(pa.binary())
        shingle_sets = self._hashed_sets(PackedTexts.of(texts))
        signatures = self._min_hashes(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)

        band_keys = (
            signatures.reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_indices = (signatures % self.sketch_bits).astype(np.int64) + row_offsets[
            :-1, None
        ] * self.sketch_bits
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(shingle_sets) * self.sketch_bits
        )
        return [
            block["doc_id"],
            [sha256(text).hexdigest() for text in texts.to_pylist()],
            pc.binary_length(texts),
            [len(shingles) for shingles in shingle_sets],
            to_list_array(row_offsets * self.bands, band_keys.ravel()),
            PackedTexts(
                np.packbits(flip_counts & 1), row_offsets * self.sketch_bits // 8
            ).to_arrow(),
        ]

    def list_shingles(self, block: pa.RecordBatch) -> list:
        """Return the hashed shingle set of each node's text."""
        shingle_sets = self._hashed_sets(PackedTexts.of(pc.ascii_lower(block["text"])))
        return [block["node"], [shingles.view(np.int64) for shingles in shingle_sets]]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from odd sketches; unrelated pairs score zero."""
        odd_fraction = np.bitwise_count(left ^ right).sum(axis=1) / self.sketch_bits
        scale = 4 * self.samples / self.sketch_bits
        return 1 + np.log(np.maximum(1 - 2 * odd_fraction, math.exp(-scale))) / scale

    def by_sketch(self, members: pa.StructArray):
        """Return a predicate that accepts pairs whose sketches don't rule out a match."""
        sketches = (
            PackedTexts.of(members.field("parity"))
            .data.view(np.uint64)
            .reshape(len(members), -1)
        )
        min_similarity = self.percent / 100 - self.margin
        return (
            lambda left, right: self.estimate(sketches[left], sketches[right])
            >= min_similarity
        )

    def by_text(self, members: pa.StructArray):
        """Return a predicate that filters pairs by sketch, then checks exact Jaccard similarity."""
        sketch_filter = self.by_sketch(members)
        sizes, bitmaps = self._shared_shingles(
            members.field("text").cast(pa.binary()).to_pylist()
        )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_filter(left, right)
            candidates = np.flatnonzero(is_match)
            left, right = left[candidates], right[candidates]
            overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_match[candidates] = 100 * overlap >= self.percent * (
                sizes[left] + sizes[right] - overlap
            )
            return is_match

        return verify_pairs

    def _shared_shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count and a bitmap of the shingles it shares with others."""
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = []
        for text in texts:
            words = text.lower().split()
            shingles = zip(
                *(words[i:] for i in range(min(self.shingle_words, len(words))))
            )
            shingle_sets.append(
                distinct(np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64))
            )
        sizes = np.array(list(map(len, shingle_sets)))
        elements = np.concatenate(shingle_sets)

        is_shared = np.bincount(elements) > 1
        row_indices = segment_ids(counts_to_offsets(sizes))[is_shared[elements]]
        bit_indices = counts_to_offsets(is_shared)[
            elements[is_shared[elements]]
        ].astype(np.uint64)
        bitmaps = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(bitmaps, (row_indices, bit_indices // 64), 1 << bit_indices % 64)
        return sizes, bitmaps

    def _hashed_sets(self, texts: PackedTexts) -> list[np.ndarray]:
        words = tokenize_whitespace(texts)
        shingles = hash_ngrams(words.hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(words.hashes[start:end], end - start)[:1]
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per set, hashing each sample with its position."""
        offsets = counts_to_offsets([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * HASH_MULTIPLIER)
        minima = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint64)
        signatures[non_empty] = np.transpose(minima)
        return mix64(signatures + seeds)


def cluster_near_duplicates(
    documents: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    tile_members: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`.

    Each text is represented by its distinct word shingles after ASCII lowercasing; a text shorter
    than the shingle size is one shingle. Two texts match if their Jaccard similarity is at least
    `criteria.percent`. `tile_members` bounds the work per task and doesn't affect the result.

    Rows with a null id are dropped. Null and blank texts have no shingles and no matches; long texts
    are not truncated. Rows with the same id each produce a result, and their matches count for that
    id. Other columns are ignored, and empty input yields an empty result.
    """
    texts = select_texts_with_id(documents)
    sketches = materialize(
        map_blocks(texts, criteria.sketch, _SKETCHES_SCHEMA, _TILE_BYTES)
    )
    canonical_docs = sketches.where("n_shingles > 0").groupBy("digest")
    canonical_docs = materialize(canonical_docs.agg(F.min("doc_id").alias("node")))
    nodes = sketches.withColumnRenamed("doc_id", "node")

    base_load = lit(1 / tile_members)
    buckets = nodes.join(canonical_docs, "node", "left_semi")
    buckets = buckets.selectExpr("node", "node AS rank", "explode(bands) AS group")
    odd_sketches = nodes.select("node", "parity")
    candidate_components = screen_groups(
        buckets.withColumn("load", base_load), odd_sketches, criteria.by_sketch
    )

    load = greatest(base_load, least(col("n_bytes") / _TILE_BYTES, lit(0.5)))
    candidates = components_to_groups(candidate_components).join(
        nodes.select("node", "parity", load.alias("load")), "node"
    )
    candidates = materialize(
        candidates.join(texts.withColumnRenamed("doc_id", "node"), "node")
    )
    roots = _verify_candidate_clusters(candidates, criteria)

    clustered_docs = lookup_join(
        lookup_join(sketches, canonical_docs, "digest"), roots, "node"
    )
    component_id = coalesce("root", "node", "doc_id")
    is_representative = component_id == col("doc_id")
    return clustered_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def _verify_candidate_clusters(
    candidates: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    large_clusters = (
        candidates.groupBy("group").agg(F.sum("load").alias("tiles")).where("tiles > 1")
    )
    members = candidates.selectExpr("group", "node", "load", "node AS rank")
    if large_clusters.count():
        large_cluster_docs = lookup_join(
            candidates, large_clusters, "group", "left_semi"
        ).select("node", "text")
        shingle_sets = map_blocks(
            large_cluster_docs,
            criteria.list_shingles,
            "node bigint, elements array<bigint>",
        )
        regrouped = find_candidate_groups(shingle_sets, criteria.percent)
        regrouped = regrouped.join(candidates.select("node", "load"), "node")
        members = lookup_join(
            members, large_clusters, "group", "left_anti"
        ).unionByName(regrouped)
    features = candidates.select("node", "parity", "text")
    return link_within_groups(members, features, criteria.by_text)
