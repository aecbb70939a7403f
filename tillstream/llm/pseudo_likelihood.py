"""Masked pseudo-likelihood scoring of documents, using a model trained on the full corpus.

Each token is masked in turn and predicted from its left and right context:

    P(token | context) = P(token class | context) * token count / class count.

A `WindowNetwork` predicts the first factor. Classes are bands of roughly equal total frequency.
Counts for all corpus tokens are stored in a distributed table; tasks load only the frequent tokens
into memory. Tokens are lower-cased words and runs of punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from tillstream.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    segment_ids,
    segment_sums,
)
from tillstream.llm.corpus import split_into_blocks, select_texts_with_id, map_blocks
from tillstream.llm.window_network import WindowNetwork
from tillstream.llm.words import Words, tokenize_normalized
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

_COUNT_BLOCK_BYTES = 1 << 24


class Vocabulary:
    """Frequent tokens indexed by rank. Rare tokens map to rank -1, the last entry of each table."""

    def __init__(
        self, frequent_counts: pa.Table, total_tokens: int, network: WindowNetwork
    ):
        frequent_counts = frequent_counts.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        self._network = network
        self._ranks = pd.Index(frequent_counts["token"].to_numpy().view(np.uint64))
        counts = frequent_counts["count"].to_numpy()
        # Add one to the rare-token count to reserve probability mass for unseen tokens.
        counts = np.append(counts, total_tokens - counts.sum() + 1)

        self._classes = _frequency_bands(counts, network.classes)
        class_counts = np.bincount(self._classes, counts, network.classes)
        self.class_shares = class_counts / counts.sum()
        self._log_shares = np.log(
            np.append(counts[:-1], 1) / class_counts[self._classes]
        )

        # Input id 0 is padding. Tokens without a dedicated input id fall back to their class's id.
        token_ids = 1 + network.classes + np.arange(len(counts))
        self._inputs = np.where(
            token_ids < network.inputs, token_ids, 1 + self._classes
        )

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Tokenize the texts and return the tokens with their frequency ranks."""
        tokens = tokenize_normalized(texts, keep_marks=True)
        return tokens, self._ranks.get_indexer(tokens.hashes)

    def examples(
        self, tokens: Words, ranks: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build batches of contexts and target classes, assigning tokens round-robin."""
        radius = self._network.reach
        positions = np.arange(len(ranks)) + radius * (segment_ids(tokens.offsets) + 1)
        inputs = np.zeros(len(ranks) + radius * len(tokens.offsets), np.int64)
        inputs[positions] = self._inputs[ranks]
        context_offsets = np.array(
            [[offset] for offset in range(-radius, radius + 1) if offset]
        )
        n_batches = -(-len(ranks) // self._network.batch_tokens)
        return [
            (
                inputs[positions[i::n_batches] + context_offsets],
                self._classes[ranks[i::n_batches]],
            )
            for i in range(n_batches)
        ]

    def log_probabilities(
        self, weights: np.ndarray, tokens: Words, ranks: np.ndarray
    ) -> np.ndarray:
        """Return each token's conditional log-probability, using a count of one for rare tokens."""
        log_probs = self._log_shares[ranks]
        batches = self.examples(tokens, ranks)
        for i, batch in enumerate(batches):
            log_probs[i :: len(batches)] += self._network.log_probabilities(
                weights, *batch
            )
        return log_probs


class MaskedModel(NamedTuple):
    vocabulary: Vocabulary
    rare_counts: DataFrame
    weights: np.ndarray


def fit_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    averagings: int = 3,
    max_frequent: int = 1 << 21,
) -> MaskedModel:
    """Count all tokens and train the network for one epoch with parameter averaging.

    The corpus is hash-partitioned into `averagings` splits, processed sequentially. For each split,
    every task trains on its documents starting from the shared weights, and Spark averages the
    results. Tasks load only tokens with a relative frequency of at least `1 / max_frequent`, which
    caps the in-memory vocabulary at `max_frequent` tokens.

    Rows without an id or tokens do not affect training. Duplicate rows are counted each time, long
    texts are not truncated, and other columns are ignored. Empty input returns an untrained model.
    """
    texts = select_texts_with_id(documents)
    counts = map_blocks(
        texts, _count_tokens, "token bigint, count bigint", _COUNT_BLOCK_BYTES
    )
    counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") >= total_tokens / max_frequent
    vocabulary = Vocabulary(counts.where(is_frequent).toArrow(), total_tokens, network)

    weights = network.initial_weights(vocabulary.class_shares)
    for split_id in range(averagings):
        split_texts = texts.where(pmod(xxhash64("doc_id"), averagings) == split_id)
        weights = _train_and_average(split_texts, vocabulary, network, weights)
    return MaskedModel(vocabulary, counts.where(~is_frequent), weights)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (summed over tokens) and `pseudo_perplexity`.

    Unseen tokens are given a count of one. Rows without an id are dropped. Null and blank texts
    have zero log-likelihood and null perplexity; long texts are not truncated. Rows that share an
    id are scored separately. Other columns are ignored, and empty input returns an empty result.
    """
    vocabulary, rare_counts, weights = model

    def score_block(block: pa.RecordBatch) -> list:
        tokens, ranks = vocabulary.read(block["text"])
        sums = segment_sums(
            vocabulary.log_probabilities(weights, tokens, ranks), tokens.offsets
        )
        rare_tokens = to_list_array(
            counts_to_offsets(ranks < 0)[tokens.offsets],
            tokens.hashes[ranks < 0].view(np.int64),
        )
        return [block["doc_id"], np.diff(tokens.offsets), sums, rare_tokens]

    schema = "doc_id bigint, n_tokens bigint, partial double, rare array<bigint>"
    scores = map_blocks(select_texts_with_id(documents), score_block, schema)
    scores = materialize(scores.withColumn("rare_hash", xxhash64("rare")))
    join_keys = ["doc_id", "rare_hash"]
    rare_tokens = (
        scores.select(*join_keys, "rare")
        .distinct()
        .select(*join_keys, explode("rare").alias("token"))
    )
    rare_tokens = lookup_join(
        rare_tokens, rare_counts.where("count > 1"), "token", "inner"
    )
    corrections = rare_tokens.groupBy(*join_keys).agg(
        F.sum(log("count")).alias("credit")
    )

    log_likelihood = col("partial") + coalesce("credit", lit(0.0))
    return scores.join(corrections, join_keys, "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_tokens(block: pa.RecordBatch) -> list:
    hashes = [
        tokenize_normalized(chunk["text"], keep_marks=True).hashes
        for chunk in split_into_blocks([block])
    ]
    return pc.value_counts(
        pa.chunked_array([chunk.view(np.int64) for chunk in hashes])
    ).flatten()


def _frequency_bands(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign consecutive tokens to classes, filling each to an even share of the remaining count."""
    cumulative = counts_to_offsets(counts)
    classes = np.zeros(len(counts), np.int64)
    start = 0
    for n_remaining in range(n_classes, 1, -1):
        start = np.searchsorted(
            cumulative,
            cumulative[start] + (cumulative[-1] - cumulative[start]) / n_remaining,
        )
        classes[start:] += 1
    return classes


def _train_and_average(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    weights: np.ndarray,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            vocabulary.read(block["text"]) for block in split_into_blocks(batches)
        )
        examples = (
            batch for tokens in tokenized for batch in vocabulary.examples(*tokens)
        )
        local_weights, n_examples = network.train(weights, examples)
        if n_examples:
            indices = np.arange(len(local_weights))
            columns = {
                "place": indices,
                "weight": local_weights,
                "seen": np.full_like(indices, n_examples),
            }
            yield pa.record_batch(columns)

    grouped = texts.mapInArrow(
        train_partition, "place bigint, weight float, seen bigint"
    ).groupBy("place")
    averaged = grouped.agg(
        expr("float(sum(double(weight) * seen) / sum(seen)) AS weight")
    ).toArrow()
    return (
        averaged.sort_by("place")["weight"].to_numpy() if averaged.num_rows else weights
    )
