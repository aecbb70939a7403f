"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, a label model combines their votes, and its
posteriors serve as soft labels to train a linear scorer on hashed features. The scorer also covers
documents on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tillstream.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    distinct,
    mix64,
    run_starts,
    segment_ids,
    segment_sums,
    translate,
)
from tillstream.llm.corpus import split_into_blocks, select_texts_with_id, map_blocks
from tillstream.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from tillstream.llm.words import tokenize_whitespace

ACCEPTANCE_SCORE = 0.5


class LabellingFunction(NamedTuple):
    """A rule that votes at or beyond its `good` and `bad` thresholds and abstains between them."""

    share: str
    good: float
    bad: float


# Each metric is a fraction of a document's words. Every kind of low-quality text triggers several.
LABELLING_FUNCTIONS = (
    LabellingFunction("plain", good=0.8, bad=0.6),
    LabellingFunction("plain_and_short", good=0.15, bad=0.08),
    LabellingFunction("in_running_text", good=0.6, bad=0.35),
    LabellingFunction("with_symbols", good=0.1, bad=0.25),
    LabellingFunction("in_capitals", good=0.15, bad=0.4),
    LabellingFunction("stuttered", good=0.1, bad=0.3),
    LabellingFunction("in_repeated_pairs", good=0.4, bad=0.7),
)
_MIN_WORDS_TO_VOTE = 6

_LOWER, _UPPER, _DIGIT, _STOP, _CRY, _SYMBOL = range(6)
_CHARACTERS_BY_CLASS = {
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".,;:'\"()-",
    _CRY: "!?",
    _SYMBOL: "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHARACTERS_BY_CLASS.items()
            if chr(byte) in chars
        ),
        _LOWER,
    )
    for byte in range(256)
)
_NUM_HASH_BUCKETS = 2048


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text is good prose. Null and blank texts score zero."""

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                blocks = split_into_blocks([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate([self._score(block["text"]) for block in blocks])
                )

        return quality_score(text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        features = hashed_features(texts)
        scores = sigmoid((features @ self.weights).astype(np.float64) + self.bias)
        return np.where(features.any(axis=1), scores, 0.0)


def fit_quality_model(documents: DataFrame, training_rows: int = 8192) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most `training_rows` of them.

    Training rows are sampled by smallest hash, so the model doesn't depend on the partitioning.
    Rows without an id or words are not trained on, duplicate rows are counted each time, and long
    texts are not truncated. A model fitted on empty input accepts every text that contains words.
    """
    texts = select_texts_with_id(documents)
    votes = map_blocks(
        texts,
        lambda block: [list(apply_labeling_functions(block["text"]))],
        "votes array<byte>",
    )
    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) vote patterns.
    patterns = votes.groupBy("votes").count().toArrow()
    counts = patterns["count"].to_numpy()
    distinct_votes = (
        pc.list_flatten(patterns["votes"])
        .to_numpy()
        .reshape(-1, len(LABELLING_FUNCTIONS))
    )
    label_model = fit_label_model(distinct_votes, counts)

    def build_examples(block: pa.RecordBatch) -> list:
        targets = label_model.posterior(apply_labeling_functions(block["text"]))
        features = hashed_features(block["text"]).astype(np.float16)
        return [
            block["draw"],
            targets,
            [row.tobytes() if row.any() else None for row in features],
        ]

    candidates = texts.withColumn("draw", xxhash64("doc_id", "text") / 2.0**64 + 0.5)
    candidates = candidates.where(col("draw") * int(counts.sum()) <= training_rows)
    sample = map_blocks(
        candidates, build_examples, "draw double, target double, features binary"
    )
    sample = sample.dropna().orderBy("draw").limit(training_rows).toArrow()
    features = (
        PackedTexts.of(sample["features"])
        .data.view(np.float16)
        .reshape(-1, _NUM_HASH_BUCKETS)
    )
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    weights = _fit_weights(
        features.astype(np.float32), sample["target"].to_numpy(), bias
    )
    return QualityModel(label_model, weights, bias)


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `quality_score` and `kept` columns without filtering any rows."""
    scored = documents.withColumn("quality_score", model.score("text"))
    return scored.withColumn("kept", col("quality_score") >= ACCEPTANCE_SCORE)


def apply_labeling_functions(texts: pa.Array) -> np.ndarray:
    """Return a vote matrix with a row per text and a column per entry of `LABELLING_FUNCTIONS`."""
    words = _WordShapes.of(texts)
    has_valid_ending = (words.last == _LOWER) | np.isin(words.last, (_STOP, _CRY))
    is_plain = (
        (words.first <= _UPPER) & (words.next_to_last <= _UPPER) & has_valid_ending
    )
    is_uppercase = (
        (words.first == _UPPER) & (words.second == _UPPER) & (words.lengths > 1)
    )
    is_plain &= ~is_uppercase & ~words.is_stutter
    flags = {
        "plain": is_plain,
        "plain_and_short": is_plain & (words.lengths <= 3),
        "in_running_text": is_plain & np.roll(is_plain, 1) & ~words.is_opening,
        "with_symbols": (words.first == _SYMBOL) | (words.next_to_last >= _CRY),
        "in_capitals": is_uppercase,
        "stuttered": words.is_stutter,
    }
    n_words = np.diff(words.offsets)
    counts = {name: segment_sums(flag, words.offsets) for name, flag in flags.items()}
    bigrams = distinct(
        words.rows << 40 | (words.after_previous(words.hashes) >> 24).astype(np.int64)
    )
    counts["in_repeated_pairs"] = n_words - np.bincount(
        bigrams >> 40, minlength=len(n_words)
    )

    votes = np.full((len(n_words), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
    for column, (metric, good, bad) in enumerate(LABELLING_FUNCTIONS):
        scaled_ratio = (counts[metric] / np.maximum(n_words, 1) - good) / (bad - good)
        votes[:, column] = np.select(
            [scaled_ratio <= 0, scaled_ratio >= 1], [GOOD, BAD], ABSTAIN
        )
    votes[n_words < _MIN_WORDS_TO_VOTE] = ABSTAIN
    return votes


def hashed_features(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalized feature vector for each text.

    Features are the square roots of the hashed word, word shape and shape bigram frequencies.
    """
    words = _WordShapes.of(texts)
    shapes = np.minimum(words.lengths // 3, 4).astype(np.uint64)
    for component in (
        words.first,
        words.second,
        words.next_to_last,
        words.last,
        words.is_stutter,
    ):
        shapes = shapes << 3 | component
    shapes = mix64(shapes + HASH_MULTIPLIER)
    buckets = (
        np.stack([words.hashes, shapes, words.after_previous(shapes)])
        % _NUM_HASH_BUCKETS
    )
    flat_indices = (buckets.astype(np.int64) + words.rows * _NUM_HASH_BUCKETS).ravel()
    counts = np.bincount(
        flat_indices, minlength=len(texts) * _NUM_HASH_BUCKETS
    ).reshape(-1, _NUM_HASH_BUCKETS)
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


class _WordShapes(NamedTuple):
    """Tokenized words with the character classes of their first two and last two bytes.

    `is_opening` marks the first word of a text; `is_stutter` marks a repeat of the previous word.
    """

    offsets: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    is_opening: np.ndarray
    is_stutter: np.ndarray
    first: np.ndarray
    second: np.ndarray
    next_to_last: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _WordShapes:
        texts = PackedTexts.of(column)
        starts, lengths, hashes, offsets = tokenize_whitespace(texts)
        classes = translate(texts.data, _BYTE_CLASS_TABLE)
        rows = segment_ids(offsets)
        last_pos, step = starts + lengths - 1, lengths > 1
        edge_classes = (
            classes[pos] for pos in (starts, starts + step, last_pos - step, last_pos)
        )
        is_first_word = run_starts(rows)
        is_repeat = ~run_starts(hashes) & ~is_first_word
        return cls(
            offsets, rows, hashes, lengths, is_first_word, is_repeat, *edge_classes
        )

    def after_previous(self, hashes: np.ndarray) -> np.ndarray:
        """Return bigram hashes, combining each word's hash with the previous one in its text."""
        return mix64(np.roll(hashes, 1) * ~self.is_opening * HASH_MULTIPLIER + hashes)


def _fit_weights(
    features: np.ndarray, targets: np.ndarray, bias: float, n_steps: int = 120
) -> np.ndarray:
    """Fit logistic regression on soft targets using Nesterov accelerated gradient descent.

    L2-normalized rows bound the curvature by 1/4, which allows a fixed step size of 4.
    """
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    for step in range(n_steps if len(targets) else 0):
        errors = (sigmoid(features @ lookahead + bias) - targets).astype(np.float32)
        prev_weights = weights
        weights = lookahead - 4 * (errors @ features) / len(targets)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
