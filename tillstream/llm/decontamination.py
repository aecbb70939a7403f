"""Detect benchmark contamination in training documents.

Benchmark items are split into *sections* of at most 50 words; a short item is a single section.
Each document passage is run as a query against a BM25 index of the sections. For each section that
reaches its score threshold, a bitmask records which of its n-grams (word trigrams) occur in the
passage. The threshold is a lower bound on the score of any passage with enough matching n-grams, so
retrieval has no false negatives. Spark aggregates the masks by document and item, and evaluates the
question and answer overlap. Matching ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    isnotnull,
    left,
    lit,
    locate,
    log1p,
    make_valid_utf8,
    pmod,
    position,
    shiftright,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    HASH_MULTIPLIER,
    distinct,
    counts_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from tillstream.llm.bm25 import Bm25Index, Hits, word_score_fractions
from tillstream.llm.corpus import arrow_schema, select_texts_with_id, map_blocks
from tillstream.llm.words import tokenize_normalized, hash_ngrams
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

_NGRAM_SIZE = 3
# Small enough for a section's bitmask to fit in one bigint.
_NGRAMS_PER_SECTION = 48
# Passages are twice this long and overlap by half, so that any section fits within one.
_STRIDE = _NGRAMS_PER_SECTION + _NGRAM_SIZE - 1
_PASSAGE_BATCH_SIZE = 2048
_HIT_BATCH_SIZE = 1 << 15
# Prevents rounding errors from dropping a passage that scores exactly a section's threshold.
_TOLERANCE_FACTOR = 0.999

# Each scope has a bitmask of the n-grams that count towards it; `n_<scope>` is the item's total.
_SCOPES = ("item", "question", "answer")
_SECTIONS_SCHEMA = (
    "item_id bigint, version bigint, first bigint, words array<bigint>, grams array<bigint>, "
    "gram_sizes array<bigint>, triples bigint, "
) + ", ".join(f"{scope} bigint, n_{scope} bigint" for scope in _SCOPES)
_MATCHES_SCHEMA = "doc_id bigint, section bigint, found bigint, bm25 double"


@dataclass(frozen=True)
class LeakCriteria:
    """Trigram overlap thresholds for flagging a benchmark item as leaked.

    An item has leaked if a document contains at least the fraction `overlap` of its trigrams, the
    fraction `question_overlap` of its question's trigrams, or all trigrams of `run_words`
    consecutive words. Passages with fewer than `min_triples` matches are ignored as coincidental,
    unless they match the entire item.
    """

    overlap: float = 0.4
    question_overlap: float = 0.8
    run_words: int = 13
    min_triples: int = 6

    def __post_init__(self):
        if not 0 < self.min_triples <= self.run_triples <= _NGRAMS_PER_SECTION:
            raise ValueError(
                f"Expected 0 < min_triples <= run_words - 2 <= {_NGRAMS_PER_SECTION}"
            )

    @property
    def run_triples(self) -> int:
        return self.run_words - _NGRAM_SIZE + 1


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` after the first question mark, or near the middle if it has none."""
    text = col("text")
    middle = F.length(text) / 2
    qmark = locate("?", text)
    space = position(lit(" "), text, ceil(middle).cast("int"))
    split_pos = when(qmark > 0, qmark).when(space > 0, space).otherwise(F.length(text))
    return benchmark.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return one row per `doc_id` and leaked `item_id`, with overlap ratios and best BM25 score.

    `items` has `item_id`, `question` and `answer`. Tasks hold the index in memory, so it is split
    into shards of about `index_words` words, with one pass over the documents per shard. Term
    statistics are computed over all items. Overlap is null for a question or answer without words.

    Documents and items with a null id or no words never match, and long ones are not truncated.
    Duplicate rows have no effect. If different items share an id, the best match is reported. Other
    columns are ignored; empty input produces an empty result.
    """
    texts = select_texts_with_id(documents)
    sections = materialize(_sections(items, criteria))
    totals = sections.selectExpr("count_if(first = 0)", "count(*)", "sum(size(words))")
    n_items, n_sections, n_words = totals.first()
    sharded = sections.withColumn(
        "part", pmod("section", (n_words or 0) // index_words + 1)
    )
    doc_freq = count_distinct("item_id", "version")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    terms = sharded.withColumn("term", explode(array_distinct("words")))
    terms = terms.groupBy("term").agg(
        idf.alias("idf"), collect_set("part").alias("parts")
    )

    def search_shard(shard: int) -> DataFrame:
        shard_sections = sharded.where(col("part") == shard).toArrow()
        shard_terms = (
            terms.where(array_contains("parts", shard)).drop("parts").toArrow()
        )
        index = _SectionIndex(
            shard_sections, shard_terms, n_words / n_sections, criteria
        )
        return materialize(map_blocks(texts, index.sightings, _MATCHES_SCHEMA))

    matches = [
        search_shard(shard) for (shard,) in sharded.select("part").distinct().collect()
    ]
    empty_df = documents.sparkSession.createDataFrame(
        arrow_schema(_MATCHES_SCHEMA).empty_table()
    )
    return _apply_leak_criteria(
        reduce(DataFrame.unionByName, matches, empty_df), sections, criteria
    )


def _sections(items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Split items into distinct sections. `version` distinguishes items that share an id."""
    items = items.where(isnotnull("item_id")).select(
        "item_id",
        *(make_valid_utf8(name).alias(name) for name in ("question", "answer")),
    )
    split_batch = partial(
        _split_items_into_sections,
        arrow_schema(_SECTIONS_SCHEMA),
        criteria.run_triples - 1,
    )
    sections = map_blocks(items, split_batch, _SECTIONS_SCHEMA).distinct()
    return sections.withColumn("section", xxhash64("item_id", "version", "first"))


def _apply_leak_criteria(
    matches: DataFrame, sections: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Aggregate matches by document and item, and keep the pairs that meet the criteria."""
    best_score = F.max("bm25").alias("bm25")
    by_section = matches.groupBy("doc_id", "section").agg(
        bit_or("found").alias("found"), best_score
    )
    has_run = _has_consecutive_bits(expr("found & triples"), criteria.run_triples)
    by_item = lookup_join(by_section, sections, "section", "inner").groupBy(
        "doc_id", "item_id", "version"
    )
    by_item = by_item.agg(
        *(expr(f"sum(bit_count(found & {scope})) AS {scope}") for scope in _SCOPES),
        *(expr(f"max(n_{scope}) AS n_{scope}") for scope in _SCOPES),
        bool_or(has_run).alias("has_run"),
        best_score,
    )

    overlap, question_overlap, answer_overlap = (
        try_divide(scope, f"n_{scope}") for scope in _SCOPES
    )
    leaks = by_item.where(
        col("has_run")
        | (overlap == 1)
        | (overlap >= criteria.overlap) & (col("item") >= criteria.min_triples)
        | (question_overlap >= criteria.question_overlap)
        & (col("question") >= criteria.min_triples)
    )
    metrics = struct(
        overlap.alias("overlap"),
        question_overlap.alias("question_overlap"),
        answer_overlap.alias("answer_overlap"),
        "bm25",
    )
    best_matches = leaks.groupBy("doc_id", "item_id").agg(
        F.max(metrics).alias("closest")
    )
    return best_matches.select("doc_id", "item_id", "closest.*")


def _has_consecutive_bits(mask: Column, length: int) -> Column:
    """Check whether `mask` has at least `length` consecutive set bits."""
    shifted = (shiftright(mask, shift) for shift in range(length))
    return reduce(lambda acc, bits: acc.bitwiseAND(bits), shifted) != 0


def _split_items_into_sections(
    schema: pa.Schema, shared_grams: int, items: pa.RecordBatch
) -> list:
    tokenized = (tokenize_normalized(items[name]) for name in ("question", "answer"))
    questions, answers = (
        np.split(words.hashes, words.offsets[1:-1]) for words in tokenized
    )
    rows = [
        {"item_id": item_id} | section
        for item_id, question, answer in zip(
            items["item_id"].to_pylist(), questions, answers
        )
        if len(question) or len(answer)
        for section in _split_item(question, answer, shared_grams)
    ]
    return pa.RecordBatch.from_pylist(rows, schema).columns


def _split_item(
    question: np.ndarray, answer: np.ndarray, shared_grams: int
) -> Iterator[dict]:
    """Yield evenly sized sections that overlap enough for every run to fit within one.

    A shared n-gram counts towards the overlap ratios only in the later section. A question or
    answer shorter than a trigram becomes its own n-gram.
    """
    words = np.concatenate([question, answer])
    spans = {(i, i + _NGRAM_SIZE) for i in range(len(words) - _NGRAM_SIZE + 1)}
    qa_bounds = pairwise([0, len(question), len(words)])
    spans |= {(start, end) for start, end in qa_bounds if 0 < end - start < _NGRAM_SIZE}
    starts, ends = np.array(sorted(spans)).T
    sizes = ends - starts
    ngrams = _ngram_hashes_by_size(words)[sizes - 1, starts].view(np.int64)
    scopes = dict(
        zip(_SCOPES, (sizes > 0, ends <= len(question), starts >= len(question)))
    )
    totals = {f"n_{scope}": flags.sum() for scope, flags in scopes.items()}
    version = hash((len(question), *words.tolist()))

    total_stride = len(ngrams) - shared_grams
    n_sections = max(-(-total_stride // (_NGRAMS_PER_SECTION - shared_grams)), 1)
    for first, next_first in pairwise(
        [*(i * total_stride // n_sections for i in range(n_sections)), len(ngrams)]
    ):
        end = min(next_first + shared_grams, len(ngrams))
        yield {
            "version": version,
            "first": first,
            "words": words[starts[first] : ends[end - 1]].view(np.int64),
            "grams": ngrams[first:end],
            "gram_sizes": distinct(sizes[first:end]),
            "triples": _to_bitmask(sizes[first:end] == _NGRAM_SIZE),
            **{
                scope: _to_bitmask(flags[first:next_first])
                for scope, flags in scopes.items()
            },
            **totals,
        }


def _to_bitmask(flags: np.ndarray) -> np.int64:
    return (1 << np.flatnonzero(flags)).sum()


def _ngram_hashes_by_size(words: np.ndarray) -> np.ndarray:
    return np.stack([hash_ngrams(words, size + 1) for size in range(_NGRAM_SIZE)])


class _SectionIndex:
    """A BM25 index over one shard of sections, with their n-grams for verifying hits."""

    def __init__(
        self,
        sections: pa.Table,
        terms: pa.Table,
        mean_length: float,
        criteria: LeakCriteria,
    ):
        def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            lengths = pc.list_value_length(sections[name]).to_numpy()
            return pc.list_flatten(sections[name]).to_numpy().view(
                np.uint64
            ), counts_to_offsets(lengths)

        self._sections = sections["section"].to_numpy()
        self._grams, self._gram_offsets = flatten_column("grams")
        self._known_grams = pd.Index(distinct(self._grams))
        self._gram_sizes = pc.unique(
            pc.list_flatten(sections["gram_sizes"])
        ).to_pylist()
        n_grams = np.diff(self._gram_offsets)
        self._enough = np.minimum(n_grams, criteria.min_triples)

        self._terms = pd.Index(terms["term"].to_numpy().view(np.uint64))
        words, offsets = flatten_column("words")
        term_ids = self._terms.get_indexer(words)
        idf = terms["idf"].to_numpy()
        bm25_args = segment_ids(offsets), term_ids, idf, mean_length
        fractions = np.split(word_score_fractions(*bm25_args), offsets[1:-1])
        thresholds = np.fromiter(
            map(_score_lower_bound, fractions, n_grams, self._enough), float
        )
        self._index = Bm25Index(*bm25_args, thresholds)

    def sightings(self, block: pa.RecordBatch) -> list:
        """Return the document id, section, n-gram bitmask and score of each passage-section match.

        Scattered common words would reach many thresholds, so the first pass queries only with
        words covered by an indexed n-gram. Passages with a verified hit are then rescored using
        all their words.
        """
        words = tokenize_normalized(block["text"])
        rows, starts, lengths = _passage_spans(words.offsets)
        terms = self._terms.get_indexer(words.hashes)
        ngrams = _ngram_hashes_by_size(words.hashes)
        covered_terms = np.where(self._lies_in_gram(ngrams), terms, -1)
        candidates = distinct(self._confirm(covered_terms, ngrams, starts, lengths)[0])
        passages, sections, scores, masks = self._confirm(
            terms, ngrams, starts[candidates], lengths[candidates]
        )
        return [
            block["doc_id"].take(rows[candidates[passages]]),
            self._sections[sections],
            masks,
            scores,
        ]

    def _lies_in_gram(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by an indexed n-gram."""
        covered = np.zeros(ngrams.shape[1] + _NGRAM_SIZE, bool)
        for size in self._gram_sizes:
            starts = np.flatnonzero(
                self._known_grams.get_indexer(ngrams[size - 1]) >= 0
            )
            covered[starts[:, None] + np.arange(size)] = True
        return covered[:-_NGRAM_SIZE]

    def _confirm(
        self,
        terms: np.ndarray,
        ngrams: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the passage, section, score and bitmask of hits with enough matching n-grams."""
        verified = []
        for hits in self._retrieve(terms, starts, lengths):
            masks = self._find_grams(hits, ngrams, starts, lengths)
            is_match = np.bitwise_count(masks) >= self._enough[hits.items]
            verified.append([column[is_match] for column in (*hits, masks)])
        return list(map(np.concatenate, zip(*verified)))

    def _retrieve(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Hits]:
        """Yield BM25 hits for all passages in bounded batches, regardless of document length."""
        in_vocab = np.flatnonzero(terms >= 0)
        terms = terms[in_vocab]
        term_starts = np.searchsorted(in_vocab, starts)
        counts = np.searchsorted(in_vocab, starts + lengths) - term_starts
        for batch_start in range(0, len(starts) + 1, _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            passages = segment_ids(counts_to_offsets(counts[batch]))
            pairs = distinct(
                passages << 32 | terms[concat_ranges(term_starts[batch], counts[batch])]
            )
            hits = self._index.search(
                pairs >> 32, pairs & 0xFFFFFFFF, _TOLERANCE_FACTOR
            )
            hits = hits._replace(queries=hits.queries + batch_start)
            for i in range(0, len(hits.items) + 1, _HIT_BATCH_SIZE):
                yield Hits(*(column[i : i + _HIT_BATCH_SIZE] for column in hits))

    def _find_grams(
        self, hits: Hits, ngrams: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each hit, a bitmask of the section's n-grams that occur in the passage."""
        passages = distinct(hits.queries)
        passage_hashes = []
        for size in self._gram_sizes:
            counts = np.maximum(lengths[passages] - size + 1, 0)
            salts = passages.astype(np.uint64).repeat(counts) * HASH_MULTIPLIER
            passage_hashes.append(
                ngrams[size - 1, concat_ranges(starts[passages], counts)] + salts
            )

        ngram_starts = self._gram_offsets[hits.items]
        counts = self._gram_offsets[hits.items + 1] - ngram_starts
        salts = (hits.queries.astype(np.uint64) * HASH_MULTIPLIER).repeat(counts)
        section_hashes = pd.Index(
            self._grams[concat_ranges(ngram_starts, counts)] + salts
        )
        bits = section_hashes.isin(np.concatenate(passage_hashes)) << concat_ranges(
            0, counts
        )
        return segment_sums(bits, counts_to_offsets(counts))


def _score_lower_bound(shares: np.ndarray, n_grams: int, enough: int) -> float:
    """Return a lower bound on the score of a passage matching `enough` of a section's n-grams.

    `shares` holds each word's fraction of the section's score. A word belongs to at most three
    trigrams, so each trigram contributes at least a third of its words' fractions.
    """
    if enough == n_grams:
        return 1.0
    trigram_scores = np.sort(shares[:-2] + shares[1:-1] + shares[2:]) / _NGRAM_SIZE
    n_short_ngrams = n_grams - len(trigram_scores)
    return max(trigram_scores[: max(enough - n_short_ngrams, 0)].sum(), shares.min())


def _passage_spans(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, starting word offset and length of each passage."""
    counts = np.maximum((np.diff(offsets) - 1) // _STRIDE, 1)
    rows = segment_ids(counts_to_offsets(counts))
    starts = offsets[rows] + concat_ranges(0, counts) * _STRIDE
    return rows, starts, np.minimum(offsets[rows + 1] - starts, 2 * _STRIDE)
