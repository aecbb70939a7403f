"""Deduplicate multi-line passages using a sliding window of lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.arrays import PackedTexts, distinct, segment_ids, span_hashes
from tillstream.llm.corpus import select_texts_with_id, map_blocks
from tillstream.operators.joins import lookup_join
from tillstream.storage.scratch import materialize

_CHUNKS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, size int, first_line int, n_lines int, "
    "chunk_hash bigint"
)
_ROW_KEY = ["doc_id", "text_hash"]
_NEWLINE = ord("\n")


def line_chunks(documents: DataFrame, window_lines: int = 2) -> DataFrame:
    """Return the byte span, line range and hash of each chunk of `window_lines` non-blank lines.

    A chunk starts at every non-blank line, so chunks overlap, and a passage of at least
    `window_lines` lines produces the same chunks regardless of its position. A chunk includes
    interior blank lines but not its trailing newline.
    """
    if window_lines < 2:
        raise ValueError("Expected window_lines >= 2, since single lines may repeat")
    return map_blocks(
        _with_row_key(documents),
        partial(_compute_chunks, window_lines),
        _CHUNKS_SCHEMA,
        1 << 20,
    )


def remove_repeated_chunks(documents: DataFrame, window_lines: int = 2) -> DataFrame:
    """Remove the `line_chunks` whose bytes already occur earlier in the corpus.

    Among identical chunks, the first one in the document with the lowest `doc_id` is the original,
    and those that start after its end are duplicates. A line is removed if any duplicate covers it,
    so a repeated passage is removed in full. Hash matches are only candidates, and are verified by
    comparing bytes. All columns pass through, with the new `text`, `n_chunks_removed` and
    `n_lines_removed` overwriting columns of the same name. A line in several chunks counts once.

    Rows with a null id are dropped. Null, empty and single-line texts are unchanged; long texts are
    not truncated. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows count as one and get the
    same result. Empty input produces an empty result.
    """
    chunks = materialize(line_chunks(documents, window_lines))
    duplicate_hashes = (
        chunks.groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")
    )
    candidates = lookup_join(chunks, duplicate_hashes, "chunk_hash", "inner")

    valid_docs = documents.where(isnotnull("doc_id")).withColumn(
        "text", make_valid_utf8("text")
    )
    keyed_docs = valid_docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    contents = keyed_docs.join(
        _collect_spans_per_row(candidates, "chunk_hash"), _ROW_KEY
    )
    contents = contents.select(
        *_ROW_KEY, inline(_apply_to_text_bytes(_spans_with_content))
    )
    location = struct(*_ROW_KEY, "start", "size", "chunk_hash")
    originals = (
        contents.groupBy("content").agg(F.min(location).alias("first")).select("first")
    )
    overlaps_original = expr(
        "doc_id = first.doc_id AND text_hash = first.text_hash AND chunk_hash = first.chunk_hash "
        "AND start BETWEEN first.start AND first.start + first.size"
    )
    duplicates = candidates.join(originals, overlaps_original, "left_anti")

    with_spans = keyed_docs.join(
        _collect_spans_per_row(duplicates, "first_line", "n_lines"), _ROW_KEY, "left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    result = (
        col("row")
        .withField(
            "text", when(isnotnull("row.text"), _apply_to_text_bytes(_remove_spans))
        )
        .withField("n_chunks_removed", F.size("spans").cast("bigint"))
        .withField("n_lines_removed", _count_lines_in_spans().cast("bigint"))
    )
    return with_spans.select(result.alias("row")).select("row.*")


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Add `text_hash` to distinguish rows that share a `doc_id`."""
    return select_texts_with_id(documents).withColumn("text_hash", xxhash64("text"))


def _collect_spans_per_row(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "size", *extra_cols)))
    return chunks.groupBy(*_ROW_KEY).agg(spans.alias("spans"))


def _count_lines_in_spans() -> Column:
    """Count the lines covered by the sorted spans, counting overlapping lines once."""

    def count_added_lines(span: Column, i: Column) -> Column:
        prev = get("spans", i - 1)
        lines_after_prev = (
            span.first_line + span.n_lines - prev.first_line - prev.n_lines
        )
        return least(span.n_lines, lines_after_prev)

    return aggregate(
        transform("spans", count_added_lines), lit(0), lambda acc, x: acc + x
    )


def _apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the bytes of `row.text`, bound as a lambda argument so the cast runs once.

    Referencing the whole row prevents column pruning, so both joins reuse the same shuffle.
    """
    data = transform(array("row"), lambda row: row["text"].cast("binary"))
    return transform(data, func)[0]


def _slice(data: Column, start: Column, size: Column) -> Column:
    return substring(data, start + 1, size).cast("string")


def _spans_with_content(data: Column) -> Column:
    return transform(
        "spans",
        lambda span: span.withField("content", _slice(data, span.start, span.size)),
    )


def _remove_spans(data: Column) -> Column:
    """Remove the sorted spans from the text and join the remaining segments with newlines."""
    starts = array_prepend(
        transform("spans", lambda span: span.start + span.size + 1), 0
    )
    ends = array_append(transform("spans", lambda span: span.start - 1), length(data))
    segments = zip_with(starts, ends, lambda a, b: when(a <= b, _slice(data, a, b - a)))
    return array_join(segments, "\n")


def _compute_chunks(window_lines: int, block: pa.RecordBatch) -> list:
    texts = PackedTexts.of(block["text"])
    bounds = distinct(
        np.concatenate([texts.offsets, np.flatnonzero(texts.data == _NEWLINE) + 1])
    )
    starts = bounds[:-1]
    ends = bounds[1:] - (texts.data[bounds[1:] - 1] == _NEWLINE)
    offsets = np.searchsorted(starts, texts.offsets)

    lines = PackedTexts(texts.data, bounds).to_arrow().view(pa.string())
    non_blank = np.flatnonzero(~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False))
    first_lines = non_blank[: 1 - window_lines]
    last_lines = non_blank[window_lines - 1 :]
    rows = segment_ids(offsets)
    same_doc = np.flatnonzero(rows[first_lines] == rows[last_lines])
    first_lines, last_lines, rows = (
        first_lines[same_doc],
        last_lines[same_doc],
        rows[first_lines[same_doc]],
    )

    sizes = ends[last_lines] - starts[first_lines]
    return [
        block["doc_id"].take(rows),
        block["text_hash"].take(rows),
        starts[first_lines] - texts.offsets[rows],
        sizes,
        first_lines - offsets[rows],
        last_lines - first_lines + 1,
        span_hashes(texts.data, starts[first_lines], sizes).view(np.int64),
    ]
