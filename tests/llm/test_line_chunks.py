"""Tests for overlapping line chunks and chunk-level deduplication."""

from itertools import pairwise, product
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tillstream.llm import line_chunks as module
from tillstream.llm.line_chunks import line_chunks, remove_repeated_chunks


def get_chunks(spark, texts):
    spans = rows(line_chunks(documents(spark, texts)), "doc_id", "start", "size")
    return [
        (doc_id, start, texts[doc_id].encode()[start : start + size])
        for doc_id, start, size in spans
    ]


def test_chunks_cover_text_and_are_shift_invariant(spark):
    text = generate_prose(1, 6_000)
    chunks = get_chunks(spark, [text, f"A new first line.\n{text}"])
    original, shifted = (
        [content for n, _, content in chunks if n == doc_id] for doc_id in (0, 1)
    )
    assert original == [
        b"\n".join(pair) for pair in pairwise(text.encode().split(b"\n"))
    ]
    assert shifted[1:] == original


def test_fully_removes_short_duplicate_passages_at_any_position(spark):
    texts, expected = [], []
    for case, (size, before, after) in enumerate(
        product(range(2, 7), range(5), range(3))
    ):
        passage = [f"Passage {case}, line {line}." for line in range(size)]
        unique_lines = [f"Text {case}, line {line}." for line in range(before + after)]
        original = "\n".join([f"Opening {case}.", *passage, f"Closing {case}."])
        texts += [
            original,
            "\n".join(unique_lines[:before] + passage + unique_lines[before:]),
        ]
        expected += [
            (2 * case, original, 0),
            (2 * case + 1, "\n".join(unique_lines), size),
        ]
    result = remove_repeated_chunks(documents(spark, texts))
    assert rows(result, "doc_id", "text", "n_lines_removed") == expected


def test_matches_across_blank_lines_and_ignores_self_overlap(spark):
    texts = ["a\n\nb\n\nc", "x\na\n\nb\n\nc\ny", "d\nd\nd", "d\nd\nd", "e\ne\ne\ne\ne"]
    result = remove_repeated_chunks(documents(spark, texts))
    assert rows(result, "doc_id", "text", "n_lines_removed") == [
        (0, texts[0], 0),
        (1, "x\ny", 5),
        (2, texts[2], 0),
        (3, "", 3),
        (4, "e\ne", 3),
    ]


def test_deduplication_matches_sequential_reference(spark):
    rng = Random(2)
    lines = generate_prose(2, 1_200).split("\n")
    texts = []
    for doc_id in range(80):
        start = rng.randrange(len(lines))
        parts = [
            generate_prose(f"own {doc_id}", 30),
            *lines[start : start + 15] * rng.choice([1, 1, 2]),
        ]
        texts.append("\n".join(parts[doc_id % 2 :]) + rng.choice(["", "\n"]))

    seen, removed = set(), set()
    for doc_id, start, content in get_chunks(spark, texts):
        first_line = texts[doc_id].encode().count(b"\n", 0, start)
        if content in seen:
            removed |= {
                (doc_id, first_line + line) for line in range(content.count(b"\n") + 1)
            }
        seen.add(content)
    expected = [
        (
            n,
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if (n, i) not in removed
            ),
        )
        for n, text in enumerate(texts)
    ]
    result = remove_repeated_chunks(documents(spark, texts))
    assert rows(result, "doc_id", "text") == expected
    assert result.agg(F.sum("n_lines_removed")).first()[0] == len(removed) > 500


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def make_colliding_chunks(*args):
        return line_chunks(*args).withColumn("chunk_hash", lit(0).cast("bigint"))

    monkeypatch.setattr(module, "line_chunks", make_colliding_chunks)
    result = remove_repeated_chunks(documents(spark, ["a\nb", "a\nc", "a\nb"]))
    assert rows(result, "doc_id", "text") == [(0, "a\nb"), (1, "a\nc"), (2, "")]


def test_single_and_blank_lines_are_not_deduplicated(spark):
    texts = ["One line.", "One line.", "Alone.\n\n \n", "Alone.\n\n \n"]
    result = remove_repeated_chunks(documents(spark, texts))
    assert rows(result, "doc_id", "text") == list(enumerate(texts))


def test_deduplicates_text_with_invalid_utf8(spark):
    # The texts deliberately contain invalid UTF-8.
    malformed_df = spark.range(2).selectExpr(
        "id AS doc_id", "CAST(X'61E20A62' AS string) AS text"
    )
    assert rows(remove_repeated_chunks(malformed_df), "doc_id", "text") == [
        (0, "a\ufffd\nb"),
        (1, ""),
    ]


def test_texts_are_shuffled_only_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents(spark, [generate_prose(1), generate_prose(1)]).write.parquet(
        path := str(tmp_path / "documents")
    )
    result = remove_repeated_chunks(spark.read.parquet(path))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange [row#" in plan


def test_handles_edge_cases_and_empty_input(spark):
    result = remove_repeated_chunks(
        make_edge_case_documents(spark).withColumn("n_lines_removed", lit("x"))
    )
    assert rows(result, "doc_id", "text") == EDGE_CASE_ROWS_WITH_ID
    assert set(rows(result, "n_lines_removed", *CONFLICTING_COLUMNS)) == {
        (0, *CONFLICTING_COLUMNS)
    }
    assert rows(remove_repeated_chunks(documents(spark, []))) == []
