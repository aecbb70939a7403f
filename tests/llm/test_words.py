"""Test array helpers and word tokenizers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillstream.llm.arrays import PackedTexts, sliding_min
from tillstream.llm.corpus import BLOCK_ROWS, split_into_blocks, select_texts_with_id
from tillstream.llm.words import tokenize_normalized, tokenize_whitespace


@given(st.lists(st.none() | st.text("ab \n\v\0é ", max_size=40), max_size=6))
def test_tokenize_whitespace_matches_split_and_hashes_by_content(values):
    texts = PackedTexts.of(pa.array(["cut off", *values], pa.string()).slice(1))
    starts, lengths, hashes, offsets = tokenize_whitespace(texts)
    tokens = [
        texts.data[start : start + size].tobytes()
        for start, size in zip(starts, lengths)
    ]
    expected = [(value or "").encode().split() for value in values]
    assert [tokens[start:end] for start, end in zip(offsets, offsets[1:])] == expected
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_tokenize_normalized_ignores_case_and_punctuation():
    words = tokenize_normalized(pa.array(["«ÉTÉ»—it’s 二人。", "été it s 二 人"]))
    assert words.offsets.tolist() == [0, 5, 10]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()
    tokens = tokenize_normalized(pa.array(["So, no?!"]), keep_marks=True)
    assert tokens.lengths.tolist() == [2, 1, 2, 2]


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 35))
def test_sliding_minimum(values, window_size):
    expected = [min(values[i : i + window_size]) for i in range(len(values))]
    assert sliding_min(np.array(values), window_size).tolist() == expected


def test_blocks_respect_size_limit_and_preserve_all_rows():
    texts = ["x" * 5_000, *["y"] * 3 * BLOCK_ROWS, "z" * 900, "z" * 900]
    blocks = list(
        split_into_blocks([pa.record_batch({"text": texts})], max_bytes=1_000)
    )
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert all(block.nbytes <= 1_000 or block.num_rows == 1 for block in blocks)


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately ends with a truncated UTF-8 sequence.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61E2' AS string) AS text")
    assert select_texts_with_id(malformed_df).toArrow().to_pylist() == [
        {"doc_id": 1, "text": "a\ufffd"}
    ]
