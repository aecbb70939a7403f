"""Test suffix array construction and substring deduplication against brute force."""

import re
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tillstream.llm import jobs
from tillstream.llm.repeats import remove_duplicate_substrings
from tillstream.llm.suffix_array import build_suffix_array


def brute_force_repeats(docs, min_length):
    seen_ngrams, results = set(), []
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in docs)
    for doc_id, group in groupby(encoded, lambda pair: pair[0]):
        doc_ngrams = set()
        for _, data in group:
            duplicate_mask = bytearray(len(data))
            for i in range(len(data) - min_length + 1):
                doc_ngrams.add(data[i : i + min_length])
                if data[i : i + min_length] in seen_ngrams:
                    duplicate_mask[i : i + min_length] = b"\1" * min_length
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            retained_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append((doc_id, len(data), spans, retained_bytes))
        seen_ngrams |= doc_ngrams
    return sorted(results)


def found(result):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    )


@given(st.lists(st.integers(1, 3), max_size=120), st.sampled_from([1, 2**29]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(50, 4096), (50, 3), (9, 20), (1, 2)]
)
def test_substring_dedup_matches_brute_force(spark, length, hot_anchor):
    rng = Random(length)
    source = generate_prose(0, 300)

    def generate_fragment():
        start = rng.randrange(len(source))
        periodic = rng.choice(["a", "ab", "é"]) * rng.randrange(400)
        noise = "".join(rng.choices("ab", k=rng.randrange(40)))
        return rng.choice([source[start : start + rng.randrange(120)], periodic, noise])

    docs = [
        (rng.randrange(150), "".join(generate_fragment() for _ in range(n % 6)))
        for n in range(200)
    ]
    result = remove_duplicate_substrings(
        documents(spark, docs), length, 2_000, hot_anchor
    )
    assert found(result) == brute_force_repeats(docs, length)


def test_match_requires_fifty_bytes_in_a_single_earlier_document(spark, tmp_path):
    text = "".join(map(chr, range(40, 120)))
    texts = [text[:40], text[40:], text, f"!{text[:49]}!{text[20:70]}!", "#" * 200]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = rows(jobs.suffix_array_dedup(spark, str(tmp_path)))
    assert [row[2:4] for row in result] == [(0, 0), (0, 0), (0, 0), (50, 1), (0, 0)]
    assert result[3][4] == sha256(f"!{text[:49]}!!".encode()).hexdigest()


def test_handles_edge_cases_and_empty_input(spark):
    assert found(
        remove_duplicate_substrings(make_edge_case_documents(spark))
    ) == brute_force_repeats(EDGE_CASE_ROWS_WITH_ID, 50)
    assert found(remove_duplicate_substrings(documents(spark, []))) == []
