"""Test closed syncmer selection against its definition and check fingerprint similarity."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from tests.builders import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose
from tillstream.llm.__main__ import main
from tillstream.llm.arrays import PackedTexts, byte_ngram_hashes
from tillstream.llm.syncmers import Syncmers, likeness, likeness_of


def fingerprint_similarity(left, right):
    return likeness_of(*Syncmers().fingerprints(pa.array([left, right])))


@given(st.lists(st.text("abé", max_size=60), min_size=1, max_size=4))
def test_anchors_are_k_mers_with_minimum_s_mer_at_either_end(values):
    def is_closed_syncmer(k_mer):
        s_mer_hashes = byte_ngram_hashes(np.frombuffer(k_mer, np.uint8), 3)[:7] >> 32
        return s_mer_hashes.min() in (s_mer_hashes[0], s_mer_hashes[-1])

    texts = PackedTexts.of(pa.array(values))
    expected = []
    for start, data in zip(texts.offsets, map(str.encode, values)):
        anchor_offsets = [
            i for i in range(len(data) - 8) if is_closed_syncmer(data[i : i + 9])
        ]
        assert np.diff(anchor_offsets, prepend=-1).max(initial=0) <= 9 - 3
        expected += [start + offset for offset in anchor_offsets]
    syncmers = Syncmers(9, 3)
    assert syncmers.anchors(texts).tolist() == expected
    unbatched_fingerprints = [
        syncmers.fingerprints(pa.array([value]))[0] for value in values
    ]
    assert syncmers.fingerprints(pa.array(values)) == unbatched_fingerprints


def test_similarity_measures_passage_overlap_regardless_of_position():
    first, second, third = (generate_prose(seed, 1_000) for seed in range(3))
    assert fingerprint_similarity(first, first) == 1
    assert fingerprint_similarity(first, second) == 0
    assert fingerprint_similarity(first + second, first + third) == pytest.approx(
        0.5, abs=0.03
    )
    assert (
        fingerprint_similarity(first + second, third + first)
        == fingerprint_similarity(third + first, first + second)
        > 0.47
    )
    assert 0.98 < fingerprint_similarity(first + second, second + first) < 1


def test_isolated_anchor_at_different_offset_does_not_match():
    assert likeness_of("aaaaaa01bbbbbb05", "cccccc02bbbbbb05") == 0
    assert likeness_of("aaaaaa01bbbbbb05", "cccccc01bbbbbb05") == 0.5


def test_short_texts_require_exact_match():
    assert [fingerprint_similarity("Hi", other) for other in ("Hi", "Ho", "")] == [
        1,
        0,
        0,
    ]
    assert fingerprint_similarity("", "") == 1


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, [generate_prose(1)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document_fingerprints", str(tmp_path), str(tmp_path / "out")])
    expected = Syncmers().fingerprints(pa.array([generate_prose(1)]))
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(0, *expected)]


def test_handles_edge_cases_and_empty_input(spark):
    syncmers = Syncmers()
    extended_text = concat_ws("", "text", lit(generate_prose("more")))
    df = make_edge_case_documents(spark).withColumn("own", syncmers.fingerprint("text"))
    df = df.withColumn("apart", likeness("own", syncmers.fingerprint(extended_text)))
    df = syncmers.compare(
        df.withColumns({"a": col("text"), "b": extended_text}), "a", ["b"]
    )
    for text, fingerprint, two_step_score, (direct_score,) in rows(
        df, "text", "own", "apart", "likeness"
    ):
        assert bool(fingerprint) == bool(text)
        assert 0 <= two_step_score == direct_score < 1
    assert documents(spark, []).select(syncmers.fingerprint("text")).isEmpty()
