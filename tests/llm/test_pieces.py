"""Test subword encoding against the SentencePiece package and check round trips."""

import struct
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    make_edge_case_documents,
)
from tillstream.llm.piece_lattice import PieceLattice
from tillstream.llm.pieces import PieceCodec, decode, encode, tokenize_documents

FRAGMENTS = [*"aeinrst .,-=*\n\r1é▁𠮷", "the", "ing", "  ", "<s>", "привет", "梦", ");"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join)
)


@pytest.fixture(scope="module")
def coders(model):
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS.filter(len))
def test_bpe_ids_match_sentencepiece_and_round_trip(coders, texts):
    codec, reference = coders
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_repeated_characters_merge_left_to_right(coders):
    codec, reference = coders
    texts = [f"x{char * count}y" for char in " =a-.\r" for count in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def make_unigram_model():
    """Serialize a unigram model with <unk> and randomly scored pieces over a 3-letter alphabet."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = Random(0)
    strings = (
        "".join(chars) for size in (1, 2, 3) for chars in product("abé", repeat=size)
    )
    pieces = ["▁", *(prefix + string for string in strings for prefix in ("", "▁"))]
    entries = [encode_field(1, b"<unk>") + b"\x18\x02"] + [
        encode_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", -rng.uniform(2, 9))
        for piece in pieces
    ]
    specs = encode_field(2, b"\x18\x01") + encode_field(3, encode_field(1, b"identity"))
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def test_unigram_encoding_selects_highest_scoring_path():
    rng, model = Random(1), make_unigram_model()
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("aabbéé x", k=length % 40)) for length in range(300)]
    ids = codec.encode(pa.array(texts))
    expected = reference.encode(texts)
    # Ignore order: permutations of the same pieces tie, and floating-point rounding breaks the tie.
    assert list(map(sorted, ids.to_pylist())) == list(map(sorted, expected))
    assert codec.decode(ids).to_pylist() == list(map(reference.decode, expected))


@given(st.sets(st.text("ab", min_size=1, max_size=9)))
def test_viterbi_matches_exhaustive_search_and_visits_each_trie_node_once(words):
    scores = {"a": -3, "b": -4, "ab": -5, "ba": -8, "aab": -7.5, "bab": -6, "abba": -15}

    def find_best_score(word):
        prefixes = (piece for piece in scores if word.startswith(piece))
        return max(
            (scores[piece] + find_best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    visited, words = [], sorted(words)

    class RecordingLattice(PieceLattice):
        def _next_column(self, columns, character):
            visited.append(
                "".join(piece[-1] for _, piece, _ in columns[1:]) + character
            )
            return super()._next_column(columns, character)

    for word, pieces in zip(
        words, RecordingLattice(scores, is_byte_pair=False).segment(words)
    ):
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == find_best_score(word)
    assert visited == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    ids_df = make_df(
        spark, row=range(5), ids=[None, [], [1, 272, None, 2], [3 + 0xC3], [-1, 32_000]]
    )
    decoded_df = ids_df.select("row", decode("ids", model))
    assert [text for _, text in sorted(decoded_df.collect())] == [
        "",
        "",
        "the",
        "�",
        "⁇  ⁇ ",
    ]


def test_handles_edge_cases_and_empty_input(spark, model, coders):
    encoded_df = make_edge_case_documents(spark).withColumn(
        "ids", encode("text", model)
    )
    decoded_df = encoded_df.withColumn("decoded", decode("ids", model))
    for text, ids, decoded_text in rows(decoded_df, "text", "ids", "decoded"):
        assert ids == coders[1].encode(text or "")
        assert decoded_text == (text or "")
    assert documents(spark, []).select(encode("text", model)).isEmpty()


def test_tokenize_documents_validates_round_trip(spark, model, coders):
    expected = [
        (doc_id, coders[1].encode(text or ""))
        for doc_id, text in EDGE_CASE_ROWS_WITH_ID
    ]
    actual = rows(tokenize_documents(make_edge_case_documents(spark), model))
    assert actual == [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    assert rows(tokenize_documents(documents(spark, ["a▁b"]), model), "round_trip") == [
        (False,)
    ]
    assert tokenize_documents(documents(spark, []), model).isEmpty()
