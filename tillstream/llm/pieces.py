"""Encode text as SentencePiece token ids and decode ids back to text.

The `sentencepiece` package is only used to load the model and normalize text. Each task splits its
texts into words with boundary markers, then segments the distinct words with the shared-prefix
search in `piece_lattice`.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillstream.llm.arrays import PackedTexts, to_list_array, counts_to_offsets
from tillstream.llm.corpus import arrow_schema, split_into_blocks, select_texts_with_id
from tillstream.llm.piece_lattice import PieceLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
_WORD_BOUNDARY_MARKER = "▁"
# Protobuf field numbers and enum values used in the model file.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_USER_SYMBOLS = 31
_UNIGRAM, _BYTE_PAIR = 1, 2

_TOKENIZED_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
)
_BLOCK_BYTES = 1 << 22
_WORD_CACHE_SIZE = 1_000_000


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def tokenize_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    Runs `encode` and `decode` in one pass; `round_trip` is true if the ids decode to the input text.
    Rows with a null id are dropped and every other row produces a result, with null text treated as
    empty. Other columns are ignored, and empty input yields an empty result.
    """
    schema = arrow_schema(_TOKENIZED_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            ids = codec.encode(block["text"])
            round_trips = pc.equal(codec.decode(ids), block["text"])
            yield pa.record_batch(
                [block["doc_id"], ids, ids.value_lengths(), round_trips], schema
            )

    return select_texts_with_id(documents).mapInArrow(tokenize, _TOKENIZED_SCHEMA)


def encode(text: str | Column, model: bytes) -> Column:
    """Encode a text column as token ids, without truncation or BOS/EOS tokens.

    Null or empty text yields no ids. Special tokens in the text are treated as ordinary characters.
    Rows are encoded independently, so duplicates, other columns and empty input need no special
    handling.
    """

    @arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceCodec(model).encode, _iter_column_blocks(batches))

    return encode_pieces(make_valid_utf8(text))


def decode(ids: str | Column, model: bytes) -> Column:
    """Decode a column of token ids to text. A null or empty list yields an empty string.

    This inverts `encode` up to the model's normalization, which treats a literal word boundary
    marker (U+2581) as a space. Null and control ids produce no output, invalid UTF-8 becomes U+FFFD,
    and out-of-vocabulary ids decode as the unknown piece.
    """

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceCodec(model).decode, _iter_column_blocks(batches))

    return decode_pieces(ids)


class PieceCodec:
    """Per-task encoder and decoder. Internally, a space represents the word boundary marker."""

    def __init__(self, model: bytes):
        trainer_spec = _parse_protobuf_fields(
            _parse_protobuf_fields(model)[_TRAINER_SPEC]
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "Expected a unigram or byte-pair model without user-defined symbols"
            )

        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], scores[piece] = _pack_ids(
                    piece_id
                ), processor.get_score(piece_id)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_mark = processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)

        self._lattice = PieceLattice(scores, model_type == _BYTE_PAIR)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        # It is safe to split between bytes that are never adjacent in a piece, such as a letter
        # followed by a word boundary marker.
        byte_pairs = {
            a << 8 | b for piece in self._ids for a, b in pairwise(piece.encode())
        }
        self._is_word_end = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_word_end[list(byte_pairs)] = False

    def encode(self, column: pa.Array) -> pa.ListArray:
        normalized = [self._model.normalize(text or "") for text in column.to_pylist()]
        texts = PackedTexts.of(
            pa.array([text.replace(_WORD_BOUNDARY_MARKER, " ") for text in normalized])
        )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._is_word_end[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = (
            PackedTexts(texts.data, boundaries)
            .to_arrow()
            .view(pa.string())
            .dictionary_encode()
        )
        packed_ids = PackedTexts.of(
            self._encode_words(words.dictionary).take(words.indices)
        )
        offsets = packed_ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4
        return self._merge_unknown_runs(offsets, packed_ids.data.view(np.int32))

    def decode(self, column: pa.ListArray) -> pa.Array:
        ids = column.flatten()
        is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        pieces = PackedTexts.of(
            self._surfaces.take(pc.if_else(is_valid, ids, self._model.unk_id()))
        )
        offsets = pieces.offsets[
            counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ]
        dummy_prefix = b" " if self._adds_mark else b""
        rows = PackedTexts(pieces.data, offsets).to_arrow().to_pylist()
        return pa.array(
            [row.removeprefix(dummy_prefix).decode(errors="replace") for row in rows]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, caching new words while the cache has room."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_misses = cache_misses[pc.sort_indices(words.take(cache_misses))]
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        encoded = [
            b"".join([self._ids.get(piece) or self._spell(piece) for piece in pieces])
            for pieces in self._lattice.segment(words.take(cache_misses).to_pylist())
        ]
        ids = pa.concat_arrays([self._known_ids, pa.array(encoded, pa.binary())])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(cache_misses)]
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def _spell(self, unknown_piece: str) -> bytes:
        unk_id = self._model.unk_id()
        return _pack_ids(
            *(self._byte_ids.get(byte, unk_id) for byte in unknown_piece.encode())
        )

    def _merge_unknown_runs(self, offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown ids in each row, as a model without byte fallback does."""
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        repeats = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return to_list_array(
            offsets - np.searchsorted(repeats, offsets), np.delete(ids, repeats)
        )


def _pack_ids(*ids: int) -> bytes:
    """Pack ids into four bytes each, so id sequences can be concatenated as byte strings."""
    return array("i", ids).tobytes()


def _iter_column_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    batches = (pa.record_batch({"values": column}) for column in columns)
    return (block["values"] for block in split_into_blocks(batches, _BLOCK_BYTES))


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from each field number to its last value."""
    fields, offset = {}, 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = (
            ({1: 8, 5: 4}[tag & 7], offset)
            if tag & 1
            else _read_varint(message, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        fields[tag >> 3] = value
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = (
        next(offset for offset in range(start, len(message)) if message[offset] < 0x80)
        + 1
    )
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:end])), end
