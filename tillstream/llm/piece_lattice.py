"""Batched Viterbi segmentation that reuses the forward pass across common prefixes.

Processing words in sorted order is equivalent to a depth-first traversal of their trie. The
traversal keeps one stack of lattice columns: it pops back to the prefix shared with the previous
word and computes columns only for the remaining suffix.

For a unigram model, the best path has the highest total score. In a byte-pair encoding (BPE) model,
scores rank merges instead, and the segmentation is the unique path on which no two adjacent pieces
would have been merged differently. The BPE lattice therefore only has edges between such compatible
pieces, and the same forward pass reproduces the ids that the model was trained with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from math import inf
from operator import add, eq

# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 19

# State per word prefix: (forward score, last piece, longest suffix that is a prefix of some piece).
_Column = tuple[float, str, str]


class PieceLattice:
    """Segments words into subword pieces from a scored vocabulary."""

    def __init__(self, scores: Mapping[str, float], is_byte_pair: bool):
        self._scores = scores
        self._is_byte_pair = is_byte_pair
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._edges_into = lru_cache(_CACHE_SIZE)(self._pieces_that_end)
        self._may_follow = lru_cache(_CACHE_SIZE)(self._stay_apart)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each of the sorted words. An unknown character is its own piece."""
        columns, prev_word = [(0.0, "", "")], ""
        for word in words:
            common_prefix_len = [*map(eq, prev_word, word), False].index(False)
            del columns[common_prefix_len + 1 :]
            for character in word[common_prefix_len:]:
                columns.append(self._next_column(columns, character))

            pieces, end = [], len(word)
            while end:
                pieces.append(piece := columns[end][1])
                end -= len(piece)
            yield pieces[::-1]
            prev_word = word

    def _next_column(self, columns: Sequence[_Column], character: str) -> _Column:
        """Advance the forward pass by one character. Ties go to the longer last piece."""
        edges, suffix = self._edges_into(columns[-1][2] + character)
        best = None
        for piece, score in edges:
            forward_score, prev_piece, _ = columns[-len(piece)]
            if self._is_byte_pair:
                if self._may_follow(prev_piece, piece):
                    return forward_score + score, piece, suffix
            elif best is None or forward_score + score > best[0]:
                best = forward_score + score, piece, suffix
        return best

    def _pieces_that_end(self, text: str) -> tuple[list[tuple[str, float]], str]:
        """Return scored suffix pieces, longest first, and the longest suffix that can start one."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = (
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        edges = [
            (piece, self._scores.get(piece, self._unknown_score)) for piece in pieces
        ]
        return edges, next(filter(self._beginnings.__contains__, suffixes))

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE on the concatenated pair leaves `piece` as the last symbol.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(merged, -inf)
                for merged in map(add, symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -inf:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        return symbols[-1] == piece
