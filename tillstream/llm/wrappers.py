"""Wrapper induction: infer the union-free regular expression that generates a set of pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner", 2001. Each page's token stream is aligned with
the expression in turn, and each mismatch generalizes it:

* differing text values become a *slot* (a data field);
* tags or groups of tags that occur a varying number of times in a row become a repetition;
* anything else present on only one side becomes optional.

The children of aligned elements are then aligned recursively.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

from tillstream.llm.html_tokens import Element, Text

Node = Element | Text
Key = str | tuple[str, ...]
# A key with its consecutive matches: nodes, or for a group of keys, lists of nodes.
_Run = tuple[Key, list]

_GROUP_LENGTHS = (2, 3, 4)


@dataclass(eq=False)
class Term:
    """A text, element or group term in an expression, together with all of its matches."""

    key: Key
    optional: bool = False
    repeated: bool = False
    matches: list = field(default_factory=list)
    inner: list[Term] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return isinstance(self.key, tuple)

    @property
    def is_text(self) -> bool:
        return isinstance(self.matches[0], Text)

    @property
    def is_slot(self) -> bool:
        return self.is_text and any(
            text.value != self.matches[0].value for text in self.matches
        )

    def walk(self) -> Iterator[Term]:
        yield self
        for term in self.inner:
            yield from term.walk()

    def __str__(self) -> str:
        body = "".join(map(str, self.inner))
        if self.is_text:
            body = "#slot" if self.is_slot else self.matches[0].value
        elif not self.is_group:
            body = f"<{self.matches[0].tag}>{body}</{self.matches[0].tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def infer_wrapper(pages: Sequence[Element]) -> Term:
    """Infer an expression that matches every page. Requires at least one page."""
    return _refine_term(Term("body", matches=list(pages)))


def _refine_term(term: Term) -> Term:
    """Recursively infer a term's child terms from the contents of its matches."""
    if term.is_text:
        return term
    streams = (
        term.matches
        if term.is_group
        else [element.children for element in term.matches]
    )
    key_streams = [tuple(node.key for node in stream) for stream in streams]
    variable_keys = _find_variable_count_keys(set(key_streams))
    collapsed = [
        _collapse_runs(stream, keys, variable_keys)
        for stream, keys in zip(streams, key_streams)
    ]
    if len(variable_keys) > 1:
        known_keys = {
            key
            for runs in collapsed
            for key, _ in _collapse_repeated_groups(runs, variable_keys, set())
        }
        collapsed = [
            _collapse_repeated_groups(runs, variable_keys, known_keys)
            for runs in collapsed
        ]
    for index, runs in enumerate(collapsed):
        term.inner = _align_terms(term.inner, runs, is_first=index == 0)
    term.inner = [_refine_term(child) for child in term.inner]
    return term


def _find_variable_count_keys(streams: set[tuple[str, ...]]) -> set[str]:
    frequencies = Counter(
        key_count for keys in streams for key_count in Counter(keys).items()
    )
    return {
        key for (key, _), n_streams in frequencies.items() if n_streams < len(streams)
    }


def _collapse_runs(
    stream: Sequence[Node], keys: Sequence[str], variable_keys: set[str]
) -> list[_Run]:
    runs = []
    for key, pairs in groupby(zip(keys, stream), lambda pair: pair[0]):
        nodes = [node for _, node in pairs]
        runs += (
            [(key, nodes)]
            if key in variable_keys
            else [(key, [node]) for node in nodes]
        )
    return runs


def _collapse_repeated_groups(
    runs: list[_Run], variable_keys: set[str], known_keys: set[Key]
) -> list[_Run]:
    """Collapse groups that repeat consecutively (tandem repeats) or are in `known_keys`."""
    keys, collapsed, pos = tuple(key for key, _ in runs), [], 0

    def is_repeated_group(group: tuple[str, ...]) -> bool:
        is_tandem_repeat = keys[pos + len(group) : pos + 2 * len(group)] == group
        return variable_keys.issuperset(group) and (
            is_tandem_repeat or group in known_keys
        )

    while pos < len(runs):
        group = next(
            filter(
                is_repeated_group,
                (keys[pos : pos + length] for length in _GROUP_LENGTHS),
            ),
            None,
        )
        if group is None:
            collapsed.append(runs[pos])
            pos += 1
            continue
        collapsed.append((group, matches := []))
        while keys[pos : pos + len(group)] == group:
            matches.append(
                [node for _, nodes in runs[pos : pos + len(group)] for node in nodes]
            )
            pos += len(group)
    return collapsed


def _align_terms(terms: list[Term], runs: list[_Run], is_first: bool) -> list[Term]:
    """Align the terms with the runs and return them generalized to match the runs as well."""
    term_keys = [term.key for term in terms]
    run_keys = [key for key, _ in runs]
    if term_keys == run_keys:
        return list(map(_record_match, terms, runs))
    aligned = []
    for opcode, start, end, run_start, run_end in SequenceMatcher(
        None, term_keys, run_keys
    ).get_opcodes():
        if opcode == "equal":
            aligned += map(_record_match, terms[start:end], runs[run_start:run_end])
            continue
        for term in terms[start:end]:
            term.optional = True
        aligned += terms[start:end]
        aligned += (
            _record_match(Term(run[0], not is_first), run)
            for run in runs[run_start:run_end]
        )
    return aligned


def _record_match(term: Term, run: _Run) -> Term:
    term.matches += run[1]
    term.repeated |= len(run[1]) > 1
    return term
