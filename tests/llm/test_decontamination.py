"""Tests for block-max WAND against exhaustive scoring, and for leak detection on synthetic items."""

from collections import Counter

import numpy as np
import pytest

from tests.builders import make_df, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillstream.llm import jobs
from tillstream.llm.bm25 import Bm25Index
from tillstream.llm.decontamination import (
    LeakCriteria,
    find_leaks,
    split_questions_and_answers,
)

ITEMS = [
    (words(f"question {n}", 12 + n), words(f"answer {n}", 1 + n % 9)) for n in range(40)
]


def make_items_df(spark):
    question, answer = ([" ".join(part) for part in parts] for parts in zip(*ITEMS))
    return make_df(spark, item_id=range(len(ITEMS)), question=question, answer=answer)


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.7, 1.0])
def test_bm25_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    items = [[n, *rng.zipf(1.3, rng.integers(0, 20)) % 300] for n in range(300)]
    queries = [{*rng.zipf(1.3, n % 40) % 300, *items[n][: n % 25]} for n in range(200)]
    idf = rng.uniform(0.1, 5, 300)

    expected = {}
    for item_id, terms in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / 11)
        impacts = {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(terms).items()
        }
        for query_id, query_terms in enumerate(queries):
            score = sum(impacts[term] for term in impacts if term in query_terms) / sum(
                impacts.values()
            )
            if score >= threshold:
                expected[query_id, item_id] = score

    def flatten(groups):
        return np.array(
            [(n, term) for n, terms in enumerate(groups) for term in terms]
        ).T

    hits = Bm25Index(*flatten(items), idf, 11).search(*flatten(queries), threshold)
    assert len(hits.scores) == len(expected) > 50
    assert dict(zip(zip(hits.queries, hits.items), hits.scores)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_words", [1_000_000, 500])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_words):
    texts = [generate_prose(seed, 500) for seed in range(300)]
    for i in range(200):
        filler, (question, answer) = words(i, 300), ITEMS[i % 40]
        suffix = filler[i:] if i % 2 else []
        texts[i] = " ".join(filler[:i] + question + answer + suffix)
    leaks = find_leaks(
        documents(spark, texts), make_items_df(spark), index_words=index_words
    )
    assert rows(leaks, "doc_id", "item_id", "overlap") == [
        (n, n % 40, 1) for n in range(200)
    ]


def test_verifies_question_and_answer_overlap(spark):
    question, answer = ITEMS[26]
    texts = [
        "!! ".join(question + answer).upper(),
        " ".join([*question[:20], "changed", *question[21:], *answer]),
        " ".join(question),
        " ".join(answer),
        " ".join(sorted(question + answer)),
    ]
    leaks = find_leaks(documents(spark, texts), make_items_df(spark))
    actual = rows(leaks, "doc_id", "question_overlap", "answer_overlap")
    assert actual == [(0, 1, 1), (1, 33 / 36, 1), (2, 1, 0)]


def test_flags_13_gram_match_with_long_item(spark):
    item = ITEMS[35][0] + ITEMS[35][1]
    texts = [
        " ".join(item[start : start + size]) for start in (5, 40) for size in (13, 12)
    ]
    leaks = find_leaks(documents(spark, texts), make_items_df(spark))
    assert rows(leaks, "doc_id", "item_id") == [(0, 35), (2, 35)]


@pytest.mark.parametrize(("size", "is_question"), [(8, True), (10, True), (13, False)])
def test_detects_leak_with_only_high_frequency_terms(spark, size, is_question):
    common = [f"common{n}" for n in range(size)]
    rare = [f"rare{n}" for n in range(36)]
    item = (common, rare) if is_question else (rare, common)
    other_items = [(common[::-1], [f"other{n}"]) for n in range(30)]
    question, answer = (
        [" ".join(part) for part in parts] for parts in zip(item, *other_items)
    )
    items = make_df(spark, item_id=range(31), question=question, answer=answer)
    texts = [" ".join(words(n, n) + common + words(-n, 60)) for n in range(110)]
    leaks = find_leaks(documents(spark, [*texts, " ".join(common[:7])]), items)
    assert rows(leaks, "doc_id", "item_id") == [(n, 0) for n in range(110)]


def test_detects_excerpts_from_any_offset_of_long_item(spark):
    item = [f"word{i}" for i in range(2000)]
    items = make_df(
        spark, item_id=[1], question=[" ".join(item[:-2])], answer=[" ".join(item[-2:])]
    )
    starts = [*range(150), *range(1900, 1988)]
    texts = [
        (n, " ".join(words(n, n % 70) + item[n : n + 13] + words(-n, 40)))
        for n in starts
    ]
    leaks = find_leaks(documents(spark, [*texts, (-1, " ".join(item[50:62]))]), items)
    assert rows(leaks, "doc_id") == [(start,) for start in starts]


@pytest.mark.parametrize("index_words", [1_000_000, 400])
def test_overlaps_are_exact_for_items_of_any_length(spark, index_words):
    sizes = [40, 49, 50, 51, 88, 89, 500]
    items = [[f"item{size}word{i}" for i in range(size)] for size in sizes]
    items_df = make_df(
        spark,
        item_id=sizes,
        question=[" ".join(item[:-10]) for item in items],
        answer=[" ".join(item[-10:]) for item in items],
    )
    texts = [
        (len(item), " ".join([*item[:20], "changed", *item[21:-1]])) for item in items
    ]
    leaks = find_leaks(documents(spark, texts), items_df, index_words=index_words)
    expected = [(n, n, (n - 6) / (n - 2), (n - 15) / (n - 12), 7 / 8) for n in sizes]
    assert [row[:5] for row in rows(leaks)] == expected


def test_long_item_does_not_relax_matching_for_other_items(spark):
    item = [f"word{i}" for i in range(20)]
    items = make_df(
        spark, item_id=[1, 2], question=[" ".join(item), LONG_TEXT], answer=["", ""]
    )
    scattered_words = [
        word
        for start in range(18)
        for word in item[start : start + 3] + ["filler"] * 200
    ]
    assert rows(find_leaks(documents(spark, [" ".join(scattered_words)]), items)) == []


def test_items_with_same_id_are_scored_independently(spark):
    first = generate_prose("one", 30)
    second = generate_prose("other", 30)
    items = make_df(spark, item_id=[1, 1], question=[first, second], answer=["", ""])
    leaks = find_leaks(documents(spark, [first, f"{first} {second}"]), items)
    assert rows(leaks, "doc_id", "item_id", "overlap") == [(0, 1, 1), (1, 1, 1)]


def test_rejects_run_words_exceeding_section_size():
    with pytest.raises(ValueError, match="run_words"):
        LeakCriteria(run_words=51)


def test_short_common_phrase_is_not_flagged(spark):
    items = make_df(
        spark, item_id=[1], question=["What is it?"], answer=["It is a blue whale."]
    )
    texts = ["What is it? It is a bird.", "what is it - it is a blue whale"]
    assert rows(find_leaks(documents(spark, texts), items), "doc_id") == [(1,)]


def test_splits_item_text_into_question_and_answer(spark):
    benchmark = make_df(
        spark, item_id=range(4), text=["Why not? So.", "aa bb cc dd", "one", None]
    )
    assert [row[1:] for row in rows(split_questions_and_answers(benchmark))] == [
        ("Why not?", " So."),
        ("aa bb ", "cc dd"),
        ("one", ""),
        (None, None),
    ]


def test_flags_all_verbatim_leaks_in_sample_data(spark, data_root):
    sample_dir = data_root / "sf0.01"
    items, texts = (
        dict(rows(spark.read.parquet(str(sample_dir / f"{name}.parquet")), key, "text"))
        for name, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    expected = [
        (n, any(i.lower() in texts[n].lower() for i in items.values())) for n in texts
    ]
    report = jobs.benchmark_decontamination(spark, str(sample_dir))
    assert rows(report, "doc_id", "contaminated") == expected


def test_handles_edge_cases_and_empty_input(spark):
    trailing_leak_row = (9, f"{LONG_TEXT} lonely answer")
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, trailing_leak_row, trailing_leak_row])
    )
    items = make_df(
        spark,
        item_id=[1, 1, 2, 3, None],
        question=[None, None, "", "?!", generate_prose("twice")],
        answer=["Lonely answer", "Lonely answer", None, "", ""],
    )
    leaks = find_leaks(docs, with_conflicting_columns(items))
    assert [row[:5] for row in rows(leaks)] == [(9, 1, 1, None, 1)]
    assert (
        rows(find_leaks(docs, items.limit(0)))
        == rows(find_leaks(docs.limit(0), items))
        == []
    )
