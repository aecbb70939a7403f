"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    make_edge_case_documents,
    words,
)
from tillstream.llm import linking
from tillstream.llm.arrays import PackedTexts
from tillstream.llm.linking import components, link_within_groups
from tillstream.llm.near_duplicates import SimilarityCriteria, cluster_near_duplicates
from tillstream.llm.prefix_filter import find_candidate_groups


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_clusters(docs):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and 4 * len(left & right) >= 3 * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(doc_shingles), min(clusters[n]), n == min(clusters[n]))
        for n, doc_shingles in shingle_sets
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("tile_members", [256, 8])
def test_clusters_match_brute_force_near_threshold(spark, tile_members):
    rng, texts = Random(1), []
    for seed in range(6):
        original = revision = words(seed, 100)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(40)
        ]
        texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(10)]
        texts += [original[:70] + words(f"{seed} {n}", 30) for n in range(10)] * 2
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    expected = brute_force_clusters(docs)
    assert 50 < sum(kept for *_, kept in expected) < 300
    result = cluster_near_duplicates(documents(spark, docs), tile_members=tile_members)
    assert rows(result) == expected


def test_clusters_at_exact_threshold_and_with_short_texts(spark):
    letters = "a b c d e f g h i j k".split()
    texts = [" ".join(letters[:n]) for n in (8, 7, 6)] + [
        "Hi\tYOU",
        "hi you\n",
        "hi",
        "É",
        "é",
    ]
    result = cluster_near_duplicates(documents(spark, texts))
    assert [row[2] for row in rows(result)] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng, criteria = Random(2), SimilarityCriteria()
    originals = [words(seed, 400) for seed in range(200)]
    texts = [
        " ".join(text)
        for text in originals + [apply_random_edits(rng, o, 4) for o in originals]
    ]
    *_, parity = criteria.sketch(pa.record_batch({"doc_id": range(400), "text": texts}))
    estimates = criteria.estimate(
        *PackedTexts.of(parity).data.view(np.uint64).reshape(2, 200, -1)
    )
    shingle_sets = list(map(shingles, texts))
    errors = estimates - [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets, shingle_sets[200:])
    ]
    assert abs(errors.mean()) < 0.005
    assert errors.std() < 0.025


def test_finds_links_across_tiles_within_group(spark):
    def make_colour_matcher(members):
        colours = members.field("colour").to_numpy()
        return lambda left, right: colours[left] == colours[right]

    members_df = make_df(
        spark, group=[7] * 200, node=range(200), load=[0.1] * 200, rank=range(200)
    )
    features_df = make_df(
        spark, node=range(200), colour=[node % 100 for node in range(200)]
    )
    roots_df = link_within_groups(members_df, features_df, make_colour_matcher)
    assert rows(roots_df) == [(node + 100, node) for node in range(100)]


def test_connected_components_span_edge_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 100)
    edges_df = spark.range(500).selectExpr("id AS node", "id + 2 AS root")
    assert rows(components(edges_df)) == [(node, node % 2) for node in range(2, 502)]


def test_prefix_filter_assigns_similar_sets_to_same_group(spark):
    rng = Random(3)
    sets = [
        {n % 60 * 100 + rng.randrange(12) for _ in range(n % 19 + 1)}
        for n in range(600)
    ]
    sets_df = make_df(spark, node=range(600), elements=list(map(list, sets)))
    groups = dict(rows(find_candidate_groups(sets_df, 75), "node", "group"))
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 4 * len(x & y) >= 3 * len(x | y)
    ]
    assert len(similar_pairs) > 50
    assert all(groups[a] == groups[b] for a, b in similar_pairs)


def test_prefix_filter_prunes_dissimilar_sets_despite_shared_passage(spark):
    unique_elements_sql = "sequence(1000 * id + 1000, 1000 * id + 1000 + id % 100 + 9)"
    sets_df = spark.range(2_000).selectExpr(
        "id AS node", f"sequence(1L, 90L) || {unique_elements_sql} AS elements"
    )
    assert rows(find_candidate_groups(sets_df, 75), "node") == [
        (n,) for n in range(2_000) if n % 100 <= 10
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert rows(
        cluster_near_duplicates(make_edge_case_documents(spark))
    ) == brute_force_clusters(EDGE_CASE_ROWS_WITH_ID)
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
