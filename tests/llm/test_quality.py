"""Test the label model and quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tillstream.llm import jobs
from tillstream.llm.corpus import read_table
from tillstream.llm.quality import classify_quality, fit_quality_model
from tillstream.llm.weak_labels import fit_label_model

TEXT_CORRUPTIONS = [
    lambda tokens: " | ".join(word for word in tokens if len(word) > 3),
    lambda tokens: " ".join(f"{word}#$%" for word in tokens),
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(word for word in tokens[:5] for _ in range(20)),
]


def make_mixed_corpus(seeds):
    """Return (doc_id, text) pairs with corrupted text for seeds divisible by five."""
    return [
        (n, generate_prose(n) if n % 5 else TEXT_CORRUPTIONS[n % 4](words(n, 100)))
        for n in seeds
    ]


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.6, 0.6, 0.7])
    accuracy_on_bad = np.array([0.9, 0.95, 0.6, 0.7, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.04
    )


def test_classifies_held_out_documents(spark):
    model = fit_quality_model(
        documents(spark, make_mixed_corpus(range(600))), training_rows=300
    )
    predictions_df = classify_quality(
        documents(spark, make_mixed_corpus(range(600, 800))), model
    )
    assert rows(predictions_df, "doc_id", "kept") == [
        (n, n % 5 > 0) for n in range(600, 800)
    ]


def test_model_is_partition_invariant_and_retains_all_clean_documents(spark):
    texts = [generate_prose(seed, 1 + seed) for seed in range(150)]
    model, repartitioned_model = (
        fit_quality_model(documents(spark, texts, n), training_rows=100) for n in (1, 5)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-5)
    assert set(rows(classify_quality(documents(spark, texts), model), "kept")) == {
        (True,)
    }


def test_predictions_match_labels_unseen_in_training(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, sample_dir, "labels")
    predictions_df = jobs.quality_classifier(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    kept, quality = np.array(rows(predictions_df, "kept", "quality")).T
    assert kept[quality == 1].mean() > 0.99
    assert kept[quality == 0].mean() < 0.05


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    result = rows(
        classify_quality(docs_df, fit_quality_model(docs_df)), "doc_id", "kept"
    )
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [kept for _, kept in result[:6]] == [True, False, False, False, True, True]
    assert result[-1][1]

    untrained_model = fit_quality_model(documents(spark, []))
    assert rows(classify_quality(documents(spark, []), untrained_model)) == []
    assert rows(
        classify_quality(documents(spark, ["Any words."]), untrained_model), "kept"
    ) == [(True,)]
