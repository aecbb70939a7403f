"""Test the window network and its pseudo-likelihood scores on a synthetic grammar."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_ID,
    WORDS,
    documents,
    make_edge_case_documents,
    words,
)
from tillstream.llm.pseudo_likelihood import fit_masked_model, score_documents
from tillstream.llm.window_network import WindowNetwork

PHRASES = [WORDS[i : i + 3] for i in range(0, 45, 3)]


def generate_phrase_sequence(seed):
    return [word for phrase in Random(seed).choices(PHRASES, k=100) for word in phrase]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, [" ".join(generate_phrase_sequence(n)) for n in range(1_500)])
    )


def conditional_log_probs(model, texts):
    tokens = model.vocabulary.read(pa.array(texts))
    return model.vocabulary.log_probabilities(model.weights, *tokens).reshape(
        len(texts), -1
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(6, 3, 2, 2, 4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(3))))
    batch = rng.integers(6, size=(4, 20)), rng.integers(3, size=20)

    def loss(perturbed_weights):
        return -network.log_probabilities(perturbed_weights, *batch).mean()

    steps = np.eye(len(weights)) * 1e-6
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    assert network.gradient(weights, *batch) == pytest.approx(expected, abs=1e-6)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    tokens = generate_phrase_sequence("held out")
    texts = [" ".join(tokens), " ".join(Random(0).sample(tokens, len(tokens)))]
    (*_, original_perplexity), (*_, shuffled_perplexity) = rows(
        score_documents(documents(spark, texts), model)
    )
    assert original_perplexity < 2
    assert shuffled_perplexity > 45


def test_predicts_tokens_from_left_and_right_context(model):
    first, middle, last = np.exp(
        conditional_log_probs(model, [" ".join(p) for p in PHRASES])
    ).mean(axis=0)
    assert min(first, middle, last) > 0.25


def test_conditional_probabilities_at_a_position_sum_to_one(model):
    texts = [f"{WORDS[0]} {word} {WORDS[5]}" for word in [*WORDS[:45], "unseen"]]
    assert np.exp(conditional_log_probs(model, texts)[:, 1]).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("max_frequent", [1 << 21, 100])
def test_untrained_network_returns_exact_unigram_probabilities(spark, max_frequent):
    texts = [words(seed, 200) for seed in range(40)] + [words(0, 200)]
    docs_df = documents(
        spark, [(n % 39, " ".join(text)) for n, text in enumerate(texts)]
    )
    counts = Counter(word for text in texts for word in text)
    expected = sorted(
        (n % 39, sum(math.log(counts[word] / (counts.total() + 1)) for word in text))
        for n, text in enumerate(texts)
    )
    untrained_model = fit_masked_model(docs_df, averagings=0, max_frequent=max_frequent)
    scores_df = score_documents(docs_df, untrained_model)
    assert np.array(rows(scores_df, "doc_id", "log_likelihood")) == pytest.approx(
        np.array(expected)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    scores = rows(score_documents(docs_df, fit_masked_model(docs_df)))
    assert [row[0] for row in scores] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS_WITH_ID
    ]
    assert [row[1:] for row in scores[:3]] == [(0, 0, None)] * 3
    assert scores[3] == pytest.approx(scores[4])
    assert scores[-1][1] == 150_000 + 150_000 // 12
    assert all(-math.inf < row[2] < 0 for row in scores[3:])

    empty_df = documents(spark, [])
    assert rows(score_documents(empty_df, fit_masked_model(empty_df))) == []
