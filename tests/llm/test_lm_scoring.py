"""Tests for the window-based masked language model."""

from collections import Counter

import numpy as np
import pytest

from orderlake.llm.lm_scoring import Shape, train_masked_model
from orderlake.llm.lm_scoring.network import WindowNetwork
from orderlake.llm.lm_scoring.vocabulary import (
    BOUNDARY_ID,
    NUM_CLASSES,
    SLOTS,
    hash_words,
)
from orderlake.llm.queries import pseudo_likelihoods
from orderlake.llm.words import to_string_array
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
)
from tests.support.frames import create_df, collect_sorted_rows


def make_predictable_text(generator, count):
    """Generate text from fixed three-word phrases, so each word is predictable from its neighbours."""
    return " ".join(
        " ".join(generator.vocabulary[3 * n : 3 * n + 3])
        for n in generator.choices(range(8), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    return train_masked_model(
        documents(spark, [make_predictable_text(generator, 500) for _ in range(300)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(Shape(radius=2, embedding=3, hidden=5))
    network.parameters[:] = rng.normal(0, 0.5, len(network.parameters))
    contexts = rng.integers(0, 6, (20, 4))
    classes = rng.integers(0, NUM_CLASSES, 20)
    gradient = network.gradient(contexts, classes)

    def compute_loss(index, delta):
        perturbed = WindowNetwork(network.shape, network.parameters)
        perturbed.parameters[index] += delta
        return -perturbed.log_probabilities(contexts, classes).astype(float).mean()

    nonzero_indices = np.flatnonzero(gradient)
    assert gradient[nonzero_indices] == pytest.approx(
        [
            (compute_loss(n, 1e-3) - compute_loss(n, -1e-3)) / 2e-3
            for n in nonzero_indices
        ],
        abs=2e-3,
    )


def test_context_excludes_target_token_and_stops_at_document_boundary():
    contexts = Shape(radius=1).contexts(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 2]))
    assert contexts.tolist() == [
        [BOUNDARY_ID, 2],
        [1, 3],
        [2, BOUNDARY_ID],
        [BOUNDARY_ID, BOUNDARY_ID],
    ]


@pytest.mark.parametrize("slots", [SLOTS, 1_024])
def test_score_sums_normalised_log_probabilities_using_full_word_counts(
    spread_spark, slots
):
    generator = TextGenerator(size=8_000)
    corpus = [generator.text(200) for _ in range(150)]
    model = train_masked_model(documents(spread_spark, corpus), slots=slots)
    vocabulary = model.vocabulary
    counts = Counter(" ".join(corpus).split())
    hashes = hash_words(to_string_array(counts))[0]
    assert len(counts) > 4 * 1_024 and collect_sorted_rows(model.counts) == sorted(
        zip(hashes.tolist(), counts.values())
    )

    classes = vocabulary.classes[vocabulary.tokens(hashes)]
    class_counts = np.bincount(classes, list(counts.values()), NUM_CLASSES)
    oov_classes = vocabulary.classes[slots:]
    class_counts[oov_classes] += (
        vocabulary.n_unseen * vocabulary.unseen / len(oov_classes)
    )

    words = [*corpus[0].split(), "unheard"]
    tokens = vocabulary.tokens(hash_words(to_string_array(words))[0])
    padded = [BOUNDARY_ID] * 2 + vocabulary.inputs[tokens].tolist() + [BOUNDARY_ID] * 2
    expected = 0
    for position, (word, class_id) in enumerate(zip(words, vocabulary.classes[tokens])):
        context = padded[position : position + 2] + padded[position + 3 : position + 5]
        class_log_probs = model.network.log_probabilities(
            np.array([context] * NUM_CLASSES), np.arange(NUM_CLASSES)
        ).astype(float)
        assert np.exp(class_log_probs).sum() == pytest.approx(1, abs=1e-4)
        expected += class_log_probs[class_id] + np.log(
            counts.get(word, vocabulary.unseen) / class_counts[class_id]
        )
    row, duplicate_row = model.score(
        create_df(spread_spark, DOCUMENTS_SCHEMA, [(0, " ".join(words))] * 2)
    ).collect()
    assert row == duplicate_row and (row.n_tokens, row.pseudo_log_likelihood) == (
        201,
        pytest.approx(expected, rel=1e-5),
    )


def test_held_out_text_scores_better_than_shuffled_text(spark, model):
    generator = TextGenerator()
    generator.seed(1)
    ordered = make_predictable_text(generator, 100)
    shuffled = " ".join(generator.sample(ordered.split(), 300))
    ordered_score, shuffled_score = sorted(
        model.score(documents(spark, [ordered, shuffled])).collect()
    )
    assert ordered_score.pseudo_perplexity < 3 and shuffled_score.pseudo_perplexity > 24
    assert ordered_score.context_gain > 2 > 0 > shuffled_score.context_gain


def test_scores_edge_case_rows_independently(spark):
    df = make_edge_case_documents(spark, make_predictable_text(TextGenerator(), 60_000))
    scores = collect_sorted_rows(train_masked_model(df).score(df))
    assert scores[:3] == [(doc_id, 0, 0.0, None, None) for doc_id in range(3)]
    assert [row[:2] for row in scores[3:]] == [
        (3, 1),
        (3, 1),
        (4, 2),
        (4, 2),
        (5, 180_000),
        (None, 1),
    ]
    assert scores[3] == pytest.approx(scores[4]) and all(
        np.isfinite(row[2]) and row[2] < 0 for row in scores[3:]
    )


def test_empty_input_trains_uniform_model(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    untrained_model = train_masked_model(empty_df)
    assert untrained_model.score(empty_df).collect() == []
    assert untrained_model.score(
        documents(spark, ["any words"])
    ).first().pseudo_perplexity == pytest.approx(SLOTS, rel=1e-3)


def test_sample_has_positive_median_context_gain(spark, sample):
    gains = [row.context_gain for row in pseudo_likelihoods(spark, sample).collect()]
    assert (
        len(gains) == 1_000
        and np.median([gain for gain in gains if gain is not None]) > 0.1
    )
