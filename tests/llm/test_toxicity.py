"""Tests for the weakly supervised toxicity classifier. The insults and the non-English language are synthetic."""

import numpy as np
import pytest

from orderlake.llm.queries import read_table, toxicity_scores
from orderlake.llm.toxicity import train_toxicity
from orderlake.llm.toxicity.label_model import LabelModel
from orderlake.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    Terms,
    LabellingFunctions,
    hash_lexicon,
)
from orderlake.llm.words import to_string_array
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
)
from tests.support.frames import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "moron", "pathetic", "stupid", "scum", "trash", "crap", "zorgling"]


def make_toxic_corpus(insults, size=400):
    """Generate a corpus in which every fifth text contains three of the given insults."""
    generator = TextGenerator()
    return [
        " ".join(
            generator.words(40) + (generator.sample(insults, 3) if n % 5 == 0 else [])
        )
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(documents(spark, make_toxic_corpus(INSULTS)))


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(50_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.01, 0.02, 0.05, 0.02, 0.1]
    )
    fired = rng.random(rates.shape) < rates
    fired = np.column_stack([fired, fired[:, 4] & (rng.random(len(toxic)) < 0.6)])
    votes, counts = np.unique(fired @ 2 ** np.arange(6), return_counts=True)

    label_model = LabelModel.fit(votes, np.full(len(votes), np.nan), counts, 6)
    assert label_model.prior == pytest.approx(0.2, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        [toxic[column].mean() for column in fired.T], abs=0.02
    )
    assert label_model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert (
        label_model.correlations[4, 5] > 0.6
        and abs(label_model.correlations[0, 1]) < 0.03
    )
    parent_only, parent_and_child = label_model.posterior(
        np.array([0b010000, 0b110000])
    )
    assert parent_and_child == pytest.approx(parent_only, abs=0.02)


def test_each_labelling_function_type_fires_only_on_its_example():
    labelling_functions = LabellingFunctions(
        {name: hash_lexicon(words) for name, words in LEXICONS.items()}, PATTERNS
    )
    examples = {
        "name_calling": "What an IDIOT.",
        "personal_attack": "you're such a bore",
        "dismissal": "Oh, shut up",
        "masked_swearing": "s**t happens",
        "shouting": "GO AWAY RIGHT NOW!",
    }
    votes = labelling_functions.votes(
        Terms(to_string_array([*examples.values(), "an idiom", None]))
    )
    assert votes.tolist() == [
        *(1 << labelling_functions.names.index(name) for name in examples),
        0,
        0,
    ]


def test_classifier_learns_out_of_lexicon_word_without_labels(spark, model):
    texts = ["you stupid moron, such trash", "zorgling", TextGenerator().text(30)]
    (
        (_, toxic_score, toxic_pred),
        (_, out_of_lexicon_score, _),
        (_, clean_score, clean_pred),
    ) = collect_sorted_rows(model.score(documents(spark, texts)))
    assert (toxic_pred, clean_pred) == (1, 0)
    assert toxic_score > out_of_lexicon_score > 5 * clean_score


def test_few_labels_generalize_to_unseen_inflections_in_unknown_language(spark):
    insults = [
        stem + suffix
        for stem in ("grumpf", "blargh", "snivl")
        for suffix in ("a", "en", "os", "ique")
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(150)] + [(200, None), (None, 1), (1, 0)],
    )
    trained_model = train_toxicity(
        documents(spark, make_toxic_corpus(insults)), labels_df
    )
    unseen_texts = make_toxic_corpus(
        [
            stem + suffix
            for stem in ("grumpf", "blargh", "snivl")
            for suffix in ("ung", "ito")
        ],
        50,
    )
    scores_df = trained_model.score(documents(spark, unseen_texts))
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == [
        (n, n % 5 == 0) for n in range(50)
    ]


def test_repeated_stem_requires_distinct_nearby_word_in_same_text():
    def count_terms(*texts):
        return len(Terms(to_string_array(texts)).hashes)

    baseline = count_terms("grumpfa", "grumpfen")
    assert count_terms("grumpfa grumpfa") == baseline
    assert count_terms(f"grumpfa {'a ' * 49}Grumpfen") == baseline + 49 + 2
    assert count_terms(f"grumpfa {'a ' * 50}grumpfen") == baseline + 50


def test_learns_rare_language_from_four_labels_despite_language_imbalance(spark):
    generator = TextGenerator()
    inflections = [
        f"grumpf{vowel}{suffix}" for vowel in "aeiou" for suffix in "klmnrst"
    ]
    rare_texts = [
        " ".join(generator.words(40) + generator.sample(inflections, 3))
        for _ in range(420)
    ][-12:]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0 or n >= 400)) for n in range(404)]
    )
    docs_df = documents(spark, [*make_toxic_corpus(INSULTS), *rare_texts])
    flagged_df = (
        train_toxicity(docs_df, labels_df).score(docs_df).filter("predicted = 1")
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n in range(412) if n % 5 == 0 or n >= 400
    ]


def test_scores_every_edge_case_row_without_truncating_long_text(spark, model):
    long_text = TextGenerator().text(300_000)
    docs_df = make_edge_case_documents(
        spark, long_text, f"{long_text} pathetic idiot scum"
    )
    scores = collect_sorted_rows(model.score(docs_df))
    assert [doc_id for doc_id, _, _ in scores] == [0, 1, 2, 3, 3, 4, 4, 5, 6, None]
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [6]
    assert 0 < scores[0][1] == scores[1][1] < 0.1
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 9


def test_training_handles_edge_case_and_empty_tables(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    edge_case_df = make_edge_case_documents(spark)
    empty_model = train_toxicity(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert empty_model.score(empty_df).collect() == []
    assert set(
        collect_sorted_rows(empty_model.score(edge_case_df), "score", "predicted")
    ) == {(0.5, 0)}
    assert (
        train_toxicity(edge_case_df, create_df(spark, LABELS_SCHEMA, [(3, 1), (3, 0)]))
        .score(edge_case_df)
        .count()
        == 8
    )


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = (
        toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
    )
    toxic, predicted = np.array(
        collect_sorted_rows(scored_df, "toxic", "predicted"), bool
    ).T
    assert toxic[predicted].mean() > 0.97 and predicted[toxic].mean() > 0.85
