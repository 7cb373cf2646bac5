"""Train the paragraph classifier on augmented notices, using corpus text as the unknown class."""

import random
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, octet_length, pmod, split, xxhash64

from orderlake.llm.documents import sanitize_text
from orderlake.llm.licences.features import vectorize_ngrams, hash_ngrams
from orderlake.llm.licences.notices import HARD_NEGATIVES, LICENCE_NAMES, NOTICES
from orderlake.llm.licences.scanner import UNKNOWN, LicenceScanner
from orderlake.llm.linear import LinearModel, SparseRows, log_softmax, minimise
from orderlake.llm.words import HashIndex, to_string_array

_VARIANTS_PER_NOTICE = 24
_MAX_BACKGROUND_LENGTH = 2_000
_WORD_DROPOUT_RATE = 0.08


def train_licence_scanner(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    sample_size: int = 2_000,
    seed: int = 0,
) -> LicenceScanner:
    """Fit a logistic regression on word 1- to 3-grams that classifies text as a family in ``notices`` or as unknown.

    Each notice is augmented with word dropout and appended background text. The unknown class is trained on hard
    negatives and up to ``sample_size`` lines sampled from the documents, excluding lines that resemble a notice.
    Probabilities are calibrated on separately generated variants and a held-out third of the lines. Null texts and
    empty input only reduce the number of sampled lines.
    """
    families = [UNKNOWN, *notices]
    labelled_notices = [
        (text, label)
        for label, family in enumerate(notices, start=1)
        for text in notices[family]
    ]
    texts = to_string_array(text for text, _ in labelled_notices)
    vocabulary = HashIndex(
        np.append(
            hash_ngrams(texts)[0], hash_ngrams(to_string_array(HARD_NEGATIVES))[0]
        )
    )

    templates = np.zeros((len(labelled_notices), len(vocabulary)))
    bigrams, text_indices = hash_ngrams(texts, widths=(2,))
    templates[text_indices, vocabulary.find(bigrams)[1]] = 1
    templates /= np.maximum(templates.sum(axis=1, keepdims=True), 1)

    lines = _sample_lines(documents, sample_size, seed)
    overlap_matrix = LinearModel(templates, np.zeros(len(labelled_notices))).logits(
        vectorize_ngrams(to_string_array(lines), vocabulary)
    )
    lines = [
        line for line, overlaps in zip(lines, overlap_matrix) if overlaps.max() < 0.5
    ]

    def build_dataset(
        background: list[str], rng: random.Random
    ) -> tuple[SparseRows, np.ndarray]:
        paragraphs, labels = zip(*_augment_examples(labelled_notices, background, rng))
        return (
            vectorize_ngrams(to_string_array(paragraphs), vocabulary),
            np.eye(len(families))[list(labels)],
        )

    n_holdout = len(lines) // 3
    base_model = LinearModel.fit(
        *build_dataset(lines[n_holdout:], random.Random(seed)),
        len(vocabulary),
        penalty=1,
        steps=50,
    )
    classifier = _calibrate_model(
        base_model, *build_dataset(lines[:n_holdout], random.Random(seed + 1))
    )
    labels = np.array([label for _, label in labelled_notices])
    distinctive_weights = _distinctive_feature_weights(
        texts, labels, templates > 0, vocabulary
    )
    return LicenceScanner(
        families, vocabulary, classifier, templates, distinctive_weights, labels
    )


def _distinctive_feature_weights(
    texts: pa.Array, labels: np.ndarray, bigram_mask: np.ndarray, vocabulary: HashIndex
) -> np.ndarray:
    """Weight each template's family-exclusive n-grams: 1 per licence name if any, else 1 split across its bigrams."""
    features = vectorize_ngrams(texts, vocabulary)
    is_present = np.zeros_like(bigram_mask)
    is_present[features.rows, features.features] = True
    is_exclusive = is_present & ~((labels[:, None] != labels) @ is_present)

    name_hashes = np.concatenate(
        [
            hash_ngrams(to_string_array([name]), widths=(name.count("-") + 1,))[0]
            for name in LICENCE_NAMES
        ]
    )
    is_name = is_exclusive & np.isin(vocabulary.hashes, name_hashes)
    is_exclusive &= bigram_mask
    is_exclusive[
        :, vectorize_ngrams(to_string_array(HARD_NEGATIVES), vocabulary).features
    ] = False
    return np.where(
        is_name.any(axis=1, keepdims=True),
        is_name,
        is_exclusive / np.maximum(is_exclusive.sum(axis=1, keepdims=True), 1),
    )


def _sample_lines(documents: DataFrame, size: int, seed: int) -> list[str]:
    """Sample up to ``size`` lines of bounded length, at most one per document."""
    sample_hash = xxhash64(lit(seed), "doc_id", octet_length("text")).alias("lot")
    doc_lines = documents.select(
        sample_hash, split(sanitize_text(), "\n").alias("lines")
    )
    lines = doc_lines.select(
        "lot", get("lines", pmod("lot", F.size("lines")).cast("int")).alias("line")
    )
    sampled = (
        lines.filter(octet_length("line").between(1, _MAX_BACKGROUND_LENGTH))
        .orderBy("lot", "line")
        .limit(size)
    )
    return [
        row.line
        for row in sampled.select("line").distinct().orderBy(xxhash64("line")).collect()
    ]


def _augment_examples(
    labelled_notices: list[tuple[str, int]], background: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    yield from ((line, 0) for line in background)
    for text, label in [
        *labelled_notices,
        *((sentence, 0) for sentence in ["", *HARD_NEGATIVES]),
    ]:
        for _ in range(_VARIANTS_PER_NOTICE):
            words = [
                word for word in text.split() if rng.random() >= _WORD_DROPOUT_RATE
            ]
            suffix = rng.choice(background) if background and rng.random() < 0.5 else ""
            yield " ".join([*words, suffix]), label


def _calibrate_model(
    model: LinearModel, examples: SparseRows, targets: np.ndarray
) -> LinearModel:
    """Calibrate the model on held-out examples using temperature scaling and a bias offset for the unknown class."""
    logits = model.logits(examples)
    is_unknown = np.arange(targets.shape[1]) == 0

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(
            (1 + parameters[0]) * logits + parameters[1] * is_unknown
        )
        errors = np.exp(log_probs) - targets
        gradient = np.array([np.sum(errors * logits), errors[:, 0].sum()])
        return (
            parameters @ parameters / 2 - np.sum(targets * log_probs),
            gradient + parameters,
        )

    scale_delta, offset = minimise(loss_and_gradient, np.zeros(2), steps=50)
    return LinearModel(
        (1 + scale_delta) * model.weights,
        (1 + scale_delta) * model.bias + offset * is_unknown,
    )
