"""Detect licence notices with the paragraph classifier and confirm them against known templates."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    when,
)

from orderlake.llm.documents import select_texts_by_id
from orderlake.llm.licences.features import (
    code_point_spans,
    vectorize_ngrams,
    split_paragraphs,
)
from orderlake.llm.licences.notices import LICENCE_CATEGORIES
from orderlake.llm.linear import LinearModel, SparseRows, log_softmax
from orderlake.llm.tasks import Batches, Columns, map_columns, text_slices
from orderlake.llm.words import HashIndex

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenceScanner:
    """A calibrated classifier over ``families``, the first of which is :data:`UNKNOWN`.

    Row i of ``templates`` holds equal weights, summing to 1, for the bigrams of a template of family ``kinds[i]``.
    Row i of ``marks`` holds weights for the n-grams that distinguish that template from all other families.
    """

    families: list[str]
    vocabulary: HashIndex
    classifier: LinearModel
    templates: np.ndarray
    marks: np.ndarray
    kinds: np.ndarray

    def scan(self, documents: DataFrame, min_overlap: float = 0.6) -> DataFrame:
        """Return one row per detected family for each paragraph whose probability of being a notice exceeds 0.5.

        Each row has ``doc_id``, the paragraph's code point span ``start:stop``, the ``family`` and its
        ``probability``. ``overlap`` is the fraction of a template's bigrams found in the paragraph, maximised over
        the family's templates. The row is ``confirmed`` if the overlap is at least ``min_overlap``.

        A paragraph is assigned its most likely family, plus any other family with a template whose licence name or
        majority of distinctive bigrams it contains. Only the matching templates count towards the overlap of these
        additional families. Probabilities sum to 1 per paragraph, so rely on ``confirmed`` when several families match.

        Null and empty texts have no paragraphs, and long texts are not truncated. Rows with a null id are dropped,
        and duplicate ids resolve to the maximum text. Other columns are ignored; empty input returns no rows.
        """

        def classify_partition(batches: Batches) -> Iterator[Columns]:
            for batch in text_slices(batches):
                paragraphs, text_indices = split_paragraphs(batch["text"])
                features = vectorize_ngrams(paragraphs, self.vocabulary)
                probs = np.exp(log_softmax(self.classifier.logits(features)))
                notices = list(self._notices(features, probs))
                if not notices:
                    continue
                match_indices, labels, overlaps = map(np.array, zip(*notices))
                starts, stops = code_point_spans(paragraphs, text_indices)
                locations = (
                    batch["doc_id"].take(text_indices[match_indices]),
                    starts[match_indices],
                    stops[match_indices],
                )
                family_names = [self.families[label] for label in labels]
                yield *locations, family_names, probs[match_indices, labels], overlaps

        schema = "doc_id bigint, start bigint, stop bigint, family string, probability double, overlap double"
        candidates = map_columns(
            select_texts_by_id(documents), classify_partition, schema
        )
        return candidates.withColumn("confirmed", col("overlap") >= min_overlap)

    def _notices(
        self, features: SparseRows, probs: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the paragraph index, family label and overlap of each detected notice."""
        bounds = features.bounds()
        for paragraph_index in np.flatnonzero(probs[:, 0] < 0.5):
            feature_indices = features.features[
                bounds[paragraph_index] : bounds[paragraph_index + 1]
            ]
            overlaps = self.templates[:, feature_indices].sum(axis=1)
            top_label = 1 + probs[paragraph_index, 1:].argmax()
            is_match = (self.kinds == top_label) | (
                self.marks[:, feature_indices].sum(axis=1).round(9) > 0.5
            )
            for label in np.unique(self.kinds[is_match]):
                yield paragraph_index, label, round(
                    overlaps[is_match & (self.kinds == label)].max(), 9
                )


def summarise_licences(
    documents: DataFrame,
    notices: DataFrame,
    categories: Mapping[str, Sequence[str]] = LICENCE_CATEGORIES,
) -> DataFrame:
    """Return each document's sorted confirmed ``families``, their most restrictive ``terms``, and notice counts.

    ``terms`` is :data:`UNKNOWN` if no notice is confirmed. Use ``n_unconfirmed`` to find documents worth reviewing.
    """
    summary = notices.groupBy("doc_id").agg(
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "families"
        ),
        count_if("confirmed").alias("n_confirmed"),
        count_if(~col("confirmed")).alias("n_unconfirmed"),
    )
    ranked_terms = [
        when(arrays_overlap("families", lit(list(families))), category)
        for category, families in reversed(categories.items())
    ]
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(summary, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            coalesce("families", array()).alias("families"),
            coalesce(*ranked_terms, lit(UNKNOWN)).alias("terms"),
            "n_confirmed",
            "n_unconfirmed",
        )
    )
