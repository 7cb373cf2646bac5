"""Train and apply the toxicity classifier.

1. Mine lexicons from known labels, if any, and add them to the built-in labelling functions to cover other languages.
2. Apply all labelling functions to all documents and fit the label model on the counts of each vote combination.
3. Fit a logistic regression on words and stems to the label model's posteriors, generalising beyond the lexicons.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    desc,
    least,
    lit,
    log,
    xxhash64,
)

from orderlake.llm.documents import doc_id, select_texts_by_id, sanitize_text
from orderlake.llm.linear import LinearModel, SparseRows, log_softmax
from orderlake.llm.tasks import (
    Batches,
    Columns,
    map_columns,
    make_text_udf,
    text_slices,
)
from orderlake.llm.toxicity.label_model import LabelModel
from orderlake.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    Terms,
    LabellingFunctions,
    hash_lexicon,
)
from orderlake.llm.words import HashIndex, Words, window_hashes, within_text_mask
from orderlake.operators.joins import broadcast_if_small
from orderlake.sources.scratch import materialize

THRESHOLD = 0.7

# Kept low so that a type of abuse with only one or two known terms isn't outweighed by the other lexicons abstaining.
_MINED_LEXICONS = 4
_MINING_PASSES = 3
_MIN_DOCUMENTS = 3
_MIN_TOXIC_SHARE = 0.7
_FALSE_DISCOVERY_RATE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and its ``vocabulary``. The labelling functions and label model are kept for inspection."""

    voters: LabellingFunctions
    label_model: LabelModel
    vocabulary: HashIndex
    classifier: LinearModel

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 at or above the threshold.

        The score depends only on the row's full text. Every row is scored, including duplicates and rows with a null
        id. A null or empty text gets the same score as any text with no vocabulary terms.
        """
        scored_df = documents.select(
            "doc_id", self._score(documents.sparkSession).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, keeping all columns. Does not shuffle."""
        return documents.filter(self._score(documents.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        vocabulary = self.vocabulary
        classifier = self.classifier

        def score_texts(texts: pa.Array) -> Columns:
            return [
                np.exp(
                    log_softmax(
                        classifier.logits(_extract_features(texts, vocabulary))
                    )[:, 1]
                )
            ]

        return make_text_udf(spark, score_texts, "score double")(sanitize_text())[
            "score"
        ]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train from labelling functions and ``labels`` (``doc_id``, ``toxic``), which may cover any subset of documents.

    The label model is fitted on all documents. Lexicon mining and classifier training use at most ``sample_size``
    documents, with up to half of that labelled, and each step keeps at most ``max_terms`` terms. The sample is
    deduplicated so that benign words in a frequently copied insult are not learnt as toxic.

    Null labels are ignored, and conflicting labels for a document are averaged. Rows with a null id are ignored,
    and for duplicate ids the lexicographically greatest text is used. With no documents, every text scores 0.5.
    """
    spark = documents.sparkSession
    texts = select_texts_by_id(documents)
    labels = (
        texts.limit(0).select("doc_id", lit(0).alias("toxic"))
        if labels is None
        else labels
    )
    labels = labels.select(doc_id(), F.col("toxic").cast("double")).dropna()
    known_labels_df = materialize(
        labels.groupBy("doc_id").agg(avg("toxic").alias("label"))
    )
    texts = texts.join(broadcast_if_small(known_labels_df), "doc_id", "left")
    sample_df = _sample_documents(texts, sample_size)

    mined_terms = _mine_terms(sample_df.dropna(subset="label"), max_terms)
    lexicons = {name: hash_lexicon(words) for name, words in lexicons.items()}
    lexicons |= {
        f"mined_{i}": mined_terms[i::_MINED_LEXICONS]
        for i in range(min(_MINED_LEXICONS, len(mined_terms)))
    }
    lfs = LabellingFunctions(lexicons, patterns)
    label_model = _fit_label_model(texts, lfs)

    posterior_udf = make_text_udf(
        spark,
        lambda texts: [label_model.posterior(lfs.votes(Terms(texts)))],
        "p double",
    )
    targets_df = materialize(
        sample_df.select(
            "doc_id", coalesce("label", posterior_udf("text")["p"]).alias("label")
        )
    )
    train_df = sample_df.drop("label").join(broadcast(targets_df), "doc_id")
    vocabulary = HashIndex(
        np.append(lfs.terms.hashes, _find_discriminative_terms(train_df, max_terms))
    )
    return ToxicityModel(
        lfs, label_model, vocabulary, _fit_classifier(train_df, vocabulary)
    )


def _sample_documents(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` documents by id hash, then remove near-duplicates that share a label."""

    def sample_ids(df: DataFrame) -> DataFrame:
        return (
            df.select("doc_id")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(sample_size // 2)
        )

    ids_df = materialize(
        sample_ids(texts.filter("label IS NOT NULL")).union(
            sample_ids(texts.filter("label IS NULL"))
        )
    )
    fingerprint = make_text_udf(texts.sparkSession, _min_shingle_hashes, "hash bigint")(
        "text"
    )["hash"]
    fingerprint = coalesce(fingerprint, xxhash64("text"))
    sample_df = materialize(
        texts.join(broadcast(ids_df), "doc_id").withColumn("likeness", fingerprint)
    )
    deduped_ids_df = (
        sample_df.groupBy("likeness", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample_df.join(broadcast(materialize(deduped_ids_df)), "doc_id").drop(
        "likeness"
    )


def _min_shingle_hashes(texts: pa.Array, width: int = 5) -> Columns:
    """Return each text's MinHash, which near-duplicates usually share, or null if the text has no shingles."""
    words = Words.lower_case(texts)
    text_indices = words.owners()
    starts = np.flatnonzero(within_text_mask(text_indices, width))
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        text_indices[starts],
        window_hashes(words.hashes(), width).view(np.int64)[starts],
    )
    return [pa.array(min_hashes, mask=words.counts < width)]


def _mine_terms(labelled_df: DataFrame, max_terms: int) -> np.ndarray:
    """Mine discriminative terms in several passes, each excluding toxic texts that contain a previously mined term.

    Excluding common abuse makes it possible to detect terms for rarer types, such as abuse in a low-resource language.
    """
    mined_terms = np.empty(0, np.uint64)
    for _ in range(_MINING_PASSES):
        new_terms = _find_discriminative_terms(
            labelled_df, max_terms - len(mined_terms), mined_terms
        )
        mined_terms = np.append(mined_terms, new_terms)
        if not new_terms.size or len(mined_terms) == max_terms:
            break
    return mined_terms


def _find_discriminative_terms(
    df: DataFrame, max_terms: int, known: Sequence[int] = ()
) -> np.ndarray:
    """Return the hashes of terms significantly concentrated in toxic texts, most significant first.

    Each term is scored by the Chernoff exponent of its toxic rate against the base rate across all terms. The cutoff
    is set by the Benjamini-Hochberg procedure. Toxic texts containing a ``known`` term are excluded.
    """
    count_terms = partial(_count_terms, HashIndex(known))
    partial_counts_df = map_columns(
        df.select("text", "label"),
        count_terms,
        "term bigint, texts bigint, toxic double",
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts_df = materialize(counts_df.filter(F.col("texts") >= _MIN_DOCUMENTS))
    n_terms, base_rate = counts_df.agg(
        count("*"), F.sum("toxic") / F.sum("texts")
    ).first()
    if not n_terms or not 0 < base_rate < 1:
        return np.empty(0, np.uint64)

    rate = least(F.col("toxic") / F.col("texts"), lit(1 - 1e-9))
    evidence = F.col("texts") * (
        rate * log(rate / base_rate) + (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    candidates_df = counts_df.filter(rate >= max(_MIN_TOXIC_SHARE, base_rate)).select(
        "term", evidence.alias("evidence")
    )
    top_terms = (
        candidates_df.orderBy(desc("evidence"), "term").limit(max_terms).toArrow()
    )
    thresholds = math.log(n_terms / _FALSE_DISCOVERY_RATE) - np.log(
        np.arange(1, len(top_terms) + 1)
    )
    n_accepted = (
        np.flatnonzero(top_terms["evidence"].to_numpy() >= thresholds).max(initial=-1)
        + 1
    )
    return top_terms["term"].to_numpy()[:n_accepted].view(np.uint64)


def _count_terms(known: HashIndex, batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        terms = Terms(batch["text"])
        labels = batch["label"].to_numpy()
        has_known_term = (
            np.bincount(terms.owners[known.find(terms.hashes)[0]], minlength=len(batch))
            > 0
        )
        keep_mask = ~(has_known_term & (labels >= 0.5))[terms.owners]
        encoded = pa.array(terms.hashes[keep_mask].view(np.int64)).dictionary_encode()
        matrix = SparseRows.of(
            len(batch), terms.owners[keep_mask], encoded.indices.to_numpy()
        )
        yield encoded.dictionary, np.bincount(matrix.features), np.bincount(
            matrix.features, labels[matrix.rows]
        )


def _fit_label_model(texts: DataFrame, lfs: LabellingFunctions) -> LabelModel:
    votes_udf = make_text_udf(
        texts.sparkSession, lambda texts: [lfs.votes(Terms(texts))], "votes bigint"
    )
    votes_df = texts.select(
        votes_udf("text")["votes"].alias("votes"), F.round("label").alias("label")
    )
    votes, labels, counts = (
        col.to_numpy()
        for col in votes_df.groupBy("votes", "label").count().toArrow().columns
    )
    return LabelModel.fit(votes, labels, counts, len(lfs.names))


def _fit_classifier(train_df: DataFrame, vocabulary: HashIndex) -> LinearModel:
    def featurize(texts: pa.Array) -> Columns:
        matrix = _extract_features(texts, vocabulary)
        return [pa.ListArray.from_arrays(matrix.bounds(), matrix.features)]

    features = make_text_udf(train_df.sparkSession, featurize, "features array<int>")(
        "text"
    )["features"]
    table = (
        train_df.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_ids = table["features"].combine_chunks()
    labels = table["label"].to_numpy()
    examples = SparseRows(
        len(table),
        pc.list_parent_indices(feature_ids).to_numpy(),
        feature_ids.flatten().to_numpy(),
    )
    return LinearModel.fit(
        examples, np.column_stack([1 - labels, labels]), len(vocabulary), penalty=0.05
    )


def _extract_features(texts: pa.Array, vocabulary: HashIndex) -> SparseRows:
    terms = Terms(texts)
    positions, feature_ids = vocabulary.find(terms.hashes)
    return SparseRows.of(len(texts), terms.owners[positions], feature_ids)
