"""Distributed training and scoring for the masked language model.

P(token | context) = P(class | context) * P(token | class), where the context covers both sides of the token. The first
factor comes from the network and the second from corpus counts, so each conditional is normalised exactly without a
softmax over the whole vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    rint,
    try_divide,
    xxhash64,
    zeroifnull,
)

from orderlake.llm.documents import sanitize_text
from orderlake.llm.lm_scoring.network import Adam, Shape, WindowNetwork
from orderlake.llm.lm_scoring.vocabulary import (
    SLOTS,
    Vocabulary,
    count_words,
    hash_words,
)
from orderlake.llm.tasks import (
    Batches,
    Columns,
    map_columns,
    make_text_udf,
    text_slices,
)
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

_TOKENS_PER_STEP = 2_048
_SCORE_SUMS_SCHEMA = "n bigint, masked double, gain double, others array<bigint>"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. Word ``counts`` stay distributed; the rest is broadcast, at 16 bytes per slot."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each full text by masking one token at a time and summing the masked tokens' log-probabilities.

        Returns ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` in nats, ``pseudo_perplexity``, and
        ``context_gain``: the improvement over a unigram model in nats per token, which is low for incoherent text.
        A text that is null or has no words gets a log-likelihood of 0 and null perplexity and gain. Every row is
        scored, including duplicates and rows with a null id. Other columns are ignored; empty input returns no rows.
        """
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast((self.vocabulary, self.network))
        score_udf = make_text_udf(
            spark,
            lambda texts: _compute_score_sums(texts, *broadcast_model.value),
            _SCORE_SUMS_SCHEMA,
        )
        scored = documents.select(
            "doc_id", score_udf(sanitize_text()).alias("sums")
        ).select("doc_id", "sums.*")
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        log_likelihood = col("masked") + zeroifnull("credit")
        return scored.join(self._credits(scored), "row", "left").select(
            "doc_id",
            col("n").alias("n_tokens"),
            log_likelihood.alias("pseudo_log_likelihood"),
            exp(-try_divide(log_likelihood, "n")).alias("pseudo_perplexity"),
            try_divide("gain", "n").alias("context_gain"),
        )

    def _credits(self, scored: DataFrame) -> DataFrame:
        """Compute the log-likelihood correction per ``row`` for words that were scored as unseen but have a count.

        Corrections are summed in fixed point (units of 2^-24 nats), so identical texts get identical scores
        regardless of aggregation order.
        """
        correction = (
            rint(log(col("count") / self.vocabulary.unseen) * 2**24)
            .cast("bigint")
            .alias("credit")
        )
        oov_words = scored.select("row", explode("others").alias("word"))
        matched = lookup(
            oov_words, self.counts.select("word", correction), "word", "inner"
        )
        return matched.groupBy("row").agg((F.sum("credit") / 2**24).alias("credit"))


def train_masked_model(
    documents: DataFrame,
    shape: Shape = Shape(),
    *,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    learning_rate: float = 0.01,
    slots: int = SLOTS,
    seed: int = 0,
) -> MaskedModel:
    """Count all words, then train the network on every token of every text, once per epoch.

    Each epoch is split into ``rounds_per_epoch`` rounds of local SGD: every task trains on its own partition, and the
    parameters are then averaged in a shuffle, weighted by token count. Task retries are deterministic, but a different
    partitioning gives a slightly different model. Null texts contribute nothing, duplicate rows count once per
    occurrence, and empty input gives a uniform model.

    Word counts are exact for any number of ``slots``. More slots reduce the number of words shuffled during scoring.
    """
    texts = documents.select(
        xxhash64("doc_id", octet_length("text")).alias("lot"), sanitize_text()
    )
    counts = count_words(texts)
    vocabulary = Vocabulary.of(counts, slots)
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    network = WindowNetwork.untrained(shape, vocabulary.log_class_shares, seed)
    for round_index in range(epochs * rounds_per_epoch):
        decayed_rate = learning_rate * (1 - round_index / (epochs * rounds_per_epoch))
        shard = texts.filter(
            pmod("lot", lit(rounds_per_epoch)) == round_index % rounds_per_epoch
        ).select("text")
        network = _train_and_average(
            shard, broadcast_vocabulary, network, decayed_rate, seed + round_index
        )
    return MaskedModel(counts, vocabulary, network)


def _compute_score_sums(
    texts: pa.Array, vocabulary: Vocabulary, network: WindowNetwork
) -> Columns:
    """Return each text's score sums and its list of out-of-vocabulary (OOV) words, which are scored as unseen."""
    words, text_indices = hash_words(texts)
    tokens = vocabulary.tokens(words)
    contexts = network.shape.contexts(vocabulary.inputs[tokens], text_indices)
    classes = vocabulary.classes[tokens]
    class_log_probs = np.empty(len(tokens))
    for minibatch in _steps(len(tokens)):
        class_log_probs[minibatch] = network.log_probabilities(
            contexts[minibatch], classes[minibatch]
        )
    log_probs = class_log_probs + vocabulary.log_in_class[tokens]
    gain = class_log_probs - vocabulary.log_class_shares[classes]
    oov_indices = np.flatnonzero(tokens >= len(vocabulary.residents))
    oov_words = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[oov_indices], np.arange(len(texts) + 1)),
        words[oov_indices],
    )
    return [
        *(
            np.bincount(text_indices, values, len(texts))
            for values in (None, log_probs, gain)
        ),
        oov_words,
    ]


def _train_and_average(
    texts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    initial_network: WindowNetwork,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    def train_partition(batches: Batches) -> Iterator[Columns]:
        network = WindowNetwork(initial_network.shape, initial_network.parameters)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        optimiser = Adam(network.parameters, learning_rate)
        for batch in text_slices(batches):
            words, text_indices = hash_words(batch["text"])
            tokens = vocabulary.value.tokens(words)
            permutation = rng.permutation(len(words))
            contexts = network.shape.contexts(
                vocabulary.value.inputs[tokens], text_indices
            ).take(permutation, axis=0)
            classes = vocabulary.value.classes[tokens][permutation]
            for minibatch in _steps(len(tokens)):
                optimiser.step(
                    network.gradient(contexts[minibatch], classes[minibatch])
                )
            n_tokens += len(tokens)
        if n_tokens:
            yield [n_tokens], [network.parameters]

    local_models = map_columns(
        texts, train_partition, "tokens double, parameters array<float>"
    )
    parameters = local_models.select(
        "tokens", posexplode("parameters").alias("index", "value")
    )
    weighted_mean = (F.sum(col("value") * col("tokens")) / F.sum("tokens")).alias(
        "value"
    )
    averaged = parameters.groupBy("index").agg(weighted_mean).toArrow().sort_by("index")
    return (
        WindowNetwork(initial_network.shape, averaged["value"].to_numpy())
        if len(averaged)
        else initial_network
    )


def _steps(n_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _TOKENS_PER_STEP)
        for start in range(0, n_tokens, _TOKENS_PER_STEP)
    )
