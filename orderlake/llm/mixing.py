"""Temperature sampling: weight sources by token share, then sample shuffled blocks up to a token budget.

A source's weight is its token share raised to a common exponent and normalised. An exponent of 1 preserves the corpus
distribution, and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlake.llm.documents import (
    doc_id,
    select_texts_by_id,
    deduplicate_by_id,
    sanitize_text,
)
from orderlake.llm.tokenizing import Encoder
from orderlake.operators.joins import lookup
from orderlake.operators.running import (
    with_range_slices,
    sum_before,
    with_window_functions,
)
from orderlake.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """A source mixture. ``weights`` holds the ``tokens``, ``weight`` and ``quota`` of the ``budget`` per ``source``."""

    exponent: float
    budget: int
    weights: DataFrame


def measure(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``n_tokens`` for each document, including one end-of-document token.

    A null or empty text therefore has one token. Long texts are not truncated, and a null source is its own source.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum row. Other columns are ignored.
    """
    deduplicated = deduplicate_by_id(
        documents.select(doc_id(), sanitize_text(), "source")
    )
    n_tokens = encoder.count_tokens(deduplicated.sparkSession, col("text")) + 1
    return materialize(
        deduplicated.select("doc_id", "source", n_tokens.alias("n_tokens"))
    )


def build_temperature_mixture(
    doc_sizes: DataFrame,
    *,
    entropy: float = 0.95,
    most_epochs: float = 4.0,
    budget: int | None = None,
) -> Mixture:
    """Build the mixture closest to the corpus whose weights reach ``entropy`` times the entropy of uniform weights.

    If any source would exceed ``most_epochs`` epochs, the exponent is increased until none does. The budget defaults
    to the corpus size; a budget that no exponent can meet raises ``ValueError``. Empty input gives no weights.

    The search only needs a histogram of source sizes, which has fewer than sqrt(2n) rows for n tokens.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens, counts = (column.to_numpy() for column in histogram.columns)
    total = int(tokens @ counts)
    budget = total if budget is None else budget
    if total and not 0 <= budget <= most_epochs * total:
        raise ValueError(
            f"{budget} tokens can't be drawn in {most_epochs} epochs of {total}."
        )

    exponent = (
        choose_exponent(tokens, counts, entropy, most_epochs, budget) if total else 1.0
    )
    weight = F.pow("tokens", exponent) / float(tokens**exponent @ counts)
    weights = sources.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )
    return Mixture(exponent, budget, weights)


def choose_exponent(
    tokens: np.ndarray,
    counts: np.ndarray,
    entropy: float,
    most_epochs: float,
    budget: int,
) -> float:
    """Find the exponent for ``counts[i]`` sources of ``tokens[i]`` tokens each.

    Both the entropy and the maximum number of epochs decrease as the exponent increases.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        return (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
            >= entropy * np.log(counts.sum()) - 1e-12
        )

    def exceeds_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / tokens).max() > most_epochs

    return max(_bisect(meets_entropy_target), _bisect(exceeds_max_epochs))


def sample_documents(
    doc_sizes: DataFrame, mixture: Mixture, *, block_tokens: int = 65_536, seed: int = 0
) -> DataFrame:
    """Return a document's ``doc_sizes`` row each time it is sampled, with ``epoch``, ``block`` and ``progress``.

    Each source's documents are hash-bucketed into blocks of about ``block_tokens`` tokens. Blocks are reshuffled every
    epoch and read until the source's quota is met to within half a document, so sample counts within a source differ
    by at most one. ``progress`` is the fraction of the quota consumed before the row; sorting by it interleaves the
    sources according to their weights. The sample depends on the seed, but not on row order or partitioning.
    """
    join_key = struct("source").alias("key")
    quotas = mixture.weights.filter("quota > 0").select(join_key, "tokens", "quota")
    block_id = pmod(xxhash64(lit(seed), "doc_id"), ceil(col("tokens") / block_tokens))
    block_docs = lookup(
        doc_sizes.select("doc_id", "n_tokens", join_key), quotas, "key", "inner"
    ).withColumn("block", block_id)

    blocks = block_docs.groupBy("key", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epoch_blocks = blocks.withColumn(
        "epoch", explode(sequence(lit(0), expr("(quota - 1) DIV tokens")))
    )
    shuffled = epoch_blocks.withColumn(
        "lot", xxhash64(lit(seed), "key", "epoch", "block")
    )
    sliced = with_range_slices(shuffled, ["key"], ["epoch", "lot", "block"])
    block_offsets = with_window_functions(
        sliced, ["key"], ["epoch", "lot", "block"], before=sum_before("size")
    )
    selected_blocks = block_offsets.filter("before < quota").select(
        "key", "block", "epoch", "before"
    )

    block_window = Window.partitionBy("key", "block").orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    )
    block_docs = block_docs.withColumn(
        "offset", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )
    samples = block_docs.join(selected_blocks, ["key", "block"]).filter(
        "2 * (before + offset) + n_tokens <= 2 * quota"
    )
    progress = expr("(before + offset) / quota").alias("progress")
    return samples.select(
        "doc_id", "key.source", "n_tokens", "epoch", "block", progress
    )


def get_sampled_texts(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``progress`` for each sample, using the same text that :func:`measure` counted.

    Writing token files in ``progress`` order maintains the source weights throughout, and spreads repeats of a
    document across epochs instead of placing them next to each other.
    """
    return select_texts_by_id(documents).join(
        samples.select("doc_id", "progress"), "doc_id"
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Binary search [0, 1] for the point where ``predicate`` changes from true to false."""
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high
