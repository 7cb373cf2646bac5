"""Vocabulary, word classes and corpus word counts.

Each lower-cased word is counted by its 64-bit hash, in a table that grows with the corpus. Tasks hold only a fixed
number of slots, each caching the most frequent word that hashes to it. These cached words (``residents``) cover most
of any text. Counts for the remaining out-of-vocabulary (OOV) words are joined in from the table.

The most frequent cached words each get their own class. All other words are bucketed by their two-byte suffix, which
is a strong signal of language and part of speech.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct

from orderlake.llm.tasks import Batches, Columns, map_columns, text_slices
from orderlake.llm.words import Words, mix64
from orderlake.sources.scratch import materialize

SLOTS = 2**20
_SUFFIX_BUCKETS = 32
_FREQUENT_CLASSES = 32
_FREQUENT_INPUTS = 1_024
_WORDS_PER_PARTIAL_COUNT = 2**21

NUM_CLASSES = _SUFFIX_BUCKETS + _FREQUENT_CLASSES
BOUNDARY_ID = _SUFFIX_BUCKETS + _FREQUENT_INPUTS
NUM_INPUTS = BOUNDARY_ID + 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word. The low bits of the hash depend only on the word's suffix."""
    words = Words.lower_case(texts)
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    suffix_mask = np.uint64(_SUFFIX_BUCKETS - 1)
    suffix_buckets = (
        mix64(words.load(words.ends - suffix_lengths, suffix_lengths)) & suffix_mask
    )
    return (words.hashes() & ~suffix_mask | suffix_buckets).view(
        np.int64
    ), words.owners()


def count_words(texts: DataFrame) -> DataFrame:
    """Compute and materialize the corpus ``count`` of each ``word``. Tasks pre-aggregate before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in text_slices(batches):
            buffer.append(hash_words(batch["text"])[0])
            if sum(map(len, buffer)) >= _WORDS_PER_PARTIAL_COUNT:
                yield np.unique(np.concatenate(buffer), return_counts=True)
                buffer = []
        if buffer:
            yield np.unique(np.concatenate(buffer), return_counts=True)

    partial_counts = map_columns(
        texts.select("text"), count_partition, "word bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


class Vocabulary:
    """Per-token lookup tables for the network's ``inputs``, its target ``classes``, and log P(word | class).

    A cached word's token id is its slot index. An OOV word maps to its suffix bucket's token, numbered after the
    slots, and gets the probability of an unseen word, based on the pseudo-count ``unseen``, which is less than 1.
    """

    def __init__(
        self,
        cached_words: np.ndarray,
        counts: np.ndarray,
        slot_totals: np.ndarray,
        n_singletons: int,
    ) -> None:
        """Initialise from each slot's cached word, its count and the slot total, plus the number of words seen once."""
        self.residents = cached_words
        ranked_slots = np.argsort(-counts, kind="stable")
        suffix_buckets = (
            np.arange(len(cached_words) + _SUFFIX_BUCKETS) % _SUFFIX_BUCKETS
        ).astype(np.int16)
        self.inputs = suffix_buckets.copy()
        self.classes = suffix_buckets
        self.inputs[ranked_slots[:_FREQUENT_INPUTS]] = np.arange(
            _SUFFIX_BUCKETS, BOUNDARY_ID
        )
        self.classes[ranked_slots[:_FREQUENT_CLASSES]] = np.arange(
            _SUFFIX_BUCKETS, NUM_CLASSES
        )

        # Good-Turing estimate: unseen words have about the same total probability mass as words seen once.
        self.n_unseen = n_singletons + SLOTS
        self.unseen = (n_singletons + 1) / self.n_unseen
        oov_counts = (slot_totals - counts).reshape(-1, _SUFFIX_BUCKETS).sum(axis=0) + (
            n_singletons + 1
        ) / _SUFFIX_BUCKETS
        class_counts = np.maximum(
            np.bincount(self.classes, np.append(counts, oov_counts), NUM_CLASSES),
            self.unseen,
        )
        smoothed_counts = np.maximum(np.pad(counts, (0, _SUFFIX_BUCKETS)), self.unseen)
        self.log_in_class = np.log(smoothed_counts / class_counts[self.classes]).astype(
            np.float32
        )
        self.log_class_shares = np.log(class_counts / class_counts.sum())

    @classmethod
    def of(cls, counts: DataFrame, slots: int = SLOTS) -> "Vocabulary":
        """Build a vocabulary from the output of :func:`count_words`, collecting one row per slot to the driver."""
        if slots < _FREQUENT_INPUTS or slots & (slots - 1):
            raise ValueError(
                f"The number of slots must be a power of two, and at least {_FREQUENT_INPUTS}."
            )
        by_slot = counts.groupBy(pmod("word", lit(slots)).alias("slot")).agg(
            F.max(struct("count", "word")).alias("resident"),
            F.sum("count").alias("total"),
        )
        table = by_slot.select(
            "slot", "resident.word", "resident.count", "total"
        ).toArrow()
        slot_arrays = np.zeros((3, slots), np.int64)
        slot_arrays[:, table["slot"].to_numpy()] = [
            column.to_numpy() for column in table.columns[1:]
        ]
        return cls(*slot_arrays, counts.filter("count = 1").count())

    def tokens(self, words: np.ndarray) -> np.ndarray:
        slots = words & (len(self.residents) - 1)
        return np.where(
            self.residents[slots] == words,
            slots,
            len(self.residents) + (words & (_SUFFIX_BUCKETS - 1)),
        )
