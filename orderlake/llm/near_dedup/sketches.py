"""Shingle sets, bottom-k sketches, and estimated and exact Jaccard similarity between documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_union, col, sort_array

from orderlake.llm.tasks import Batches, Columns, map_columns, map_rows, text_slices
from orderlake.llm.words import Words, sorted_distinct, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``width`` consecutive words, or all words
    of a shorter text. A sketch holds the ``sketch_size`` smallest shingle hashes under a single hash function.
    ``miss_chance`` bounds the sketch filter's false negative probability for a pair exactly at the threshold; the
    probability drops sharply for more similar pairs, and is zero when the union fits in a sketch.
    """

    width: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not self.least_agreement():
            raise ValueError(
                "Shingles need a width, a percentage from 1 to 100, and sketches large enough for it."
            )

    def least_agreement(self) -> int:
        """Return the minimum number of shared hashes required in a full union sketch, based on the binomial tail."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return sum(probability <= self.miss_chance for probability in cdf)

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, the sketch (``hashes``) and a ``digest`` for exact deduplication."""
        return self._hashed(texts, self.sketch_size)

    def full_sets(self, texts: DataFrame) -> DataFrame:
        """Return the same columns as :meth:`sketches`, but with the hashes of all shingles."""
        return self._hashed(texts, None)

    def may_link(self, left: str, right: str) -> Column:
        """Return a predicate that is true when two sketches overlap enough to be a candidate match.

        The smallest hashes across both sketches form the sketch of the set union, which is a uniform sample of it.
        The fraction of that sample present in both sketches estimates the Jaccard similarity.
        """
        union = F.slice(sort_array(array_union(left, right)), 1, self.sketch_size)
        overlap = F.size(array_intersect(union, array_intersect(left, right)))
        return overlap * self.sketch_size >= F.size(union) * self.least_agreement()

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``a``, ``b``) whose ``text_a`` and ``text_b`` match, comparing words rather than hashes."""

        def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
            get_shingles = lru_cache(maxsize=4)(self._shingles)
            for a, b, text_a, text_b in rows:
                left = get_shingles(text_a)
                right = get_shingles(text_b)
                overlap = len(left & right)
                if 100 * overlap >= self.percent * (len(left) + len(right) - overlap):
                    yield a, b

        text_columns = col("text_a").cast("binary"), col("text_b").cast("binary")
        return map_rows(
            pairs.select("a", "b", *text_columns), verify_pairs, "a bigint, b bigint"
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def _hashed(self, texts: DataFrame, max_hashes: int | None) -> DataFrame:
        def hash_shingles(batches: Batches) -> Iterator[Columns]:
            for batch in text_slices(batches):
                words = Words.between_spaces(pc.ascii_lower(batch["text"]))
                hash_sets = list(self._hash_sets(words))
                sketches = [hashes[:max_hashes] for hashes in hash_sets]
                sketch_array = pa.ListArray.from_arrays(
                    [0, *accumulate(map(len, sketches))], np.concatenate(sketches)
                )
                digests = [
                    (
                        xxhash.xxh3_128_digest(words.passage(start, stop))
                        if stop > start
                        else None
                    )
                    for start, stop in pairwise(words.bounds)
                ]
                yield batch["doc_id"], list(map(len, hash_sets)), sketch_array, digests

        schema = "doc_id bigint, n_shingles bigint, hashes array<bigint>, digest binary"
        return map_columns(texts.select("doc_id", "text"), hash_shingles, schema)

    def _hash_sets(self, words: Words) -> Iterator[np.ndarray]:
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, self.width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.width:
                yield sorted_distinct(
                    shingle_hashes[start : stop - self.width + 1].view(np.int64)
                )
            else:
                yield window_hashes(word_hashes[start:stop], max(1, stop - start)).view(
                    np.int64
                )
