"""Select the reference shards and route each window to the single shard it must be matched against.

Matching every document against every shard would be quadratic in the corpus size. Instead, each window gets an
*anchor*: the hash of one of its n-grams, selected by winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical
windows always share an anchor, and adjacent windows usually do. A unique anchor rules out a duplicate. For any other
anchor, one occurrence becomes reference text and the rest are routed to its shard as queries.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from orderlake.llm.tasks import Batches, Columns, map_columns, text_slices
from orderlake.llm.words import Words, run_starts, window_hashes, within_text_mask
from orderlake.operators.joins import broadcast_if_small, lookup
from orderlake.sources.scratch import materialize

_POSITION_MASK = np.uint64(2**32 - 1)


def route_to_shards(
    passages: DataFrame, width: int, ngram_size: int, seed: int, shard_windows: int
) -> DataFrame:
    """Extract candidate duplicates from the passages (``doc_id``, ``start``, ``text``) and assign them to shards.

    Each candidate is a passage with its ``shard`` and an ``in_reference`` flag. No window belongs to two candidates,
    and all copies of a window go to the same shard. A shard's reference text comes from ``shard_windows``
    consecutive windows of one document, which bounds the size of its automaton.
    """
    anchors = materialize(_find_anchors(passages, width, ngram_size, seed))
    anchors = anchors.withColumn(
        "home", xxhash64("doc_id", expr(f"first DIV {shard_windows}"), lit(seed))
    )
    shards = anchors.groupBy("anchor").agg(
        F.min("home").alias("shard"), count("*").alias("count")
    )
    runs = lookup(anchors, shards.filter("count > 1").drop("count"), "anchor", "inner")
    runs = runs.select(
        "doc_id",
        "start",
        "first",
        "stop",
        "shard",
        expr("home = shard").alias("in_reference"),
    )

    window_spec = Window.partitionBy(
        "doc_id", "start", "shard", "in_reference"
    ).orderBy("first")
    cumulative_gap = col("stop") - F.sum(col("stop") - col("first")).over(window_spec)
    runs = runs.repartition("doc_id").withColumn("skipped", cumulative_gap)
    merged = runs.groupBy("doc_id", "start", "shard", "in_reference", "skipped").agg(
        F.min("first").alias("first"), (F.max("stop") + (width - 1)).alias("stop")
    )
    spans = collect_list(struct("first", "stop", "shard", "in_reference")).alias("cuts")
    routes = broadcast_if_small(
        materialize(merged.groupBy("doc_id", "start").agg(spans)), size("cuts")
    )
    schema = (
        "shard bigint, in_reference boolean, doc_id bigint, start bigint, text binary"
    )
    return materialize(
        map_columns(
            passages.join(routes, ["doc_id", "start"]),
            _extract_candidate_passages,
            schema,
        )
    )


def _find_anchors(
    passages: DataFrame, width: int, ngram_size: int, seed: int
) -> DataFrame:
    """Return one row per run of windows ``first:stop`` in a document that share the same anchor n-gram."""

    def winnow(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            words = Words.between_spaces(batch["text"])
            word_to_row = words.owners()
            window_starts = np.flatnonzero(within_text_mask(word_to_row, width))
            if not window_starts.size:
                continue
            ngram_hashes = window_hashes(words.hashes(), ngram_size, seed)
            minimizers = _minimizer_positions(ngram_hashes, width - ngram_size + 1)[
                window_starts
            ]
            runs = run_starts(minimizers)
            row_indices = word_to_row[window_starts[runs]]
            start = batch["start"].to_numpy()[row_indices]
            first = start + window_starts[runs] - words.bounds[row_indices]
            stop = first + np.diff(runs, append=len(window_starts))
            yield ngram_hashes[minimizers[runs]].view(np.int64), batch["doc_id"].take(
                row_indices
            ), start, first, stop

    return map_columns(
        passages,
        winnow,
        "anchor bigint, doc_id bigint, start bigint, first bigint, stop bigint",
    )


def _minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of hashes, comparing the upper 32 bits."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _POSITION_MASK).view(np.int64)


def _extract_candidate_passages(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        words = Words.between_spaces(batch["text"])
        offsets = (words.bounds[:-1] - batch["start"].to_numpy()).tolist()
        candidates = [
            (
                shard,
                in_reference,
                doc_id,
                start,
                words.passage(start + offset, stop + offset),
            )
            for doc_id, offset, spans in zip(
                batch["doc_id"].to_pylist(), offsets, batch["cuts"].to_pylist()
            )
            for start, stop, shard, in_reference in map(dict.values, spans)
        ]
        yield list(zip(*candidates))
