"""Find repeated spans in a corpus and remove spans from document texts."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
)

from orderlake.llm.documents import select_texts_by_id
from orderlake.llm.substring_dedup.matching import match
from orderlake.llm.substring_dedup.routing import route_to_shards
from orderlake.llm.tasks import Batches, Columns, map_columns, text_slices
from orderlake.llm.words import Words
from orderlake.operators.frames import union_all
from orderlake.operators.joins import broadcast_if_small
from orderlake.sources.scratch import materialize

WIDTH = 35


def remove_repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Remove every occurrence of the :func:`repeated_spans` from the documents, using :func:`remove_spans`."""
    return remove_spans(documents, repeated_spans(documents, width))


def repeated_spans(
    documents: DataFrame,
    width: int = WIDTH,
    *,
    shard_windows: int = 20_000,
    broadcast_bytes: int = 2**18,
) -> DataFrame:
    """Return the maximal word spans ``start:stop`` covered by repeated windows, for each ``doc_id``.

    A window is ``width`` consecutive words of one document, split on ASCII whitespace. It is repeated if the same
    words occur at any other position, including an overlapping one in the same document. Hashes are only used for
    routing: every match is verified on the actual words by an automaton. An automaton holds ``shard_windows``
    windows of one document or, if it is broadcast, ``broadcast_bytes`` of text.

    A window missing from its shard's reference text may still occur in two query passages. Unmatched windows are
    therefore rerouted, anchored on the full window hash, until no query is left unmatched. Barring hash collisions,
    this takes one extra pass over a small fraction of the text.

    Null and short texts have no windows; long texts are split across shards. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text. Other columns are ignored; empty input produces no rows.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    passages = select_texts_by_id(documents).withColumn("start", lit(0).cast("bigint"))
    spans = []
    for seed in count():
        ngram_size = width if seed else max(1, (width - 2) // 2)
        results = match(
            route_to_shards(passages, width, ngram_size, seed, shard_windows),
            width,
            broadcast_bytes,
        )
        spans.append(results.filter("text IS NULL").select("doc_id", "start", "stop"))
        unmatched = results.filter("text IS NOT NULL")
        if unmatched.filter("NOT in_reference").isEmpty():
            return _merge_spans(union_all(spans))
        passages = unmatched.select("doc_id", "text", "start")


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and ``spans`` per document.

    A document's spans must not overlap. Texts without spans are unchanged, and null becomes an empty string.
    Otherwise, the remaining segments keep their internal whitespace and are joined with newlines.
    """
    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    doc_spans = broadcast_if_small(materialize(doc_spans), size("spans"))
    df = select_texts_by_id(documents).join(doc_spans, "doc_id", "left")
    df = df.select(
        "doc_id", col("text").cast("binary"), coalesce("spans", array()).alias("spans")
    )
    dtype = "array<struct<start: bigint, stop: bigint>>"
    result = map_columns(
        df,
        _remove_spans,
        f"doc_id bigint, text binary, n_words bigint, n_removed bigint, spans {dtype}",
    )
    return result.withColumn("text", col("text").cast("string"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    numbered = flagged.withColumn("span", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return numbered.groupBy("doc_id", "span").agg(*bounds).drop("span")


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        words = Words.between_spaces(batch["text"])
        texts = batch["text"].to_pylist()
        n_words = words.counts
        n_removed = [0] * len(batch)
        for row, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                bounds = words.bounds[row] + [
                    0,
                    *(bound for span in spans for bound in span.values()),
                    n_words[row],
                ]
                segments = [
                    words.passage(start, stop)
                    for start, stop in bounds.reshape(-1, 2)
                    if stop > start
                ]
                texts[row], n_removed[row] = b"\n".join(segments), sum(
                    span["stop"] - span["start"] for span in spans
                )
        yield batch["doc_id"], texts, n_words, n_removed, batch["spans"]
