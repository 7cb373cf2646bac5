"""Detect benchmark leaks by joining document and benchmark n-gram windows and scoring the matches.

A document's fingerprint (the ``footprint`` column) is a digest of the benchmark windows it contains, with their
relative positions and slot values. Its leaks depend on nothing else, so each distinct fingerprint is joined to the
items only once. A phrase shared by many items therefore adds no further join fan-out when many documents share it too.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from orderlake.llm.decontamination.templates import iter_symbol_sequences
from orderlake.llm.documents import (
    select_texts_by_id,
    join_ids,
    deduplicate_by_id,
    sanitize_text,
)
from orderlake.llm.tasks import Batches, Columns, map_columns, text_slices
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

_JOIN_KEYS = ("hash", "is_template")
_WINDOW_SCHEMA = (
    "hash bigint, is_template boolean, position bigint, slots array<bigint>"
)

# The prefilter is an 8 MB bitmap, with a false positive rate of 1% for a benchmark of 670,000 windows.
_PREFILTER_BITS = 2**26


@dataclass(frozen=True)
class Leaks:
    """``members`` maps each matching ``doc_id`` to its ``footprint``; ``items`` lists the leaks per ``footprint``."""

    members: DataFrame
    items: DataFrame

    def per_document(self) -> DataFrame:
        """Return each contaminated ``doc_id`` with its ``n_items`` and maximum ``matched_words``."""
        aggregates = count("*").alias("n_items"), F.max("matched_words").alias(
            "matched_words"
        )
        return self._of_members(self.items.groupBy("footprint").agg(*aggregates))

    def per_item(self) -> DataFrame:
        """Return each leaked ``item_id`` with its ``n_documents`` and maximum ``matched_words``."""
        with_doc_counts = lookup(
            self.items, self.members.groupBy("footprint").count(), "footprint", "inner"
        )
        aggregates = F.sum("count").alias("n_documents"), F.max("matched_words").alias(
            "matched_words"
        )
        return with_doc_counts.groupBy("item_id").agg(*aggregates)

    def pairs(self) -> DataFrame:
        """Return every (``doc_id``, ``item_id``) leak. Unlike the summaries, this result can be very large.

        Each pair has ``item_words``, ``matched_words`` and ``changed_slots`` (the most substitutions in any alignment).
        """
        return self._of_members(self.items)

    def _of_members(self, by_fingerprint: DataFrame) -> DataFrame:
        return lookup(self.members, by_fingerprint, "footprint", "inner").drop(
            "footprint"
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 8,
    min_words: int = 13,
    min_item_words: int = 5,
    min_consistency: float = 0.75,
) -> Leaks:
    """Find which documents contain which benchmark items (``item_id``, ``text``).

    Windows of ``width`` symbols are joined by hash, ignoring case, punctuation and whitespace. Windows with the same
    offset between document and item form one alignment. Its *consistency* is 1 if the item's slot values map one to
    one to the document's, as when a question is repeated with different numbers and names, and decreases with
    one-to-many or many-to-one mappings. Alignments below ``min_consistency`` are discarded.

    Unrelated numeric tables share the same template, so a template alignment also needs literal words: at least half
    the window width, or just one if at most a quarter of its values are substituted. If an alignment fails as a whole,
    its windows with at least half literal words are scored separately, so nearby numbers don't mask a leaked question.

    A leak is reported when the remaining alignments cover ``min_words`` words of the item, or all of a shorter item.

    An item shorter than ``width`` forms a single window. It is skipped if it has fewer than ``min_item_words`` words,
    since it would match ordinary prose. Null texts match nothing, and long texts are searched in full. In both tables,
    rows with a null id are dropped and duplicate ids resolve to the text that sorts last. Other columns are ignored.
    If either table is empty, there are no leaks.
    """
    items = select_texts_by_id(
        benchmark.select(col("item_id").alias("doc_id"), sanitize_text())
    )
    item_windows = materialize(_build_item_windows(items, width, min_item_words))
    candidates = _prefilter_windows(select_texts_by_id(documents), item_windows).toDF(
        "doc_id", "hash", "is_template", "at", "values"
    )
    doc_windows = materialize(
        _with_fingerprints(
            lookup(
                candidates,
                item_windows.select(*_JOIN_KEYS).distinct(),
                _JOIN_KEYS,
                "left_semi",
            )
        )
    )
    matches = _match_windows(doc_windows.drop("doc_id").distinct(), item_windows)
    return Leaks(
        doc_windows.select("doc_id", "footprint").distinct(),
        _judged(matches, min_words, min_consistency),
    )


def flag_contaminated(documents: DataFrame, leaks: Leaks) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag, ``n_items`` and the maximum ``matched_words``."""
    flagged = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks.per_document(), "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "matched_words"
    )


def drop_contaminated(documents: DataFrame, leaks: Leaks) -> DataFrame:
    """Return the uncontaminated documents, deduplicated by id, with all their columns."""
    return join_ids(deduplicate_by_id(documents), leaks.per_document(), "left_anti")


def _with_fingerprints(windows: DataFrame) -> DataFrame:
    """Make ``at`` relative to the first window of each representation, and add a digest of the document's windows."""
    min_position = F.min("at").over(Window.partitionBy("doc_id", "is_template"))
    shifted = windows.repartition("doc_id").withColumn("at", col("at") - min_position)
    grouped = shifted.groupBy("doc_id").agg(
        sort_array(collect_list(struct("at", *_JOIN_KEYS, "values"))).alias("all")
    )
    fingerprinted = grouped.withColumn("footprint", unhex(sha2(to_json("all"), 256)))
    return fingerprinted.select("doc_id", "footprint", inline("all"))


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join each fingerprint's windows to the matching item windows, and add the ``offset`` between them.

    Placeholder-only windows are common to all numeric tables, and only count in an alignment that has a literal word.
    They are therefore looked up at the offsets of those alignments, which avoids a many-to-many join between tables.
    """
    is_placeholder_only = size("plain") == 0
    anchors = lookup(
        doc_windows, item_windows.filter(~is_placeholder_only), _JOIN_KEYS, "inner"
    ).withColumn("offset", col("at") - col("position"))
    alignments = (
        anchors.filter("is_template")
        .select("footprint", "item_id", "offset")
        .distinct()
    )
    candidates = lookup(
        alignments, item_windows.filter(is_placeholder_only), "item_id", "inner"
    )
    placeholder_matches = candidates.withColumn(
        "at", col("position") + col("offset")
    ).join(doc_windows, ["footprint", "at", *_JOIN_KEYS])
    return anchors.unionByName(placeholder_matches)


def _judged(matches: DataFrame, min_words: int, min_consistency: float) -> DataFrame:
    def is_consistent(pairs_col: str) -> Column:
        distinct_counts = [
            size(array_distinct(col(pairs_col)[field])) for field in ("slots", "values")
        ]
        return least(*distinct_counts) >= min_consistency * size(pairs_col)

    word_positions = sequence("first", col("stop") - 1)
    slot_pairs = arrays_zip("slots", "values")
    is_prose = col("is_template") & (size("plain") >= size("slots"))
    alignments = matches.groupBy(
        "footprint", "item_id", "item_words", "is_template", "width", "offset"
    ).agg(
        _array_union_agg(word_positions).alias("words"),
        _array_union_agg(slot_pairs).alias("pairs"),
        _array_union_agg(when(is_prose, word_positions)).alias("prose_words"),
        _array_union_agg(when(is_prose, slot_pairs)).alias("prose_pairs"),
        size(_array_union_agg(when(col("is_template"), col("plain")))).alias("n_plain"),
    )
    n_changed = size(F.filter("pairs", lambda pair: pair["slots"] != pair["values"]))
    is_significant = (2 * col("n_plain") >= col("width")) | (
        4 * n_changed <= size("pairs")
    )
    is_valid = is_significant & is_consistent("pairs")
    consistent = alignments.filter(
        is_valid | (is_consistent("prose_pairs") & (size("prose_words") > 0))
    ).withColumns(
        {
            name: when(is_valid, col(name)).otherwise(col(f"prose_{name}"))
            for name in ("words", "pairs")
        }
    )

    leaks = consistent.groupBy("footprint", "item_id", "item_words").agg(
        size(_array_union_agg(col("words"))).cast("bigint").alias("matched_words"),
        F.max(n_changed).alias("changed_slots"),
    )
    return leaks.filter(col("matched_words") >= least("item_words", lit(min_words)))


def _build_item_windows(
    items: DataFrame, max_width: int, min_item_words: int
) -> DataFrame:
    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            for seq in iter_symbol_sequences(batch["text"]):
                bounds = np.searchsorted(seq.owners, np.arange(len(batch) + 1))
                widths = np.minimum(np.diff(bounds), max_width)[seq.owners]
                for width in range(min(min_item_words, max_width), max_width + 1):
                    hashes = seq.hashes(width).view(np.int64)
                    starts = seq.usable(
                        np.flatnonzero(widths[: len(hashes)] == width), width
                    )
                    row_idx = seq.owners[starts]
                    is_template = np.full(len(starts), seq.is_template)
                    window_cols = (
                        hashes[starts],
                        is_template,
                        starts - bounds[row_idx],
                        seq.slots(starts, width),
                    )
                    word_cols = (
                        seq.firsts[starts],
                        seq.stops[starts + width - 1],
                        seq.stops[bounds[row_idx + 1] - 1],
                    )
                    literal_positions = seq.plain_words(starts, width)
                    yield batch["doc_id"].take(row_idx), *window_cols, np.full(
                        len(starts), width
                    ), *word_cols, literal_positions

    schema = f"item_id bigint, {_WINDOW_SCHEMA}, width int, first bigint, stop bigint, item_words bigint, plain array<bigint>"
    return map_columns(items, extract_windows, schema)


def _prefilter_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Select candidate document windows with a broadcast bitmap. A larger benchmark only adds false positives."""
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    )
    bit_index = pmod("hash", lit(_PREFILTER_BITS)).cast("int")
    flags = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    ).alias("flags")
    bitmap_words = (
        item_windows.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(flags)
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["flags"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_windows(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            for seq in iter_symbol_sequences(batch["text"]):
                for width in widths:
                    hashes = seq.hashes(width).view(np.int64)
                    is_candidate = (
                        broadcast_bitmap.value[(hashes & (_PREFILTER_BITS - 1)) >> 6]
                        >> (hashes & 63)
                        & 1
                    )
                    starts = seq.usable(np.flatnonzero(is_candidate), width)
                    row_idx = seq.owners[starts]
                    position = starts - np.searchsorted(seq.owners, row_idx)
                    is_template = np.full(len(starts), seq.is_template)
                    yield batch["doc_id"].take(row_idx), hashes[
                        starts
                    ], is_template, position, seq.slots(starts, width)

    return map_columns(texts, filter_windows, f"doc_id bigint, {_WINDOW_SCHEMA}")


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into one array of their distinct elements."""
    return array_distinct(flatten(collect_set(arrays)))
