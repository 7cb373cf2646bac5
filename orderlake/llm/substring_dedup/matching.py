"""Match routed passages against the suffix automata of their reference shards.

Hot shards (those with the most query text, such as boilerplate and heavily duplicated documents) are compiled into one
size-bounded automaton and broadcast, so their queries are matched without a shuffle. The long tail of shards grows
with the corpus and can't be broadcast, so each of those is built in the tasks that its queries are shuffled to.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderlake.llm.substring_dedup.automaton import MatchResult, Passage, ReferenceShard
from orderlake.llm.tasks import map_rows
from orderlake.operators.joins import broadcast_if_small, lookup
from orderlake.sources.scratch import materialize

_MATCH_RESULT_SCHEMA = (
    "doc_id bigint, start bigint, stop bigint, text binary, in_reference boolean"
)

# Shards with more query text than this are salted: several tasks each build the shard and match a subset of queries.
VISITING_BYTES_PER_TASK = 32 * 2**20


def match(passages: DataFrame, width: int, broadcast_bytes: int) -> DataFrame:
    """Return :class:`MatchResult` rows covering all windows of the routed passages."""
    size = octet_length("text")
    reference_bytes = F.sum(when(col("in_reference"), size)).alias("reference")
    query_bytes = F.sum(when(~col("in_reference"), size)).alias("visiting")
    shard_sizes = materialize(
        passages.groupBy("shard").agg(reference_bytes, query_bytes).dropna()
    )

    hot_shards = shard_sizes.filter(col("reference") <= broadcast_bytes).orderBy(
        desc("visiting"), "shard"
    )
    hot_shards = hot_shards.limit(broadcast_bytes // (2 * width)).collect()
    cumulative_bytes = accumulate(row.reference for row in hot_shards)
    broadcast_ids = [
        row.shard
        for row, total in zip(hot_shards, cumulative_bytes)
        if total <= broadcast_bytes
    ]
    is_broadcast = (
        expr(f"shard IN ({', '.join(map(str, broadcast_ids))})")
        if broadcast_ids
        else lit(False)
    )

    broadcast_results = _match_in_place(passages.filter(is_broadcast), width)
    return materialize(
        broadcast_results.union(
            _match_by_shard(passages.filter(~is_broadcast), shard_sizes, width)
        )
    )


def _match_in_place(passages: DataFrame, width: int) -> DataFrame:
    reference_rows = sorted(
        passages.filter("in_reference").select(*Passage._fields).collect()
    )
    reference_passages = [
        Passage(doc_id, start, bytes(text)) for doc_id, start, text in reference_rows
    ]
    shard_bc = passages.sparkSession.sparkContext.broadcast(
        ReferenceShard(reference_passages, width)
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[MatchResult]:
        """Match the queries, and pass all reference text through as unmatched since a task sees only some queries."""
        passthrough = []

        def iter_queries() -> Iterator[Passage]:
            for in_reference, doc_id, start, text in rows:
                if in_reference:
                    passthrough.append(
                        MatchResult(
                            doc_id, start, start + len(text.split()), text, True
                        )
                    )
                else:
                    yield Passage(doc_id, start, text)

        yield from (
            res
            for res in shard_bc.value.stream(iter_queries())
            if not (res.in_reference and res.text)
        )
        yield from passthrough

    return map_rows(
        passages.select("in_reference", *Passage._fields),
        match_partition,
        _MATCH_RESULT_SCHEMA,
    )


def _match_by_shard(
    passages: DataFrame, shard_sizes: DataFrame, width: int
) -> DataFrame:
    salt_counts = shard_sizes.select(
        "shard", ceil(col("visiting") / VISITING_BYTES_PER_TASK).alias("parts")
    )
    n_salts = coalesce("parts", lit(1))
    row_salt = array(pmod(xxhash64("doc_id", "start"), n_salts))
    salt = explode(
        when(col("in_reference"), sequence(lit(0), n_salts - 1)).otherwise(row_salt)
    ).alias("part")
    salted = lookup(
        passages, broadcast_if_small(salt_counts.filter("parts > 1")), "shard"
    )
    salted = salted.select("shard", salt, "in_reference", *Passage._fields).repartition(
        "shard", "part"
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[MatchResult]:
        for (_, salt), shard_rows in groupby(rows, itemgetter(0, 1)):
            sides = (
                (Passage(*row[3:]) for row in side)
                for _, side in groupby(shard_rows, itemgetter(2))
            )
            shard = ReferenceShard(next(sides), width)
            for res in shard.stream(next(sides, ())):
                if salt == 0 or not (res.in_reference and res.text):
                    yield res

    ordered = salted.sortWithinPartitions(
        "shard", "part", desc("in_reference"), "doc_id", "start"
    )
    return map_rows(ordered, match_partition, _MATCH_RESULT_SCHEMA)
