"""A persistent index of a corpus's texts, for incremental deduplication.

The index folder contains four kinds of Parquet tables, plus versioned JSON manifests that list the current ones:

- ``members``: the digest of every document
- ``keys``: every live digest, with the id of its canonical document
- ``content``: the texts, bucketed by digest so that hits can be verified without shuffling them
- ``filters``: a cuckoo filter of each bucket's live digests

Each update writes new tables before committing the next manifest, so a failed update has no effect and is safe to
retry. Concurrent writers are not supported.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    lit,
    lower,
    raise_error,
    sha2,
    unhex,
)

from orderlake.llm.documents import doc_id, select_texts_by_id, normalize_whitespace
from orderlake.llm.exact_dedup.filters import FILTERS_SCHEMA, BucketedFilters
from orderlake.llm.tasks import Batches, Columns, map_columns
from orderlake.operators.frames import create_literal_df, union_all
from orderlake.operators.joins import broadcast_if_small, lookup
from orderlake.sources.files import HadoopPath
from orderlake.sources.scratch import materialize

_SCHEMAS = {
    "members": "doc_id bigint, digest binary",
    "keys": "digest binary, keep_id bigint",
    "content": "digest binary, doc_id bigint, text binary, hit boolean",
    "filters": FILTERS_SCHEMA,
}
_TABLE_NAME = re.compile(f"({'|'.join(_SCHEMAS)})-[0-9a-f]{{32}}")
_MAX_CACHED_DIGESTS = 500_000


class ContentIndex:
    """Exact deduplication index. Texts are compared with ASCII whitespace runs collapsed and null treated as empty.

    ``buckets`` and the filters' ``initial_capacity`` only apply when the index is created. Aim for one bucket per few
    hundred megabytes of text; the default is the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        initial_capacity: int = 4_096,
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder).qualified()
        manifests = [
            name for name in HadoopPath(spark, folder).names() if name.endswith(".json")
        ]
        self._version = len(manifests)
        if manifests:
            self._state = json.loads(
                HadoopPath(spark, f"{folder}/{manifests[-1]}").read_text()
            )
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._state = {"buckets": buckets, "initial_capacity": initial_capacity} | {
                kind: [] for kind in _SCHEMAS
            }

    def insert(self, documents: DataFrame) -> None:
        """Insert documents. Among duplicates, the canonical document is the smallest id in the earliest batch.

        A filter miss is a new text. A hit is a duplicate if ``content`` has the same text under a live digest;
        otherwise it is a false positive and also new. Texts are compared in full, regardless of length. Ids already in
        the index are skipped, so inserts are idempotent. Rows with a null id are dropped, and duplicate ids resolve to
        the text that sorts last. Other columns are ignored, and empty input changes nothing.
        """
        texts = self._not_yet_members(select_texts_by_id(documents))
        texts = texts.withColumn(
            "text", normalize_whitespace(col("text")).cast("binary")
        )
        incoming = texts.select(
            unhex(sha2("text", 256)).alias("digest"), "doc_id", "text"
        )
        candidates = map_columns(
            incoming,
            _deduplicate_within_partition,
            "digest binary, doc_id bigint, text binary",
        )

        new_tables = [self._write_content(self._filters().probe(candidates))]
        false_positives = materialize(self._unconfirmed_hits(new_tables[0]))
        if not false_positives.isEmpty():
            new_tables.append(
                self._write_content(
                    false_positives.repartition(self._state["buckets"], "digest")
                )
            )

        new_keys = (
            union_all(map(self._content, new_tables))
            .filter("NOT hit")
            .selectExpr("digest", "doc_id AS keep_id")
        )
        self._commit(
            members=[
                *self._state["members"],
                self._write("members", incoming.select("doc_id", "digest")),
            ],
            keys=[*self._state["keys"], self._write("keys", new_keys)],
            content=[*self._state["content"], *new_tables],
            filters=[
                self._write(
                    "filters",
                    self._filters().adding(
                        new_keys, self._read("keys").union(new_keys)
                    ),
                )
            ],
        )
        self._unregister(self._state["content"])

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete documents by ``doc_id``. Unknown, null and repeated ids are tolerated.

        If a canonical document is deleted, its duplicate with the smallest id is promoted. Once a digest has no
        documents left, it is removed from the keys and the filter, and its text counts as new again. The text remains
        in ``content`` until :meth:`compact` runs.
        """
        deleted_ids = doc_ids.select(doc_id())
        members_table = self._write(
            "members", self._read("members").join(deleted_ids, "doc_id", "left_anti")
        )
        keys = self._read("keys")
        deleted_ids = deleted_ids.toDF("keep_id")
        orphaned = materialize(
            keys.join(deleted_ids, "keep_id", "left_semi").select("digest")
        )
        duplicates = lookup(
            self._read("members", [members_table]), orphaned, "digest", "left_semi"
        )
        promoted = materialize(
            duplicates.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        self._commit(
            members=[members_table],
            keys=[
                self._write(
                    "keys",
                    promoted.unionByName(
                        keys.join(deleted_ids, "keep_id", "left_anti")
                    ),
                )
            ],
            filters=[
                self._write(
                    "filters",
                    self._filters().removing(
                        orphaned.join(promoted, "digest", "left_anti")
                    ),
                )
            ],
        )

    def compact(self) -> None:
        """Merge the per-batch tables into one of each kind, keeping each live text once and dropping deleted texts.

        An insert verifies its hits against every content table, so compaction keeps inserts cheap after many batches.
        Duplicate groups are unchanged, and compacting an empty index is a no-op. The replaced tables are then listed
        by :meth:`unused_folders`.
        """
        old_tables = self._state["content"]
        if not old_tables:
            return
        stored = union_all(map(self._content, old_tables)).filter("NOT hit")
        live = stored.join(self._read("keys"), "digest", "left_semi").repartition(
            self._state["buckets"], "digest"
        )
        self._commit(
            members=[self._write("members", self._read("members"))],
            keys=[self._write("keys", self._read("keys"))],
            content=[self._write_content(live.dropDuplicates(["digest"]))],
        )
        self._unregister([*old_tables, *self._state["content"]])

    def unused_folders(self) -> list[str]:
        """List the unreferenced table paths left by earlier versions and failed updates. The caller may delete them."""
        referenced = {name for kind in _SCHEMAS for name in self._state[kind]}
        tables = [
            name
            for name in HadoopPath(self._spark, self._folder).names()
            if _TABLE_NAME.fullmatch(name)
        ]
        return [f"{self._folder}/{name}" for name in tables if name not in referenced]

    def groups(self) -> DataFrame:
        """Return each document's ``doc_id``, canonical ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
        members = self._read("members")
        groups = self._read("keys").join(
            members.groupBy("digest").agg(count("*").alias("group_size")), "digest"
        )
        return lookup(members, groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def filters(self) -> DataFrame:
        """Return each ``bucket`` that has ever been used, with its serialized :class:`CuckooFilter`."""
        return self._read("filters")

    def _not_yet_members(self, texts: DataFrame) -> DataFrame:
        existing_ids = materialize(
            self._read("members")
            .select("doc_id")
            .join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        return texts.join(broadcast_if_small(existing_ids), "doc_id", "left_anti")

    def _unconfirmed_hits(self, probed_table: str) -> DataFrame:
        """Return the filter's false positives as content rows, keeping the smallest id for each text."""
        candidates = self._content(probed_table)
        hits = candidates.filter("hit")
        live_digests = self._read("keys").select("digest")
        confirmed = [_verify_text_matches(hits, candidates)]
        confirmed += [
            _verify_text_matches(hits, self._content(name)).join(live_digests, "digest")
            for name in self._state["content"]
        ]
        unconfirmed = hits.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        unconfirmed = unconfirmed.join(union_all(confirmed), "digest", "left_anti")
        return hits.join(unconfirmed, ["digest", "doc_id"], "left_semi").withColumn(
            "hit", lit(False)
        )

    def _filters(self) -> BucketedFilters:
        return BucketedFilters(
            self.filters(), self._state["buckets"], self._state["initial_capacity"]
        )

    def _read(self, kind: str, names: list[str] | None = None) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in names or self._state[kind]]
        if not paths:
            return create_literal_df(self._spark, [], _SCHEMAS[kind]).limit(0)
        return self._spark.read.schema(_SCHEMAS[kind]).parquet(*paths)

    def _write(self, kind: str, df: DataFrame) -> str:
        name = f"{kind}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}")
        return name

    def _content(self, name: str) -> DataFrame:
        """Read a content folder, registering it as an external table for the duration of the update.

        Spark only gets bucketing metadata from its catalog.
        """
        table, path = self._table_of(name)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMAS['content']}) USING parquet "
            f"OPTIONS (path :path) CLUSTERED BY (digest) INTO {self._state['buckets']} BUCKETS",
            args={"path": path},
        )
        return self._spark.table(table)

    def _write_content(self, df: DataFrame) -> str:
        name = f"content-{uuid.uuid4().hex}"
        table, path = self._table_of(name)
        writer = df.write.bucketBy(self._state["buckets"], "digest")
        writer.saveAsTable(table, format="parquet", path=path, compression="zstd")
        return name

    def _unregister(self, names: list[str]) -> None:
        for name in names:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._table_of(name)[0]}")

    def _table_of(self, name: str) -> tuple[str, str]:
        path = f"{self._folder}/{name}"
        return f"indexed_content_{hashlib.sha256(path.encode()).hexdigest()[:24]}", path

    def _commit(self, **tables: list[str]) -> None:
        state = self._state | tables
        HadoopPath(
            self._spark, f"{self._folder}/version-{self._version:08d}.json"
        ).create_text(json.dumps(state))
        self._state, self._version = state, self._version + 1


def _deduplicate_within_partition(batches: Batches) -> Iterator[Columns]:
    """Drop duplicate texts before the shuffle. A cached digest is only re-emitted if a later batch has a smaller id."""
    min_id_by_digest: dict[bytes, int] = {}
    for batch in batches:
        if len(min_id_by_digest) > _MAX_CACHED_DIGESTS:
            min_id_by_digest.clear()
        ids = batch["doc_id"].to_pylist()
        digests = batch["digest"].to_pylist()
        keep_mask = np.zeros(len(batch), bool)
        for row in np.argsort(ids):
            if ids[row] <= min_id_by_digest.get(digests[row], ids[row]):
                min_id_by_digest[digests[row]], keep_mask[row] = ids[row], True
        yield batch.filter(keep_mask).columns


def _verify_text_matches(hits: DataFrame, content: DataFrame) -> DataFrame:
    """Return the digests of the hits whose text is stored in ``content``.

    Texts are compared after the join, because the join key must be the bucketing column alone.
    """
    stored = content.filter("NOT hit").select("digest", col("text").alias("stored"))
    joined = hits.select("digest", "text").join(stored, "digest")
    all_match = bool_and(col("text") == col("stored"))
    collision_error = raise_error("The index holds different texts under one digest.")
    return (
        joined.groupBy("digest")
        .agg(all_match.alias("same"))
        .filter(col("same") | collision_error.isNull())
        .select("digest")
    )
