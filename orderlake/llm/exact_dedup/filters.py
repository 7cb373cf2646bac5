"""One cuckoo filter per digest bucket, kept as rows of ``bucket`` and ``filter`` and never collected to the driver."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from orderlake.llm.exact_dedup.cuckoo import CuckooFilter
from orderlake.llm.tasks import map_rows
from orderlake.sources.scratch import materialize

FILTERS_SCHEMA = "bucket int, filter binary"

_GROWTH_FACTOR = 8


class BucketedFilters:
    """Cuckoo filters partitioned by bucket. A bucket with no row defaults to an empty filter of the initial capacity."""

    def __init__(self, rows: DataFrame, buckets: int, initial_capacity: int) -> None:
        self.rows = rows
        self._buckets = buckets
        self._initial_capacity = initial_capacity

    def probe(self, candidates: DataFrame) -> DataFrame:
        """Add a ``hit`` flag to rows of ``digest``, ``doc_id`` and ``text``. A miss is guaranteed to be a new text.

        Candidates are probed in ascending id order, and each miss is inserted immediately so that its later duplicates
        hit. Inserts go to a copy of the filter, with progressively larger filters chained on overflow.
        """
        initial_capacity = self._initial_capacity

        def probe_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, bucket_rows in groupby(rows, itemgetter(0)):
                filter_chain = [CuckooFilter.empty(initial_capacity)]
                for _, filter_bytes, digest, doc_id, text in bucket_rows:
                    if filter_bytes:
                        filter_chain = [CuckooFilter(filter_bytes)]
                        continue
                    hit = any(digest in cuckoo_filter for cuckoo_filter in filter_chain)
                    while not (hit or filter_chain[-1].add(digest)):
                        filter_chain.append(
                            CuckooFilter.empty(
                                _GROWTH_FACTOR * filter_chain[-1].capacity
                            )
                        )
                    yield digest, doc_id, text, hit

        partitioned = self._after_their_filters(
            candidates.select("digest", "doc_id", "text"), "doc_id"
        )
        return map_rows(
            partitioned,
            probe_buckets,
            "digest binary, doc_id bigint, text binary, hit boolean",
        )

    def adding(self, new_digests: DataFrame, live_digests: DataFrame) -> DataFrame:
        """Return the filters with new digests added. A filter that overflows is rebuilt from its live digests."""
        updated = materialize(self._changed(new_digests, adding=True))
        overflowed = broadcast(updated.filter("filter IS NULL").select("bucket"))
        digests = live_digests.select(self._bucket(), "digest").join(
            overflowed, "bucket", "left_semi"
        )
        return updated.dropna().union(
            map_rows(
                self._by_bucket(digests, "digest"), _rebuild_filters, FILTERS_SCHEMA
            )
        )

    def removing(self, digests: DataFrame) -> DataFrame:
        """Return the filters with the given digests removed. All of the digests must be live."""
        return self._changed(digests, adding=False)

    def _changed(self, digests: DataFrame, adding: bool) -> DataFrame:
        initial_capacity = self._initial_capacity

        def update_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
            for bucket, bucket_rows in groupby(rows, itemgetter(0)):
                cuckoo_filter = CuckooFilter.empty(initial_capacity)
                for _, filter_bytes, digest in bucket_rows:
                    if filter_bytes:
                        cuckoo_filter = CuckooFilter(filter_bytes)
                    elif not adding:
                        cuckoo_filter.remove(digest)
                    elif not cuckoo_filter.add(digest):
                        yield bucket, None
                        break
                else:
                    yield bucket, bytes(cuckoo_filter)

        return map_rows(
            self._after_their_filters(digests.select("digest"), "digest"),
            update_buckets,
            FILTERS_SCHEMA,
        )

    def _after_their_filters(self, rows: DataFrame, sort_col: str) -> DataFrame:
        return self._by_bucket(
            self.rows.unionByName(rows.select(self._bucket(), "*"), True), sort_col
        )

    def _by_bucket(self, rows: DataFrame, sort_col: str) -> DataFrame:
        return rows.repartitionById(self._buckets, "bucket").sortWithinPartitions(
            "bucket", sort_col
        )

    def _bucket(self) -> Column:
        """Compute a digest's bucket id the same way Spark bucketing does, so each task writes one content file."""
        return pmod(F.hash("digest"), lit(self._buckets)).alias("bucket")


def _rebuild_filters(rows: Iterator[tuple]) -> Iterator[tuple]:
    for bucket, bucket_rows in groupby(rows, itemgetter(0)):
        yield bucket, bytes(CuckooFilter.holding([digest for _, digest in bucket_rows]))
