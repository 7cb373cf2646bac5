"""Near-duplicate clustering that avoids all-pairs comparison within a cluster.

1. Sketch every document and deduplicate exact copies, keeping the smallest id as the representative.
2. Build posting lists of the sketch hashes to find overlapping sketches. Compare each member of a list only with the
   list's leader: first by the estimate from their union sketch and, if that passes, by exact similarity.
3. Prune lists whose members are now all in one component, as they cannot change the result regardless of length.
   Reindex the members of the other lists by their full shingle sets, where the bounds are exact, and compare them
   with the new leaders.
4. Compare all remaining cross-component pairs that satisfy the exact bounds, so no edge that would change a cluster
   is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from orderlake.llm.documents import select_texts_by_id, join_ids, deduplicate_by_id
from orderlake.llm.near_dedup import lists
from orderlake.llm.near_dedup.components import (
    find_document_components,
    relabel_by_min_id,
)
from orderlake.llm.near_dedup.sketches import Similarity
from orderlake.operators.joins import broadcast_if_small, lookup
from orderlake.sources.scratch import materialize


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` per document.

    Null or blank texts have no shingles and never match. Texts are compared in full regardless of length, and the
    similarity threshold is inclusive. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    text. Other columns are ignored; empty input produces no rows.
    """
    texts = select_texts_by_id(documents)
    sketches = materialize(similarity.sketches(texts))
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("count")
    )
    duplicates = lookup(
        sketches.select("doc_id", "digest"),
        digest_stats.filter("count > 1"),
        "digest",
        "inner",
    )
    duplicates = broadcast_if_small(
        materialize(
            duplicates.filter("doc_id != original").select("doc_id", "original")
        )
    )

    components = _find_duplicate_components(
        texts, sketches.join(duplicates, "doc_id", "left_anti"), similarity
    )
    components = broadcast_if_small(
        materialize(relabel_by_min_id(components).toDF("original", "component"))
    )
    members = sketches.join(duplicates, "doc_id", "left").withColumn(
        "original", coalesce("original", "doc_id")
    )
    component = coalesce("component", "original")
    return lookup(members, components, "original").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` cluster, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return join_ids(
        documents,
        near_duplicate_groups(documents, similarity).filter("NOT kept"),
        "left_anti",
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    postings = materialize(
        lists.build_prefix_postings(
            sketches, similarity.least_agreement(), similarity.sketch_size
        )
    )
    candidate_ids = broadcast_if_small(
        materialize(postings.select("doc_id").distinct())
    )
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))
    linker = _PairLinker(
        texts, sketches.join(candidate_ids, "doc_id", "left_semi"), similarity
    )

    postings = linker.compare_with_leaders(postings)
    if not postings.isEmpty():
        linker.narrow_to(postings)
        postings = materialize(
            lists.build_prefix_postings(
                similarity.full_sets(linker.texts), similarity.percent, 100
            )
        )
        postings = linker.unsettled(
            materialize(lists.filter_candidate_postings(postings, similarity.percent))
        )
    if not postings.isEmpty():
        postings = linker.compare_with_leaders(postings)
    if not postings.isEmpty():
        linker.compare(lists.find_cross_component_pairs(postings, similarity.percent))
    return linker.components


class _PairLinker:
    """Compares candidate document pairs and incrementally updates the connected components."""

    def __init__(
        self, texts: DataFrame, sketches: DataFrame, similarity: Similarity
    ) -> None:
        self.texts = texts
        self.components = texts.limit(0).select(
            "doc_id", col("doc_id").alias("component")
        )
        self._sketches = sketches.select("doc_id", "hashes")
        self._similarity = similarity

    def narrow_to(self, postings: DataFrame) -> None:
        """Filter the texts and sketches to the documents that appear in ``postings``."""
        candidate_ids = broadcast_if_small(
            materialize(postings.select("doc_id").distinct())
        )
        self.texts = self.texts.join(candidate_ids, "doc_id", "left_semi")
        self._sketches = self._sketches.join(candidate_ids, "doc_id", "left_semi")

    def compare_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Compare each list's leader with its members in other components, and return the unresolved postings."""
        members = materialize(lists.with_leaders(postings).filter("doc_id != leader"))
        pairs = _join_pair_attributes(
            members.select("leader", "doc_id").toDF("a", "b").distinct(),
            self.components,
            "left",
        )
        self.compare(
            pairs.filter("coalesce(component_a, a) != coalesce(component_b, b)").select(
                "a", "b"
            )
        )
        return self.unsettled(members.drop("leader"))

    def compare(self, pairs: DataFrame) -> None:
        candidates = _join_pair_attributes(pairs, self._sketches).filter(
            self._similarity.may_link("hashes_a", "hashes_b")
        )
        edges = self._similarity.linked(
            _join_pair_attributes(candidates.select("a", "b"), self.texts)
        )
        self.components = broadcast_if_small(
            materialize(find_document_components(edges.union(self.components)))
        )

    def unsettled(self, postings: DataFrame) -> DataFrame:
        labelled = postings.drop("component").join(self.components, "doc_id", "left")
        return materialize(
            lists.unsettled(
                labelled.withColumn("component", coalesce("component", "doc_id"))
            )
        )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a (``doc_id``, value) table on both ``a`` and ``b``, suffixing the value column with ``_a`` and ``_b``."""
    for side in "ab":
        pairs = lookup(
            pairs, attributes.toDF(side, f"{attributes.columns[1]}_{side}"), side, how
        )
    return pairs
