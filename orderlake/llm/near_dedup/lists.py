"""Candidate pair generation using an inverted index of hash values.

A *posting* records that a document belongs to a posting list. Each document's hashes are ordered by ascending document
frequency. Two highly similar documents must share a hash early in that order, so only each document's prefix is
indexed (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006; Xiao, Wang, Lin and Yu, 2008). Boilerplate sorts last,
so it only generates candidates among documents that are mostly boilerplate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlake.operators.joins import lookup

_POSTINGS_PER_TILE = 1_000


def build_prefix_postings(
    hash_sets: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Build prefix-filtered postings for an overlap threshold of ``numerator / denominator``.

    Two documents share a posting list if their overlap is at least that fraction of each one's ``hashes``. Hashes
    that occur in exactly the same documents are merged into one list. Each posting has ``list_id``, ``doc_id``, the
    document's hash count (``size``), how many of those hashes also occur in another document (``shared``), and how
    many belong to this list or later ones (``remaining``).
    """
    postings = hash_sets.select(
        "doc_id", F.size("hashes").alias("size"), explode("hashes").alias("value")
    )
    list_aggs = count("*").alias("length"), bit_xor(xxhash64("doc_id")).alias("list_id")
    list_stats = postings.groupBy("value").agg(*list_aggs).filter("length > 1")
    shared = lookup(postings, list_stats, "value", "inner").repartition("doc_id")
    merged = shared.groupBy("doc_id", "size", "length", "list_id").count()

    suffix_window = Window.partitionBy("doc_id").orderBy(desc("length"), "list_id")
    doc_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = F.sum("count").over(suffix_window)
    total = F.sum("count").over(doc_window)
    size = col("size").cast("bigint")
    with_counts = merged.select(
        "list_id", "doc_id", size, total.alias("shared"), remaining.alias("remaining")
    )
    return with_counts.filter(col("remaining") * denominator >= col("size") * numerator)


def with_leaders(postings: DataFrame) -> DataFrame:
    """Add each list's ``leader``: the member with the least unique content, which is most likely to match others."""
    sort_key = struct(
        col("remaining") / col("size"), col("shared") / col("size"), -col("doc_id")
    )
    return lookup(
        postings,
        postings.groupBy("list_id").agg(max_by("doc_id", sort_key).alias("leader")),
        "list_id",
    )


def unsettled(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that span more than one ``component``."""
    list_stats = postings.groupBy("list_id").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return lookup(
        postings, list_stats.filter("mixed").select("list_id"), "list_id", "left_semi"
    )


def filter_candidate_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep the full-set postings whose size bounds allow ``percent`` similarity with some member of their list."""
    bounds = postings.groupBy("list_id").agg(
        F.min("size").alias("least"),
        F.max(_max_candidate_size(percent)).alias("farthest"),
    )
    with_bounds = lookup(postings, bounds, "list_id", "inner")
    is_candidate = (_max_candidate_size(percent) >= col("least")) & (
        col("size") <= col("farthest")
    )
    return with_bounds.filter(is_candidate).drop("least", "farthest")


def find_cross_component_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the cross-component pairs (``a``, ``b``) in full-set postings that could reach ``percent`` similarity.

    Members of a list's largest component are never joined to each other, so a large cluster with a few outliers
    costs the cluster size times the outlier count. Long lists are salted into tiles to spread them across tasks.
    """
    counts = postings.groupBy("list_id", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    list_stats = counts.groupBy("list_id").agg(
        largest, ceil(F.sum("count") / _POSTINGS_PER_TILE).alias("tiles")
    )
    members = lookup(postings, list_stats, "list_id", "inner")
    member = struct(
        "doc_id", "component", "size", _max_candidate_size(percent).alias("reach")
    )

    all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    outliers = members.filter("component != largest").select(
        "list_id", all_tiles, member.alias("x")
    )
    salted_members = members.select(
        "list_id", pmod(xxhash64("doc_id"), "tiles").alias("tile"), member.alias("y")
    )
    joined = outliers.join(salted_members, ["list_id", "tile"])
    candidates = joined.filter(
        "x.component != y.component AND x.size <= y.reach AND y.size <= x.reach"
    )
    pair_columns = least("x.doc_id", "y.doc_id").alias("a"), greatest(
        "x.doc_id", "y.doc_id"
    ).alias("b")
    return candidates.select(*pair_columns).distinct()


def _max_candidate_size(percent: int) -> Column:
    """Return the maximum set size a document can match, assuming their first shared hash is in this list."""
    return expr(f"remaining * {100 + percent} DIV {percent} - size")
