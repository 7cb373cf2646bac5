"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from orderlake.operators.frames import explode_rows
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize


def connected_components(
    edges: DataFrame,
    solver: Callable[[DataFrame], DataFrame] | None = None,
    solver_max_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` that has a neighbour with a representative node of its ``component``.

    ``edges`` is an undirected edge list with two non-null columns. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours. This removes a constant fraction of the nodes for any topology, so
    a chain of n nodes takes about log n iterations, each on a smaller graph. Neighbours are aggregated and never
    collected, so there is no limit on node degree.

    If given, ``solver`` takes over once at most ``solver_max_edges`` edges remain. It receives them as columns
    ``a`` and ``b``, and returns their nodes and components.
    """
    edges = materialize(_simplify_edges(edges.toDF("a", "b")))
    mappings = []
    while edges.count() > solver_max_edges if solver else not edges.isEmpty():
        mapping = materialize(_lowest_neighbours(edges, seed=len(mappings)))
        edges = materialize(
            _simplify_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)
    if solver:
        mappings.append(materialize(solver(edges)))

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    lower = least(rank_by_hash("a"), rank_by_hash("b"))
    candidates = edges.select(
        explode_rows(
            {"node": col("a"), "lower": lower}, {"node": col("b"), "lower": lower}
        )
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative in ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(node_col, "_merged_into"), node_col)
    return joined.withColumn(node_col, coalesce("_merged_into", node_col)).drop(
        "_merged_into"
    )
