"""Connected components of the document similarity graph, labelled by their minimum document id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.llm.tasks import Batches, Columns, map_columns
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup

# Distributed graph contraction stops at this edge count. The remaining edges take about 50 MB in a single task.
LAST_STEP_EDGES = 500_000


def find_document_components(edges: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in the edge list with its ``component``, labelled by an arbitrary member's id."""
    return connected_components(edges, _find_components_locally, LAST_STEP_EDGES).toDF(
        "doc_id", "component"
    )


def relabel_by_min_id(components: DataFrame) -> DataFrame:
    """Relabel each ``component`` with its minimum ``doc_id``."""
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return lookup(components, min_ids, "component").select(
        "doc_id", col("smallest").alias("component")
    )


def _find_components_locally(edges: DataFrame) -> DataFrame:
    return map_columns(
        edges.coalesce(1), _hook_and_jump, "node bigint, component bigint"
    )


def _hook_and_jump(batches: Batches) -> Iterator[Columns]:
    """Hook each root to its smallest adjacent root and apply pointer jumping, until no edge connects two trees."""
    batches = list(batches)
    if not batches:
        return
    edges = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield nodes, nodes[roots]
