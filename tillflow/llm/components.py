"""Connected components for graphs too large for a single machine.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), with the small-star step extended to a union-find over each batch of edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tillflow.operators.joins import salted_join
from tillflow.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots[has_parent]]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key_col`` so that all rows with the same key are in one batch."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[key_col].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        yield combined[:last_key_start]
        carryover = [combined[last_key_start:]]
    yield from carryover


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        nodes, parents = to_star_edges(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given ``node, parent`` edges, map each non-root node to its root, the smallest node in its component.

    Pass edges that each task has already reduced with :func:`to_star_edges`. Edges are grouped by their larger
    endpoint, which then has at most one edge per batch. Only the join on the smaller endpoint is skewed by the root
    of a large component, so that join is salted.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoint(by_node.mapInArrow(_merge_batches, EDGE_SCHEMA))
        grandparents = checkpoint(
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"), expr("count(*) > 1 AS forked"))
            .withColumnRenamed("node", "parent")
        )
        joined = checkpoint(salted_join(edges, grandparents, ["parent"]))
        unconverged = (
            grandparents.filter("forked")
            .select("parent")
            .union(joined.dropna().select("parent"))
        )
        if not unconverged.count():
            return edges
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))
