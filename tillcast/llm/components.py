"""Connected components from an edge list, for graphs of any size and topology."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillcast.llm.runtime import Batches, prepare_skew_join_lookup, map_batches
from tillcast.session import materialize

EDGE_SCHEMA = "left long, right long"
# The graph is contracted to at most this many edges, then resolved in a single task.
EDGES_PER_TASK = 250_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find, in memory, the smallest node reachable from each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the graph to edges from each node to the smallest node in its component."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), index[: len(left)], index[len(left) :])]
    return pa.record_batch({"left": nodes, "right": roots}).filter(nodes != roots)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a (``left``, ``right``) edge list to its ``component``.

    The component id is the smallest reachable node. That node has no output row, which
    ``with_component`` handles. Each round of randomised contraction relabels every node as its
    minimum-hash neighbour, removing a constant fraction of nodes, even in chains and around hubs.
    """
    edges = materialize(edges.select("left", "right").filter("left != right"))
    contractions = []
    for seed in count():
        if edges.count() <= edges_per_task:
            break
        contractions.append(materialize(_min_hash_neighbours(edges, seed)))
        for endpoint in ("left", "right"):
            edges = with_component(edges, contractions[-1], endpoint, endpoint)
        ordered = least("left", "right").alias("left"), greatest("left", "right").alias(
            "right"
        )
        edges = materialize(edges.filter("left != right").select(*ordered).distinct())

    labels = map_batches(
        edges.coalesce(1), _resolve_components_locally, EDGE_SCHEMA
    ).toDF("node", "component")
    if not contractions:
        return materialize(labels)
    for contraction in reversed(contractions):
        labels = materialize(
            with_component(contraction, labels, "component", "component")
        )
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    labels = with_component(
        labels, prepare_skew_join_lookup(min_nodes), "component", "component"
    )
    return materialize(labels.filter("node != component"))


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, out_col: str
) -> DataFrame:
    """Set ``out_col`` to the component of ``node_col``; unmatched nodes use their own id."""
    lookup = components.toDF("_node", "_component")
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(out_col, coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_endpoint(name: str):
        return struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))

    endpoints = edges.select(
        explode(array("left", "right")).alias("node"),
        least(hash_endpoint("left"), hash_endpoint("right")).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        min_by("best.node", "best.hash").alias("component")
    )


def _resolve_components_locally(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        yield spanning_edges(edges["left"].to_numpy(), edges["right"].to_numpy())
