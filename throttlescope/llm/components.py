"""Distributed connected components using local contraction.

Each iteration merges every node into the neighbour with the lowest random priority, which shrinks
the graph by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Contraction repeats until the
remaining edge count is small enough for a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.operators.frames import aggregate, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the minimum node ID in its `component`."""
    return _compute_components(materialize(edges), edges_per_task, seed=0)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node ID reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _compute_components(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    if edges.count() <= edges_per_task:
        return edges.coalesce(1).mapInArrow(_finish, "node bigint, component bigint")
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    assignments = aggregate(
        neighbours, ["node"], hub=f"min_by(neighbour, xxhash64(neighbour, {seed}))"
    )
    hubs = materialize(assignments)
    # Label each contracted node with its smallest member ID to propagate the minimum across iterations.
    hub_labels = materialize(aggregate(hubs, ["hub"], merged="min(node)"))
    node_mapping = materialize(
        lookup_join(hubs, hub_labels, "hub", identity="node").drop("hub")
    )
    for _ in ("a", "b"):
        relabelled = lookup_join(
            edges, project(node_mapping, "merged", a="node"), "a", identity="b"
        )
        edges = materialize(relabelled.select("b", "merged").toDF("a", "b"))
    contracted_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b)", "greatest(a, b)")
        .toDF("a", "b")
    )
    components = materialize(
        _compute_components(
            materialize(contracted_edges.distinct()), edges_per_task, seed + 1
        )
    )
    labels = project(components, "component", merged="node")
    labelled = lookup_join(node_mapping, labels, "merged", "left", identity="node")
    return project(labelled, "node", component="coalesce(component, merged)")


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
