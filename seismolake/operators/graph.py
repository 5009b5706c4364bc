"""Connected components and tree roots, in O(log n) iterations for a longest path of length n."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from seismolake.operators.sizing import (
    materialize_lookup,
    broadcast_if_small,
    total_bytes,
)
from seismolake.storage import materialize, materialize_with_metrics

# Once a graph has at most this many edges, it is processed locally in a single task.
LOCAL_EDGE_THRESHOLD_SETTING = "spark.seismolake.finishEdges"
DEFAULT_LOCAL_EDGE_THRESHOLD = 500_000


def _get_local_edge_threshold(graph: DataFrame) -> int:
    return int(
        graph.sparkSession.conf.get(
            LOCAL_EDGE_THRESHOLD_SETTING, str(DEFAULT_LOCAL_EDGE_THRESHOLD)
        )
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    unique_edges, metrics = materialize_with_metrics(
        normalized.distinct(), edges=count("*")
    )
    return unique_edges, metrics["edges"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge ``a``-``b``.

    Each iteration contracts every node into the node with the smallest hash among itself and its
    neighbours. Reseeding the hash per iteration shrinks any graph, even a long path, by a constant
    factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The label
    is an arbitrary member of the component.
    """
    edges, edge_count = _deduplicate_edges(edges)
    contractions = []
    while edge_count > _get_local_edge_threshold(edges):
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        hub = expr(
            f"min(struct(xxhash64({len(contractions)}, other), other)).other AS hub"
        )
        contractions.append(materialize(adjacency.groupBy("node").agg(hub)))
        hubs = broadcast_if_small(contractions[-1])
        contracted = edges.join(hubs.toDF("a", "hub_a"), "a").join(
            hubs.toDF("b", "hub_b"), "b"
        )
        edges, edge_count = _deduplicate_edges(
            contracted.selectExpr("hub_a AS a", "hub_b AS b")
        )

    labels = edges.repartition(1).mapInPandas(
        _label_components_locally, edges.toDF("node", "component").schema
    )
    for hubs in reversed(contractions):
        labelled = hubs.join(labels.toDF("hub", "component"), "hub", "left")
        labels = materialize(
            labelled.selectExpr("node", "nvl(component, hub) AS component")
        )
    return labels


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return each node's smallest reachable node id, using union-find with path compression."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _label_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Compute the connected components of a small graph in memory."""
    edges = [batch.to_numpy() for batch in batches]
    if not edges:
        return
    # Sort the nodes so that labels are deterministic across task retries.
    endpoints, nodes = pd.factorize(np.concatenate(edges).ravel(), sort=True)
    root = find_min_reachable_nodes(endpoints[0::2], endpoints[1::2], len(nodes))
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def find_roots(edges: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest."""
    return _resolve_roots(
        edges.selectExpr("*", "parent AS root", "1 AS depth"),
        _get_local_edge_threshold(edges),
    )


def _resolve_roots(pointers: DataFrame, local_edge_threshold: int) -> DataFrame:
    """Resolve ancestor pointers to their roots by recursive pointer jumping.

    Only referenced nodes need further work, and there are fewer at each recursion level. Their
    pointers are advanced three times, so the distance covered grows fourfold per level.
    """
    pointers = materialize(pointers)
    referenced_nodes = pointers.selectExpr("root AS node").distinct()
    ancestors = pointers.select("node", "root", "depth").join(
        referenced_nodes, "node", "left_semi"
    )
    ancestors, metrics = materialize_with_metrics(
        ancestors, edges=count("*"), bytes=total_bytes(ancestors)
    )
    if metrics["edges"] <= local_edge_threshold:
        resolved = ancestors.repartition(1).mapInPandas(
            _resolve_roots_locally, ancestors.schema.toNullable()
        )
    else:
        lookup = broadcast_if_small(ancestors, metrics["bytes"])
        resolved = _resolve_roots(
            _advance_pointers(
                _advance_pointers(_advance_pointers(ancestors, lookup), lookup), lookup
            ),
            local_edge_threshold,
        )
    return _advance_pointers(pointers, materialize_lookup(resolved))


def _advance_pointers(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Advance each pointer to its target's ancestor in ``lookup``, if any, and sum the depths."""
    updates = {"root": expr("nvl(next, root)"), "depth": expr("depth + nvl(more, 0)")}
    joined = pointers.join(lookup.toDF("root", "next", "more"), "root", "left")
    return joined.withColumns(updates).select(*pointers.columns)


def _resolve_roots_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Resolve the roots of a small forest in memory by pointer doubling."""
    pdfs = list(batches)
    if not pdfs:
        return
    forest = pd.concat(pdfs)
    root = forest["root"].to_numpy(copy=True)
    depth = forest["depth"].to_numpy(copy=True)
    target_idx = pd.Index(forest["node"]).get_indexer(root)
    while (unresolved := target_idx >= 0).any():
        ancestor_idx = target_idx[unresolved]
        depth[unresolved] += depth[ancestor_idx]
        root[unresolved], target_idx[unresolved] = (
            root[ancestor_idx],
            target_idx[ancestor_idx],
        )
    yield forest.assign(root=root, depth=depth)
