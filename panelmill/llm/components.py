"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from panelmill.llm.joins import lookup_join
from panelmill.storage.scratch import materialize


def connected_components(
    edges: DataFrame, max_local_edges: int = 500_000, seed: int = 0
) -> DataFrame:
    """Return (node, label) for every node in `edges` (a, b), with one label per connected component.

    Each round merges every node into the node with the lowest seeded hash among itself and its neighbors, then
    recurses on the contracted graph. This takes a logarithmic number of rounds (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions"). Once at most `max_local_edges` edges remain, a single task
    finishes the labeling with union-find.
    """
    edges = materialize(edges)
    if edges.count() <= max_local_edges:
        return edges.coalesce(1).mapInArrow(
            _label_components_locally, "node long, label long"
        )

    endpoints = array("a", "b")
    neighbors = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("other")
    )
    min_hash_neighbor = min_by("other", xxhash64(lit(seed), "other"))
    leaders = materialize(
        neighbors.groupBy("node").agg(min_hash_neighbor.alias("leader"))
    )

    relabeled = lookup_join(edges, leaders.toDF("a", "leader_a"), "a", "b")
    relabeled = lookup_join(relabeled, leaders.toDF("b", "leader_b"), "b", "a").where(
        "leader_a != leader_b"
    )
    contracted = relabeled.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
    labels = connected_components(contracted, max_local_edges, seed + 1).toDF(
        "leader", "label"
    )
    return lookup_join(leaders, labels, "leader", "node").select(
        "node", coalesce("label", "leader").alias("label")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing `left[i]` and `right[i]` using vectorized union-find.

    `roots` maps each element to the smallest element in its set.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = union_sets(
            np.arange(len(nodes)), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
