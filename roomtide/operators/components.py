"""Connected components of a graph stored as a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.session import runs_in_tasks
from roomtide.sources.scratch import materialize


@runs_in_tasks
def smallest_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to ``size - 1``."""
    parents = np.arange(size)
    while not np.array_equal(a := parents[left], b := parents[right]):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


@runs_in_tasks
def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the smallest node reachable through this partition's edges."""
    nodes = roots = np.empty(0, dtype=np.int64)
    for edges in batches:
        endpoints = np.concatenate([nodes, edges["a"], roots, edges["b"]])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[smallest_connected(len(nodes), *np.split(indices, 2))]
    yield pd.DataFrame({"node": nodes, "root": roots})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between BIGINT IDs ``a`` and ``b``.

    A component is identified by its smallest node. Each partition first computes its local
    components. A node with different roots in different partitions adds edges between those roots,
    and this much smaller graph is solved recursively, so long chains converge in few passes.
    """
    local_roots = materialize(
        edges.select("a", "b")
        .repartitionByRange("a", "b")
        .mapInPandas(_find_local_roots, "node BIGINT, root BIGINT")
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = (
        local_roots.join(min_roots, "node")
        .where(F.col("root") != F.col("component"))
        .select(F.col("component").alias("a"), F.col("root").alias("b"))
        .distinct()
    )
    if root_edges.isEmpty():
        return min_roots
    merged = connected_components(root_edges).toDF("component", "merged")
    return min_roots.join(merged, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
