"""Connected components over an edge list, used to cluster near-duplicates."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from tickertone.cluster import materialize, materialize_to_parquet

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["id"], edges["component_id"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(*np.split(endpoints, 2), len(nodes))]
    return pa.table(
        {"id": nodes[roots != nodes], "component_id": roots[roots != nodes]}
    )


def connected_components(
    pairs_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` to a ``component_id``, the smallest id in its component, given two columns of non-null ids.

    The root (smallest id) of each component has no output row. Each iteration contracts every task's edges into stars
    around their smallest ids, then applies pointer jumping, so path lengths shrink by at least half. Edges are grouped
    by source node, never by root, so no task has to hold a giant component. Every iteration is checkpointed to shared
    storage.
    """
    edges = materialize(pairs_df.toDF("id", "component_id"))
    num_groups = max(1, math.ceil(edges.count() / links_per_task))
    # Node degree is initially unbounded; after one contraction a node has at most one outgoing edge per group.
    partition_keys = ["id", "component_id"]
    while True:
        grouped = edges.withColumn(
            "group", pmod(xxhash64(*partition_keys), num_groups)
        ).groupBy("group")
        edges = materialize(
            grouped.applyInArrow(_contract_edges, "id long, component_id long")
        )
        partition_keys = ["id"]
        endpoints_df = edges.select("id").union(edges.select("component_id").distinct())
        if endpoints_df.groupBy("id").count().filter(col("count") > 1).isEmpty():
            return edges
        parents_df = materialize_to_parquet(
            edges.groupBy("id")
            .agg(F.min("component_id"))
            .toDF("component_id", "target")
        )
        edges = edges.join(parents_df, "component_id", "left").select(
            "id", coalesce("target", "component_id").alias("component_id")
        )
