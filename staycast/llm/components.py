"""Distributed connected components for graphs of any size.

In each iteration, every task contracts its partition's edges into stars, and a large-star step
then merges stars across partitions (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014). Edges are partitioned by their larger endpoint, so the centre of a huge star
does not cause partition skew. Each iteration is materialized to shared storage. The large-star
step is skipped when all edges fit in a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import lookup_join
from staycast.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Edges are taken from the first two columns and are read twice. Direction, duplicates, self-loops
    and null endpoints are ignored. The result is itself an edge list with the same components.
    """
    endpoint_columns = edges_df.columns[:2]
    edges_df = edges_df.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges_df = edges_df.filter("node != root")
    while (n_partitions := math.ceil(edges_df.count() / edges_per_task)) > 1:
        stars_df = _contract_edges(edges_df.repartition(n_partitions, "node"))
        if _are_disjoint_stars(stars_df):
            return stars_df
        edges_df = materialize(_large_star(stars_df), "links")
    return _contract_edges(edges_df.coalesce(1))


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an edge list and their roots (each component's smallest node)."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.concat_batches(partition_batches).columns
            )
            yield pa.record_batch(
                list(find_component_roots(*endpoints)), ["node", "root"]
            )

    return materialize(
        edges_df.mapInArrow(contract_partition, "node long, root long"), "stars"
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that every leaf has exactly one root and is not itself a root."""
    roles_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_root)"
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("n_roles")
    )
    return role_counts_df.filter("n_roles > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"])
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()
