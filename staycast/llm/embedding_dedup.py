"""Embedding deduplication using lattice LSH for candidate pairs and exact cosine verification.

Exact duplicates are collapsed first. In a hot bucket (a heavily populated lattice cell), vectors
within half the threshold angle of the centroid form a clique, so their edges are counted without
pairwise comparison. The remaining comparisons are split into tiles, so that no task has to hold an
entire bucket.

Each label's tiles are hash-partitioned into packs of bounded size, and a vector is shuffled once
per pack that needs it rather than once per bucket. A pair may collide in many buckets but is only
counted in the first, so tasks emit an edge count and a spanning edge per vector instead of the
pairs themselves.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.components import connected_components, find_component_roots
from staycast.llm.frames import join_aggregate
from staycast.llm.lattice import LatticeHash
from staycast.llm.tiles import assign_candidate_tiles
from staycast.sources.scratch import materialize

BLOCK_SIZE = 512
VISITS_PER_PACK = 100_000

_VECTORS_PER_BATCH = 32
_HOT_BUCKET_SAMPLING = 8
_ROUNDING_MARGIN = 1e-9
_IS_COMPARABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    block_size: int = BLOCK_SIZE,
    visits_per_pack: int = VISITS_PER_PACK,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label` and `embedding` dimension and their cosine
    similarity, in double precision, is at least `min_cosine`. Each component is identified by its
    smallest id, which is marked as `kept`. A row has no links if its id or label is null, or its
    vector is null, empty, zero or has a null or non-finite element. Rows with the same id are all
    returned, but are treated as one node using their maximum (label, embedding). Empty input
    produces an empty result. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_vectors = materialize(
        vectors.filter(_IS_COMPARABLE)
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "embedding")).alias("value"))
        .selectExpr("vec_id", "value.*", "unhex(sha2(to_json(value), 256)) AS digest"),
        "vectors",
    )
    digests = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    members = materialize(
        join_aggregate(valid_vectors, digests, "digest").drop("digest"), "members"
    )
    distinct = members.filter("vec_id = node")
    (max_label_count,) = distinct.groupBy("label").count().agg(F.max("count")).first()
    method = LatticeHash.sized_for(max_label_count or 0, min_cosine)
    nodes = materialize(_with_cells(distinct, method), "nodes")
    cliques = materialize(_find_cliques(nodes, method, block_size), "cliques")
    grouped = nodes.join(cliques, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    probes = materialize(_shared_bucket_probes(grouped, method), "visits")
    tiles = materialize(
        assign_candidate_tiles(probes, "site", "node", block_size), "tiles"
    )
    matches = materialize(
        _compare(tiles, nodes, method, visits_per_pack), "found"
    ).union(cliques)
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(matches.select("node", "root"))
    clustered = join_aggregate(
        members, degrees.join(roots, "node", "left"), "node", "left"
    )
    return (
        vectors.join(clustered, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _with_cells(nodes: DataFrame, method: LatticeHash) -> DataFrame:
    """Add the LSH `cells`, the blocking key `space` (label and dimension), and its hash."""

    @F.arrow_udf("array<long>")
    def compute_cells(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(dims), method.tables, method.probes + 1), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            for batch in np.array_split(rows, -(-len(rows) // _VECTORS_PER_BATCH)):
                keys[batch] = method.cells(_normalize_rows(embeddings.take(batch)))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    space = F.struct("label", F.size("embedding").alias("length"))
    columns = {
        "space": space,
        "space_key": F.xxhash64(space),
        "cells": compute_cells("embedding"),
    }
    return nodes.withColumns(columns).select("node", "copies", "embedding", *columns)


def _visits(nodes: DataFrame) -> DataFrame:
    """Explode `cells` to one probe per node and `slot`. `site` is the (space, cell) bucket key."""
    probes = nodes.select("*", F.posexplode("cells").alias("slot", "cell"))
    return probes.withColumn("site", F.xxhash64("space_key", "cell"))


def _shared_bucket_probes(nodes: DataFrame, method: LatticeHash) -> DataFrame:
    """Return probes of buckets that are primary for some node and probed by multiple groups."""
    probes = _visits(nodes).select("site", "space_key", "node", "group", "slot")
    is_shared = f"min(group) < max(group) AND min(slot % {method.probes + 1}) = 0"
    shared = (
        probes.groupBy("site")
        .agg(F.expr(is_shared).alias("is_shared"))
        .filter("is_shared")
    )
    return join_aggregate(probes, shared.select("site"), "site")


def _find_cliques(nodes: DataFrame, method: LatticeHash, block_size: int) -> DataFrame:
    """Return each clique `node`, its in-clique `n_links`, and the clique's smallest id as `root`.

    Each node is tested against the largest bucket it probes among those exceeding `block_size`.
    Bucket sizes are estimated from a sample, which only affects whether a link is counted in a
    clique or found by pairwise comparison.
    """

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (s, x) -> s + x)"

    sampled_probes = _visits(
        nodes.filter(F.xxhash64("node") % _HOT_BUCKET_SAMPLING == 0)
    )
    hot_buckets = sampled_probes.groupBy("site").agg(
        (F.count("*") * _HOT_BUCKET_SAMPLING).alias("n")
    )
    candidates = materialize(
        join_aggregate(
            _visits(nodes), hot_buckets.filter(F.col("n") > block_size), "site"
        )
        .groupBy("node")
        .agg(F.max(F.struct("n", "site"))["site"].alias("site"))
        .join(
            nodes.withColumn("norm", F.sqrt(F.expr(dot("embedding", "embedding")))),
            "node",
        )
        .filter("norm BETWEEN 1e-100 AND 1e100")
        .selectExpr(
            "site", "node", "copies", "transform(embedding, x -> x / norm) AS unit"
        ),
        "gathered",
    )
    centroids = (
        candidates.select("site", F.posexplode("unit"))
        .groupBy("site", "pos")
        .agg(F.avg("col").alias("x"))
        .groupBy("site")
        .agg(F.expr("sort_array(collect_list(struct(pos, x))).x AS mean"))
    )
    half_angle_cosine = math.sqrt((1 + method.min_cosine) / 2) + _ROUNDING_MARGIN
    inliers = join_aggregate(candidates, centroids, "site").filter(
        f"{dot('unit', 'mean')} > {half_angle_cosine!r}D * sqrt({dot('mean', 'mean')})"
    )
    stats = inliers.groupBy("site").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    members = join_aggregate(inliers, stats, "site")
    return members.selectExpr("node", "total - copies AS n_links", "root")


def _compare(
    tiles: DataFrame, nodes: DataFrame, method: LatticeHash, per_pack: int
) -> DataFrame:
    """Verify candidate pairs and return each linked `node` with its per-pack `n_links` and `root`."""
    n_packs = tiles.groupBy("space_key").agg(
        F.ceil(F.count("*") / per_pack).alias("n_packs")
    )
    pack_id = F.pmod(F.xxhash64("site", "low_block", "high_block"), "n_packs").alias(
        "pack"
    )
    assignments = (
        join_aggregate(tiles, n_packs, "space_key")
        .groupBy("node", "group", pack_id)
        .agg(
            F.collect_list(F.struct("slot", "block", "low_block", "high_block")).alias(
                "visits"
            )
        )
    )

    def compare_pack(members: pa.Table) -> pa.Table:
        return _VectorPack(members, method).links()

    packs = assignments.join(nodes, "node").groupBy("space", "pack")
    return packs.applyInArrow(compare_pack, "node long, n_links long, root long")


class _VectorPack:
    """The vectors needed to compare a batch of tiles, sorted by node id."""

    def __init__(self, members: pa.Table, method: LatticeHash) -> None:
        members = members.sort_by("node").combine_chunks().to_batches()[0]
        self._min_cosine = method.min_cosine
        self._ids = members["node"].to_numpy()
        self._copies = members["copies"].to_numpy()
        self._units = _normalize_rows(members["embedding"])
        self._cells = (
            members["cells"]
            .flatten()
            .to_numpy()
            .reshape(len(members), method.tables, -1)
        )
        self._visits = members["visits"]
        self._groups = members["group"].to_numpy()

    def links(self) -> pa.Table:
        n_links = np.zeros(len(self._ids), np.int64)
        roots = np.arange(len(self._ids))
        spanning_edges = [(roots[:0], roots[:0])]
        for cell, left, right in self._close_pairs():
            is_first_collision = self._first_meeting(left, right) == cell
            if is_first_collision.any():
                left = left[is_first_collision]
                right = right[is_first_collision]
                np.add.at(n_links, left, self._copies[right])
                np.add.at(n_links, right, self._copies[left])
                spanning_edges.append(find_component_roots(left, right))
        rows, root_rows = find_component_roots(
            *map(np.concatenate, zip(*spanning_edges))
        )
        roots[rows] = root_rows
        result = pa.table(
            {"node": self._ids, "n_links": n_links, "root": self._ids[roots]}
        )
        return result.filter(n_links > 0)

    def _close_pairs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each tile's cell and matching (lower, higher) rows, skipping same-clique pairs."""
        rows = self._visits.value_parent_indices().to_numpy()
        slot, block, low, high = (
            field.to_numpy() for field in self._visits.flatten().flatten()
        )
        tiles = np.column_stack(
            [self._cells.reshape(len(self._ids), -1)[rows, slot], low, high]
        )
        order = np.lexsort(tiles.T)
        is_tile_boundary = np.diff(tiles[order], axis=0).any(axis=1)
        for probes in np.split(order, np.flatnonzero(is_tile_boundary) + 1):
            cell, low_block, high_block = tiles[probes[0]].tolist()
            left = right = rows[probes]
            if low_block != high_block:
                left, right = (
                    left[block[probes] == low_block],
                    left[block[probes] == high_block],
                )
            is_similar = self._units[left] @ self._units[right].T >= self._min_cosine
            i, j = np.nonzero(
                is_similar & (self._groups[left, None] != self._groups[right])
            )
            if low_block == high_block:
                i, j = i[i < j], j[i < j]
            if len(i):
                yield cell, np.minimum(left[i], right[j]), np.maximum(left[i], right[j])

    def _first_meeting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's first cell that is primary for one row and probed by the other, or 0."""
        first_cells = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        for table in self._cells.transpose(1, 0, 2):
            for indexed, query in ((left, right), (right, left)):
                primary_cells = table[indexed[pending], 0]
                collides = (table[query[pending]] == primary_cells[:, None]).any(axis=1)
                first_cells[pending[collides]] = primary_cells[collides]
                pending = pending[~collides]
                if not len(pending):
                    return first_cells
        return first_cells


def _normalize_rows(embeddings: pa.Array) -> np.ndarray:
    rows = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    # Scale by a power of two first to avoid overflow or underflow when computing the L2 norm.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
