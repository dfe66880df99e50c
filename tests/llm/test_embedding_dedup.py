import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import embedding_dedup
from staycast.llm.embedding_dedup import find_near_duplicate_vectors
from staycast.llm.lattice import ROOTS, LatticeHash, nearest_points
from staycast.llm.queries import near_duplicate_embeddings
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_connected_components, stored, table


def _create_vectors_df(spark, rows):
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>, label int")
    return vectors_df.withColumns(
        dict.fromkeys(["node", "cells", "n_links", "space"], F.lit("extra"))
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _all_pairs_reference(rows) -> list[tuple]:
    ids, embeddings, labels = map(np.array, zip(*rows))
    normalized = _units(embeddings.astype(np.float32).astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def test_decodes_to_nearest_lattice_point():
    blocks = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    points = nearest_points(blocks)
    assert len(ROOTS) == 240 and (points.sum(axis=1) % 2 == 0).all()
    assert (
        np.isin(points % 1, [0, 0.5]).all() and (np.ptp(points % 1, axis=1) == 0).all()
    )
    assert ((blocks - points) @ ROOTS.T <= 1 + 1e-12).all()


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_dissimilar_pairs():
    rng = np.random.default_rng(1)
    anchors, orthogonal = _units(rng.normal(size=(1500, 64))), rng.normal(
        size=(1500, 64)
    )
    orthogonal = _units(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )

    def collision_rate(cosine: float, lsh: LatticeHash) -> float:
        a, b = map(
            lsh.cells,
            (anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal),
        )
        return ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(axis=(1, 2)).mean()

    small_lsh, large_lsh = (
        LatticeHash.sized_for(n_vectors, 0.93) for n_vectors in (10**4, 10**7)
    )
    assert min(collision_rate(0.93, lsh) for lsh in (small_lsh, large_lsh)) > 0.997
    assert collision_rate(0.93, replace(small_lsh, probes=0)) < 0.99
    assert collision_rate(0.3, large_lsh) < collision_rate(0.3, small_lsh) / 5 < 0.02


@pytest.mark.parametrize(
    "sizes", [(), (16, 2000)], ids=["whole cells", "tiles and packs"]
)
def test_matches_all_pairs_reference_with_clusters_duplicates_and_labels(spark, sizes):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 32))[[0] * 110 + list(range(40)) * 5]
    points = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.35, (len(centroids), 1)
    )
    points = np.concatenate([points, points[[3] * 40 + [200] * 3]])
    rows = [
        (7 * n - 50, point.tolist(), int(n % 9 == 0)) for n, point in enumerate(points)
    ]
    result_df = find_near_duplicate_vectors(
        _create_vectors_df(spark, rows), 0.93, *sizes
    )
    assert_same_rows(result_df, _all_pairs_reference(rows))


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_compare = embedding_dedup._compare

    def compare_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    points = 1 + np.random.default_rng(3).normal(scale=0.01, size=(6000, 16))
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    result_df = find_near_duplicate_vectors(_create_vectors_df(spark, rows), 0.93)
    assert_same_rows(result_df, [(n, 5999, 0, n == 0) for n in range(6000)])
    assert tile_counts == [0]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [1.0, 2.0], 0),
        (30, [1e-30, 2e-30], 0),
        *[(31, [1e30, 2e30], 0)] * 2,
    ]
    matched = [(30, 1, 30, True), *[(31, 1, 30, False)] * 2]
    assert_same_rows(
        find_near_duplicate_vectors(_create_vectors_df(spark, rows), 0.93),
        unmatched + matched,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(_create_vectors_df(spark, []), 0.93).isEmpty()


def test_query_matches_all_pairs_reference(spark, medium_dir):
    expected = _all_pairs_reference(
        stored(medium_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(near_duplicate_embeddings(spark, medium_dir), expected)
