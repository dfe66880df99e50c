"""Tests comparing grouped blocks and bitmasks with row-wise tree traversal."""

import gc
import pickle
from functools import partial

import numpy as np
import pytest

from staycast.ml import boosting, growing, streamed
from staycast.ml.growing import TreeGrower, BitLayout
from staycast.ml.streamed import GroupedBlock, argsort_similar_rows

BIN_COUNTS = [11, 14, 10, 6, 6, 8, 18, 3, 3, 13, 33, 3, 28, 92, 253, 7]


def _generate_binned_rows(
    bin_counts: list[int], n_rows: int, skewed: bool
) -> tuple[BitLayout, tuple]:
    """Generate bit-packed rows. If `skewed`, all but the last two inputs fall mostly in one bin."""
    rng = np.random.default_rng(8)
    starts = np.cumsum([0, *bin_counts])
    bins = rng.integers(0, np.array(bin_counts)[:, None], (len(bin_counts), n_rows))
    if skewed:
        bins[:-2] *= rng.random(bins[:-2].shape) < 0.03
    weights = np.where(rng.random(n_rows) < 0.05, 300, 1).astype(np.uint16)
    positives = rng.binomial(weights, 0.1 + 0.2 * (bins.sum(axis=0) % 5)).astype(
        np.uint16
    )
    layout = BitLayout(starts.tolist())
    return layout, (layout.pack(bins + starts[:-1, None]), weights, positives)


def _build_grouped_blocks(columns: tuple, n_blocks: int) -> list[GroupedBlock]:
    chunks = np.array_split(argsort_similar_rows(*columns), n_blocks)
    return [
        GroupedBlock.of_rows(*(col.take(indices, -1) for col in columns))
        for indices in chunks
    ]


@pytest.mark.parametrize("skewed", [True, False], ids=["skewed", "even"])
@pytest.mark.parametrize(
    ("sizes", "n_rows", "depth"),
    [
        (BIN_COUNTS, 20_000, 12),
        (BIN_COUNTS, 1, 2),
        ([4], 2000, 3),
        ([70_000, 5, 4096], 3000, 4),
    ],
)
def test_streamed_and_in_place_training_produce_same_trees(
    sizes, n_rows, depth, skewed
):
    layout, columns = _generate_binned_rows(sizes, n_rows, skewed)
    candidate_splits = [
        (input_index, start, stop)
        for input_index, (first_bin, end_bin) in enumerate(
            zip(layout.starts, layout.starts[1:])
        )
        for start in range(first_bin + 1, end_bin)
        for stop in (start + 1, end_bin)
    ]
    grower = TreeGrower(
        layout.starts[-1], *np.array(candidate_splits).T, 0.3, depth, 1.0, 0.01
    )
    blocks = _build_grouped_blocks(columns, min(3, n_rows))
    margins = [np.full(block.sizes.sum(), -0.5) for block in blocks]

    def build_histograms(tree, target_nodes):
        masks = (
            streamed.node_masks(layout, tree, target_nodes) if len(tree) > 1 else None
        )
        sums = streamed.compute_histograms(
            layout, 10 * n_rows, masks, len(target_nodes), zip(blocks, margins)
        )
        return growing.sum_sparse(list(sums))

    for expected in grower.grow_in_place(layout, -0.5, 3, columns):
        tree = grower.grow_tree(len(sizes), build_histograms)
        assert np.array_equal(tree, expected)
        leaves = streamed.leaf_masks(layout, tree)
        margins = streamed.update_margins(layout, *leaves, zip(blocks, margins))


@pytest.mark.parametrize(
    ("skewed", "share"), [(True, 0.5), (False, 1)], ids=["skewed", "even"]
)
def test_grouping_reduces_serialized_size(skewed, share):
    _, columns = _generate_binned_rows(BIN_COUNTS, 50_000, skewed)
    blocks = list(map(tuple, _build_grouped_blocks(columns, 2)))
    assert len(pickle.dumps(blocks)) < share * len(pickle.dumps(columns))


def test_worker_excludes_library_objects_from_gc(spark):
    count_objects = boosting._broadcast_function(lambda _: len(gc.get_objects()))
    assert spark.sparkContext.parallelize(range(4), 4).map(count_objects).max() < 15_000


def test_worker_deserializes_broadcast_function_once(spark):
    count_calls = boosting._broadcast_function(partial(next, iter(range(9))))
    assert spark.sparkContext.parallelize(range(4), 1).map(count_calls).collect() == [
        0,
        1,
        2,
        3,
    ]


def test_histograms_skip_unpacking_once_enough_rows_accumulate(monkeypatch):
    layout, (words, weights, _) = _generate_binned_rows(
        BIN_COUNTS, 20_000, skewed=False
    )
    batches = [(words[:, i::10], weights[i::10] + 1j, 0) for i in range(10)]
    expected = sum(layout.histograms([batch], 2, 0) for batch in batches)
    monkeypatch.delattr(BitLayout, "unpack")
    assert np.array_equal(layout.histograms(batches, 2, 0), expected)


def test_skips_groups_that_cannot_reach_target_nodes():
    words = np.array([np.arange(1000) // 100, np.arange(1000) % 100], np.uint16)
    block = GroupedBlock.of_rows(words, *np.ones((2, 1000), np.uint8))
    lookup = {
        0: (np.arange(10) == 7).view(np.uint8),
        1: (np.arange(100) < 5).view(np.uint8),
    }
    [(_, row_indices, bits)] = block.node_bits([lookup])
    assert len(row_indices) == 100 and row_indices[bits != 0].tolist() == list(
        range(700, 705)
    )
