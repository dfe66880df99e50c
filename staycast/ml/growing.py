"""Histogram-based tree construction, shared by single-task and distributed training.

Each tree is fitted, using all inputs, to the log loss derivatives at the margins of the preceding
trees, with second-order gains and L2-regularized leaves (Chen and Guestrin, KDD 2016).

The gradient and Hessian are stored as the real and imaginary parts of a complex number, so NumPy
sums both in one pass. Both are integer multiples of `_FIXED_POINT_UNIT`, so sums of up to half a
billion are exact in double precision, and the trees do not depend on row order or partitioning.

This module imports nothing else from the package and is pickled by value with the tasks.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIXED_POINT_UNIT = 2.0**-24
_MIN_GAIN = 1e-6
_CELLS_PER_BATCH = 16_384
_WORD_BITS = 12

# Evaluating one split on all rows is much cheaper than looking up each row's split, so a tree's
# first splits, up to this many, use a full scan. Their child indices fit in a byte.
_SWEPT_SPLITS = 63

NO_SPLIT = -1

# A row goes right, to `child + 1`, if its bin for `input` is in [`start`, `stop`), and otherwise
# left, to `child`. A leaf's `child` points to itself.
NODE_DTYPE = np.dtype(
    [(name, np.intp) for name in ("candidate", "input", "start", "stop", "child")]
    + [("value", float)]
)


class BitLayout:
    """The position of each input's bin in a bit-packed row. Inputs with few bins share a word.

    If `entropy` is given, the highest-entropy inputs are packed into the first words, so that many
    rows have identical values in the remaining words.
    """

    def __init__(
        self, starts: Sequence[int], entropy: Sequence[float] | None = None
    ) -> None:
        self.starts = list(starts)
        self.bits = np.array([int(size - 1).bit_length() for size in np.diff(starts)])
        self.word, self.shift, used_bits = np.zeros((3, len(self.bits)), np.intp)
        effective_bits = (
            self.bits if entropy is None else np.minimum(self.bits, entropy)
        )
        order = np.argsort(-effective_bits, kind="stable")
        for input_idx in order:
            word = np.argmax(
                (used_bits == 0) | (used_bits + self.bits[input_idx] <= _WORD_BITS)
            )
            self.word[input_idx], self.shift[input_idx] = word, used_bits[word]
            used_bits[word] += self.bits[input_idx]
        self.word_bits = used_bits[used_bits > 0].tolist()
        self.inputs = [
            order[self.word[order] == i].tolist() for i in range(len(self.word_bits))
        ]
        self.word_type = np.min_scalar_type((1 << max(self.word_bits)) - 1)

    def input_of_bin(self) -> np.ndarray:
        return np.arange(len(self.bits)).repeat(np.diff(self.starts))

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack bin indices (input x row) into words (word x row)."""
        words = np.zeros((len(self.word_bits), bins.shape[1]), self.word_type)
        for column, offset, word, shift in zip(
            bins, self.starts, self.word, self.shift
        ):
            words[word] |= ((column.astype(np.intp) - offset) << shift).astype(
                self.word_type
            )
        return words

    def unpack(self, words: np.ndarray, input_idx: int) -> np.ndarray:
        """Extract one input's bin indices, relative to its first bin."""
        mask = (1 << int(self.bits[input_idx])) - 1
        shifted = words[self.word[input_idx]] >> int(self.shift[input_idx])
        return shifted.astype(np.min_scalar_type(mask), copy=False) & mask

    def histograms(
        self, batches: Iterable[tuple], n_nodes: int, n_rows: float
    ) -> np.ndarray:
        """Build histograms (node x bin) from batches of (words, derivatives, node positions).

        Once the rows seen for a word, or the expected `n_rows`, justify a dense table of all its
        values, derivatives are aggregated by word value in one pass for all its inputs, and then
        marginalized into bins. A batch with only a subset of the words passes them as a dict.
        """
        tables = {}
        pending = defaultdict(list)
        row_counts = Counter()
        for words, derivatives, node_positions in batches:
            for word in words if isinstance(words, dict) else range(len(words)):
                pending[word].append((words, derivatives, node_positions))
                row_counts[word] += len(derivatives)
                bits = self.word_bits[word]
                saved_passes = len(self.inputs[word]) - 1
                if (
                    max(row_counts[word], n_rows) * max(saved_passes, 1)
                    >= n_nodes << bits
                ):
                    if word not in tables:
                        tables[word] = np.zeros(n_nodes << bits, complex)
                    for values, weights, positions in pending.pop(word):
                        np.add.at(
                            tables[word], (positions << bits) + values[word], weights
                        )

        hists = np.zeros((n_nodes, self.starts[-1]), complex)
        for word, pending_batches in pending.items():
            for values, weights, positions in pending_batches:
                node_offsets = positions * np.intp(self.starts[-1])
                for input_idx in self.inputs[word]:
                    cells = hists.ravel()[self.starts[input_idx] :]
                    np.add.at(
                        cells, node_offsets + self.unpack(values, input_idx), weights
                    )
        for word, table in tables.items():
            for input_idx in reversed(self.inputs[word]):
                start, end = self.starts[input_idx : input_idx + 2]
                cube = table.reshape(n_nodes, 1 << self.bits[input_idx], -1)[
                    :, : end - start
                ]
                hists[:, start:end], table = cube.sum(axis=2), cube.sum(axis=1)
        return hists


class Block(NamedTuple):
    """Deduplicated training rows: packed bins (word x row), row counts and positive label counts."""

    words: np.ndarray
    copies: np.ndarray
    positives: np.ndarray

    def leaves(
        self,
        layout: BitLayout,
        tree: np.ndarray,
        nodes: np.ndarray | None = None,
        n_applied: int = 0,
    ) -> np.ndarray:
        """Return each row's leaf, starting from the root or from `nodes` after `n_applied` splits."""
        splits = np.flatnonzero(tree["candidate"] != NO_SPLIT)
        nodes = np.zeros(len(self.copies), np.uint8) if nodes is None else nodes.copy()
        top_splits = splits[n_applied:_SWEPT_SPLITS]
        deep_splits = splits[max(n_applied, _SWEPT_SPLITS) :]
        bins = {
            i: layout.unpack(self.words, i)
            for i in set(tree["input"][top_splits].tolist())
        }
        for node, (_, input_idx, start, stop, child, _) in zip(
            top_splits.tolist(), tree[top_splits].tolist()
        ):
            offset, end = layout.starts[input_idx : input_idx + 2]
            goes_right = bins[input_idx] >= start - offset
            if stop < end:
                goes_right &= bins[input_idx] < stop - offset
            node_deltas = goes_right.view(np.uint8)
            node_deltas += child - node
            node_deltas *= (nodes == node).view(np.uint8)
            nodes += node_deltas
        while len(deep_splits):
            nodes = self._descend(layout, tree, nodes.astype(np.intp, copy=False))
            deep_splits = deep_splits[deep_splits >= tree["child"][deep_splits[0]]]
        return nodes

    def _descend(
        self, layout: BitLayout, tree: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return each row's node at the next level of the tree."""
        input_idx, n_rows = tree["input"], len(nodes)
        start = tree["start"] - np.take(layout.starts, input_idx)
        conditions = np.array(
            [(1 << layout.bits[input_idx]) - 1, start, tree["stop"] - tree["start"]]
        )
        mask, start, length = (conditions << layout.shift[input_idx]).astype(
            layout.word_type
        )
        words = self.words.take(
            (layout.word[input_idx] * n_rows).take(nodes) + np.arange(n_rows)
        )
        # Unsigned subtraction wraps around, so a bin below `start` also fails the range check.
        goes_right = (words & mask.take(nodes)) - start.take(nodes) < length.take(nodes)
        return tree["child"].take(nodes) + goes_right


def log_loss_derivatives(
    margins: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return each row's log loss gradient and Hessian, summed over its duplicates."""
    probability = margins * 0.5
    np.tanh(probability, out=probability)
    probability *= 0.5
    probability += 0.5
    expected = counts * probability
    grad_hess = np.empty(2 * len(margins))
    np.subtract(expected, positives, out=grad_hess[::2])
    np.multiply(
        expected, np.subtract(1, probability, out=probability), out=grad_hess[1::2]
    )
    grad_hess *= 1 / _FIXED_POINT_UNIT
    np.rint(grad_hess, out=grad_hess)
    grad_hess *= _FIXED_POINT_UNIT
    return grad_hess.view(complex)


def select_node_rows(
    wanted: np.ndarray, nodes: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose node is in `wanted`, and that node's position in it."""
    positions = np.full(n_nodes, -1)
    positions[wanted] = np.arange(len(wanted))
    if nodes.dtype == np.uint8:
        is_selected = reduce(np.logical_or, (nodes == node for node in wanted.tolist()))
    else:
        is_selected = (positions >= 0).take(nodes)
    row_indices = np.flatnonzero(is_selected)
    return row_indices, positions.take(nodes.take(row_indices))


def to_sparse(hists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero mask and nonzero values. Deep in a tree, most of a node's bins are empty."""
    nonzero_mask = hists != 0
    return nonzero_mask, hists[nonzero_mask]


def sum_sparse(sparse_hists: Sequence[tuple]) -> np.ndarray:
    """Sum histograms in `to_sparse` format into a dense array."""
    total = np.zeros(sparse_hists[0][0].shape, complex)
    for nonzero_mask, values in sparse_hists:
        np.add.at(total.ravel(), np.flatnonzero(nonzero_mask), values)
    return total


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees from candidate splits, each sending an input's bin range to the right child."""

    n_bins: int
    input: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    eta: float
    max_depth: int
    reg_lambda: float
    min_child_weight: float

    def grow_tree(
        self,
        n_inputs: int,
        compute_histograms: Callable[[np.ndarray, np.ndarray], np.ndarray],
        deepest_hists: list | None = None,
    ) -> np.ndarray:
        """Grow one tree, calling `compute_histograms(tree, nodes)` over all rows once per level.

        Only the child with the smaller Hessian sum is aggregated; its sibling is derived by
        histogram subtraction. Leaf values come from the parents' histograms, so the last level
        needs no call. If given, `deepest_hists` receives one (nodes, histograms) pair per level,
        covering the deepest nodes that have histograms.
        """
        level_nodes = np.zeros(1, np.intp)
        tree = self._leaves(level_nodes, np.zeros(1, complex))
        hists = compute_histograms(tree, level_nodes)
        totals = (hists.sum(axis=1).view(float) / n_inputs).view(complex)
        tree = self._leaves(level_nodes, totals)
        for depth in range(1, self.max_depth + 1):
            best_splits, right_sums = map(
                np.concatenate, zip(*self._best_splits(hists, totals))
            )
            has_split = best_splits != NO_SPLIT
            if deepest_hists is not None:
                is_deepest = ~has_split if depth < self.max_depth else slice(None)
                deepest_hists.append((level_nodes[is_deepest], hists[is_deepest]))
            if not has_split.any():
                break
            parents = level_nodes[has_split]
            best_splits = best_splits[has_split]
            right_sums = right_sums[has_split]
            level_nodes = len(tree) + np.arange(2 * len(parents))
            totals = np.column_stack(
                [totals[has_split] - right_sums, right_sums]
            ).ravel()
            tree = self._split(
                tree, parents, best_splits, self._leaves(level_nodes, totals)
            )
            if depth < self.max_depth:
                smaller_idx = np.arange(0, len(level_nodes), 2) + totals.imag.reshape(
                    -1, 2
                ).argmin(axis=1)
                smaller_hists = compute_histograms(tree, level_nodes[smaller_idx])
                hists = hists[has_split].repeat(2, axis=0)
                hists[smaller_idx] = smaller_hists
                hists[smaller_idx ^ 1] -= smaller_hists
        return tree

    def likely_start(
        self, layout: BitLayout, tree: np.ndarray, deepest_hists: list
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Predict the next tree's root split, if any, and its child with the smaller Hessian sum.

        A leaf changes the gradient of its rows by approximately its value times their Hessian.
        """
        bins = np.arange(self.n_bins)
        root_hist = np.zeros((1, self.n_bins), complex)
        for node_indices, hists in deepest_hists:
            nodes = tree[node_indices, None]
            goes_right = (nodes["start"] <= bins) & (bins < nodes["stop"])
            is_split_input = nodes["input"] == layout.input_of_bin()
            margin_deltas = np.where(
                is_split_input,
                tree["value"].take(nodes["child"] + goes_right),
                nodes["value"],
            )
            root_hist += hists.sum(axis=0) + (margin_deltas * hists.imag).sum(axis=0)
        total = root_hist.sum(axis=1) / len(layout.bits)
        root = np.zeros(1, np.intp)
        best_split, right_sum = next(self._best_splits(root_hist, total))
        if best_split[0] == NO_SPLIT:
            return None
        children = np.arange(1, 3)
        child_sums = np.append(total - right_sum, right_sum)
        stump = self._split(
            self._leaves(root, total),
            root,
            best_split,
            self._leaves(children, child_sums),
        )
        return stump, children[[child_sums.imag.argmin()]]

    def grow_in_place(
        self, layout: BitLayout, base_margin: float, n_trees: int, columns: tuple
    ) -> Iterator[np.ndarray]:
        """Grow all trees locally on a single-block dataset, whose histograms need no merging."""
        block = Block(*columns)
        margins = np.full(len(block.copies), base_margin)

        def compute_histograms(tree: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            nonlocal nodes, n_applied
            nodes, n_applied = (
                block.leaves(layout, tree, nodes, n_applied),
                len(tree) // 2,
            )
            row_indices, positions = select_node_rows(wanted, nodes, len(tree))
            batch = (
                block.words.take(row_indices, axis=1),
                derivatives.take(row_indices),
                positions,
            )
            return layout.histograms([batch], len(wanted), len(row_indices))

        for _ in range(n_trees):
            derivatives = log_loss_derivatives(margins, block.copies, block.positives)
            nodes, n_applied = None, 0
            tree = self.grow_tree(len(layout.bits), compute_histograms)
            margins += tree["value"].take(block.leaves(layout, tree, nodes, n_applied))
            yield tree

    def _split(
        self,
        tree: np.ndarray,
        parents: np.ndarray,
        best_splits: np.ndarray,
        children: np.ndarray,
    ) -> np.ndarray:
        tree = np.concatenate([tree, children])
        tree["candidate"][parents], tree["child"][parents] = (
            best_splits,
            children["child"][::2],
        )
        for name in ("input", "start", "stop"):
            tree[name][parents] = getattr(self, name)[best_splits]
        return tree

    def _leaves(self, node_indices: np.ndarray, totals: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(node_indices), NODE_DTYPE)
        leaves["candidate"], leaves["child"] = NO_SPLIT, node_indices
        leaves["value"] = -self.eta * totals.real / (totals.imag + self.reg_lambda)
        return leaves

    def _best_splits(
        self, hists: np.ndarray, totals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each node's best split and right child sum in batches. Ties go to the first split."""
        if not len(self.start):
            yield np.full(len(totals), NO_SPLIT), totals
            return
        batch_size = max(1, _CELLS_PER_BATCH // len(self.start))
        for offset in range(0, len(hists), batch_size):
            total = totals[offset : offset + batch_size, None]
            prefix_sums = np.zeros((len(total), self.n_bins + 1), complex)
            np.cumsum(
                hists[offset : offset + batch_size], axis=1, out=prefix_sums[:, 1:]
            )
            right_sums = prefix_sums.take(self.stop, axis=1) - prefix_sums.take(
                self.start, axis=1
            )
            left_sums = total - right_sums
            scores = self._worth(right_sums) + self._worth(left_sums)
            scores *= (
                np.minimum(right_sums.imag, left_sums.imag) >= self.min_child_weight
            )
            best_idx = np.arange(len(total)), scores.argmax(axis=1)
            gains = scores[best_idx] - self._worth(total[:, 0])
            yield np.where(gains > _MIN_GAIN, best_idx[1], NO_SPLIT), right_sums[
                best_idx
            ]

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + self.reg_lambda)
