"""NumPy kernels that score trees on the rows of each partition.

This module imports nothing else from the package and is pickled by value with the tasks, so
executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows are processed in batches whose working arrays fit in the CPU cache.
_RUN_BYTES = 256 * 1024


class Bins:
    """Indexes the bins of all inputs: one per interval, plus a final missing-value bin per input.

    A set of bins is an integer bitmask with one bit per bin. A row reaches a leaf if all of its
    bins are in that leaf's set, called the leaf's region.
    """

    def __init__(self, bin_edges: Sequence[Iterable[float]]) -> None:
        self.cuts = [
            np.unique(np.array(list(edges), dtype=float)) for edges in bin_edges
        ]
        self.starts = np.cumsum([0] + [len(edges) + 2 for edges in self.cuts]).tolist()
        self.count = self.starts[-1]
        self.everything = self.span(0, self.count)

    @staticmethod
    def span(start: int, stop: int) -> int:
        return (1 << stop) - (1 << start)

    def of(self, input_idx: int, value: float) -> int:
        """Return the bin index for a single value of the given input."""
        return self.starts[input_idx] + int(
            self.cuts[input_idx].searchsorted(value, "right")
        )

    def assign(self, inputs: pa.Array) -> np.ndarray:
        """Return the bin indices (input x row) for an Arrow array of input lists."""
        values = (
            inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.cuts))
        )
        bins = np.empty(values.shape[::-1], np.min_scalar_type(self.count))
        for input_idx, (column, edges) in enumerate(zip(values.T, self.cuts)):
            # NaN sorts after every edge, so adding one puts it in the missing-value bin.
            interval = edges.searchsorted(column, "right") + np.isnan(column)
            bins[input_idx] = self.starts[input_idx] + interval
        return bins


class LeafFinder:
    """Finds each row's leaf in many trees at once, without traversing them.

    A lookup table stores one bit per bin and leaf, set if the leaf's region contains the bin. The
    bitwise AND over a row's bins leaves one bit set per tree (based on Lucchese et al.,
    "QuickScorer", SIGIR 2015).
    """

    def __init__(self, n_bins: int, trees: Sequence[Sequence[int]]) -> None:
        self.n_leaves = [len(regions) for regions in trees]
        word_bits = 32 if max(self.n_leaves, default=0) <= 32 else 64
        n_words = [-(-count // word_bits) for count in self.n_leaves]
        self._first_word = np.cumsum([0, *n_words])[:-1]
        self._first_leaf = np.array(
            [word_bits * i for count in n_words for i in range(count)]
        )
        table = np.zeros((n_bins, sum(n_words) * word_bits // 8), np.uint8)
        for regions, start in zip(trees, self._first_word * word_bits // 8):
            buffer = b"".join(
                region.to_bytes(n_bins // 8 + 1, "little") for region in regions
            )
            masks_by_leaf = np.frombuffer(buffer, np.uint8).reshape(len(regions), -1)
            has_bin = np.unpackbits(
                masks_by_leaf, axis=1, count=n_bins, bitorder="little"
            )
            masks_by_bin = np.packbits(has_bin.T.copy(), axis=1, bitorder="little")
            table[:, start : start + masks_by_bin.shape[1]] = masks_by_bin
        self._table = table.view(f"<u{word_bits // 8}")

    def leaves(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and leaf indices (row x tree) for each batch."""
        batch_size = max(16, _RUN_BYTES // max(1, self._table[0].nbytes))
        for start in range(0, bins.shape[1], batch_size):
            batch = slice(start, start + batch_size)
            words = self._table.take(bins[0, batch], axis=0)
            for column in bins[1:, batch]:
                words &= self._table.take(column, axis=0)
            if words.shape[1] == len(self.n_leaves):
                yield batch, np.bitwise_count(words - 1)
                continue
            # Some trees span several words, exactly one of which is nonzero.
            nonzero_idx = np.flatnonzero(words != 0).reshape(len(words), -1)
            word_idx = nonzero_idx - np.arange(0, words.size, words.shape[1])[:, None]
            yield batch, self._first_leaf[word_idx] + np.bitwise_count(
                words.take(nonzero_idx) - 1
            )


class MaskScorer:
    """Evaluates trees represented by the region bitmasks and values of their leaves."""

    def __init__(
        self,
        bins: Bins,
        regions: Sequence[Sequence[int]],
        leaf_values: Sequence[Sequence[float]],
    ) -> None:
        self._bins = bins
        self._finder = LeafFinder(bins.count, regions)
        self._values = np.array(
            [value for tree in leaf_values for value in tree], dtype=float
        )
        self._first_value = np.cumsum([0, *self._finder.n_leaves])[:-1]

    def yields(self, inputs: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and leaf values (row x tree) for each batch."""
        for batch, leaves in self._finder.leaves(self._bins.assign(inputs)):
            yield batch, self._values.take(leaves + self._first_value)


class WalkingScorer:
    """Evaluates trees by traversal. Slower than `MaskScorer`, but only needs memory for the nodes.

    Each node holds a slot, a threshold, three child indices and a value. Each source holds a slot's
    input index and category code.
    """

    def __init__(
        self, trees: Sequence[Sequence[tuple]], sources: Sequence[tuple]
    ) -> None:
        sizes = [len(nodes) for nodes in trees]
        table = np.array([node for nodes in trees for node in nodes], dtype=float)
        slots = table[:, 0].astype(np.intp)
        self._roots = np.cumsum([0, *sizes])[:-1]
        self._thresholds = table[:, 1]
        self._values = table[:, 5]
        self._branches = (
            table[:, 2:5].astype(np.intp) + self._roots.repeat(sizes)[:, None]
        )
        self._branches[slots < 0] = np.flatnonzero(slots < 0)[:, None]
        input_indices, self._codes = np.array(sources, dtype=float)[slots].T
        self._inputs = input_indices.astype(np.intp)

    def yields(self, inputs: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and leaf values (row x tree) for each batch."""
        rows = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
        batch_size = max(16, _RUN_BYTES // self._roots.nbytes)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            nodes = None
            next_nodes = np.tile(self._roots, (len(rows[batch]), 1))
            while not np.array_equal(nodes, next_nodes):
                nodes, codes = next_nodes, self._codes[next_nodes]
                values = np.take_along_axis(rows[batch], self._inputs[nodes], axis=1)
                values = np.where(np.isnan(codes), values, values == codes)
                branch = np.where(
                    np.isnan(values), 2, values >= self._thresholds[nodes]
                )
                next_nodes = self._branches[nodes, branch]
            yield batch, self._values[nodes]


Scorer = MaskScorer | WalkingScorer
