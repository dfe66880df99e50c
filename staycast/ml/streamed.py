"""Run-length encoded training data that tasks stream from Spark's cache once per tree level.

Rows are sorted so that values shared by adjacent rows are stored, streamed and summed only once.
Tasks cannot retain row-to-node assignments between levels. Instead of traversing the tree from the
root again, they AND one bitmask per packed word, leaving only the bit for the row's node set.

Like `staycast.ml.growing`, this module is pickled by value and shipped to the executors.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from staycast.ml.growing import NO_SPLIT, BitLayout, log_loss_derivatives, to_sparse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK_BITS = 64

# Approximate storage overhead of a group's size and counts, in words.
_GROUP_WORDS = 3

# Up to this fraction of rows, gathering the matching groups is faster than a full scan.
_PICKED_SHARE = 0.4

# Maps a word index to an array of bitmasks, indexed by word value.
Lookup = dict[int, np.ndarray]


class GroupedBlock(NamedTuple):
    """Deduplicated training rows, run-length encoded as groups of adjacent rows.

    Each group stores its size and its per-row counts of occurrences and positive labels. Each word
    of packed bins is in either `shared` (one value per group) or `own` (one value per row).
    """

    shared: dict[int, np.ndarray]
    own: dict[int, np.ndarray]
    sizes: np.ndarray
    copies: np.ndarray
    positives: np.ndarray

    @classmethod
    def of_rows(cls, words: np.ndarray, *counts: np.ndarray) -> "GroupedBlock":
        """Encode a `Block`'s columns in order, choosing the shared words to minimize storage."""
        changes = np.diff(words) != 0
        word_order = np.argsort(changes.sum(axis=1), kind="stable").tolist()
        is_boundary = np.logical_or.accumulate(
            [np.diff(counts).any(axis=0), *changes[word_order]]
        )
        candidates = np.arange(len(is_boundary))
        n_rows = words.shape[1]
        n_shared = np.argmax(
            n_rows * candidates - is_boundary.sum(axis=1) * (candidates + _GROUP_WORDS)
        )
        group_starts = np.flatnonzero(np.append(True, is_boundary[n_shared]))
        sizes = np.diff(group_starts, append=n_rows)
        return cls(
            {index: words[index, group_starts] for index in word_order[:n_shared]},
            {index: words[index] for index in word_order[n_shared:]},
            sizes.astype(np.min_scalar_type(sizes.max())),
            *(column[group_starts] for column in counts),
        )

    def node_bits(self, lookups: list[Lookup]) -> Iterator[tuple]:
        """Yield (node offset, candidate rows, node bits) per lookup. Bits are 0 if no node matches.

        Rows whose shared words already exclude all of a lookup's nodes may be skipped.
        """
        sizes = self.sizes.astype(np.intp)
        group_ends = sizes.cumsum()
        for index, lookup in enumerate(lookups):
            bits = ~np.zeros(len(sizes), next(iter(lookup.values())).dtype)
            for word in lookup.keys() & self.shared.keys():
                bits &= _take_unchecked(lookup[word], self.shared[word])
            groups = np.flatnonzero(bits != 0)
            if not len(groups):
                continue
            lengths = _take_unchecked(sizes, groups)
            if lengths.sum() > _PICKED_SHARE * group_ends[-1]:
                bits, rows = bits.repeat(sizes), slice(None)
            else:
                bits = _take_unchecked(bits, groups).repeat(lengths)
                rows = (_take_unchecked(group_ends, groups) - lengths.cumsum()).repeat(
                    lengths
                ) + np.arange(len(bits))
            for word in lookup.keys() & self.own.keys():
                bits &= _take_unchecked(lookup[word], self.own[word][rows])
            yield index * _MASK_BITS, rows, bits

    def root_runs(self, margins: np.ndarray) -> Iterator[tuple]:
        """Yield all rows as runs for `BitLayout.histograms`."""
        derivatives = log_loss_derivatives(margins, *self._counts(self.sizes))
        yield self.own, derivatives, 0
        group_starts = self.sizes.cumsum(dtype=np.intp) - self.sizes
        yield self.shared, np.add.reduceat(derivatives, group_starts), 0

    def node_runs(self, margins: np.ndarray, lookups: list[Lookup]) -> Iterator[tuple]:
        """Yield runs for the nodes in `lookups`, summing a node's adjacent rows for shared words."""
        n_groups = len(self.sizes)
        row_to_group = np.arange(n_groups, dtype=np.min_scalar_type(n_groups)).repeat(
            self.sizes
        )
        for node_offset, candidate_rows, all_bits in self.node_bits(lookups):
            matches = np.flatnonzero(all_bits != 0)
            if not len(matches):
                continue
            rows = (
                matches
                if isinstance(candidate_rows, slice)
                else _take_unchecked(candidate_rows, matches)
            )
            bits = _take_unchecked(all_bits, matches)
            groups = _take_unchecked(row_to_group, rows)
            is_boundary = np.ones(len(rows) + 1, bool)
            np.logical_or(
                bits[1:] != bits[:-1], groups[1:] != groups[:-1], out=is_boundary[1:-1]
            )
            bounds = np.flatnonzero(is_boundary)
            segment_starts = bounds[:-1]
            node_indices = np.bitwise_count(bits - 1) + np.intp(node_offset)
            groups = _take_unchecked(groups, segment_starts).astype(np.intp)
            counts = self._counts(bounds[1:] - segment_starts, groups)
            derivatives = log_loss_derivatives(_take_unchecked(margins, rows), *counts)
            yield _take_words(self.own, rows), derivatives, node_indices
            segment_sums = np.add.reduceat(derivatives, segment_starts)
            yield _take_words(self.shared, groups), segment_sums, _take_unchecked(
                node_indices, segment_starts
            )

    def _counts(
        self, lengths: np.ndarray, groups: np.ndarray | slice = slice(None)
    ) -> list:
        """Repeat each group's `copies` and `positives` by `lengths`, using a scalar if constant."""
        return [
            (
                float(column[0])
                if column.min() == column.max()
                else column[groups].repeat(lengths)
            )
            for column in (self.copies, self.positives)
        ]


def argsort_similar_rows(words: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    """Return a sort order that favours large groups: by counts, then by the least varying words."""
    concentration = [np.square(np.bincount(word)).sum() for word in words]
    return np.lexsort([*words[np.argsort(concentration, kind="stable")], *counts])


def node_masks(packing: BitLayout, tree: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Build a mask per 64 `wanted` nodes and bin. A node's bit is set if its path allows the bin."""
    parents = np.flatnonzero(tree["candidate"] != NO_SPLIT)
    splits = tree[parents, None]
    bins = np.arange(packing.starts[-1])
    in_split_range = (splits["start"] <= bins) & (bins < splits["stop"])
    is_allowed = np.ones((len(tree), len(bins)), bool)
    is_allowed[1::2], is_allowed[2::2] = ~in_split_range, in_split_range | (
        splits["input"] != packing.input_of_bin()
    )
    ancestors = np.append(0, parents.repeat(2))
    while ancestors.any():
        is_allowed &= is_allowed[ancestors]
        ancestors = ancestors[ancestors]

    mask_type = np.min_scalar_type((1 << min(len(wanted), _MASK_BITS)) - 1)
    bits = np.zeros(
        (len(bins), len(wanted) + -len(wanted) % (8 * mask_type.itemsize)), bool
    )
    bits[:, : len(wanted)] = is_allowed[wanted].T
    return (
        np.packbits(bits, axis=1, bitorder="little").view(f"<u{mask_type.itemsize}").T
    )


def leaf_masks(packing: BitLayout, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the masks and values of a tree's leaves."""
    leaves = np.flatnonzero(tree["candidate"] == NO_SPLIT)
    return node_masks(packing, tree, leaves), tree["value"][leaves]


def compute_histograms(
    packing: BitLayout,
    n_rows: float,
    masks: np.ndarray | None,
    n_nodes: int,
    pairs: Iterable[tuple],
) -> Iterator[tuple]:
    """Yield sparse histograms for the masked nodes, or for the root if `masks` is None.

    `pairs` contains (block, margins) tuples totalling approximately `n_rows` rows.
    """
    blocks = ((GroupedBlock(*columns), margins) for columns, margins in pairs)
    if masks is None:
        runs = (run for block, margins in blocks for run in block.root_runs(margins))
    else:
        lookups = _build_word_lookups(packing, masks)
        n_rows = 0
        runs = (
            run
            for block, margins in blocks
            for run in block.node_runs(margins, lookups)
        )
    yield to_sparse(packing.histograms(runs, n_nodes, n_rows))


def compute_root_and_child_histograms(
    packing: BitLayout, masks: np.ndarray, pairs: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield sparse histograms for the root and one masked node in a single pass over `pairs`."""
    lookups = _build_word_lookups(packing, masks)

    def iter_runs() -> Iterator[tuple]:
        for columns, margins in pairs:
            block = GroupedBlock(*columns)
            yield from block.root_runs(margins)
            for words, derivatives, _ in block.node_runs(margins, lookups):
                yield words, derivatives, np.intp(1)

    yield to_sparse(packing.histograms(iter_runs(), 2, 0))


def update_margins(
    packing: BitLayout, masks: np.ndarray, values: np.ndarray, pairs: Iterable[tuple]
) -> list[np.ndarray]:
    """Apply one tree's leaf values to each (block, margins) pair and return the new margins."""
    return [margins for _, margins in apply_trees(packing, [(masks, values)], pairs)]


def apply_trees(
    packing: BitLayout, trees: list[tuple], pairs: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield (block, margins) pairs updated by `trees`, each given as a `leaf_masks` result."""
    lookups = [_build_word_lookups(packing, masks) for masks, _ in trees]
    for columns, margins in pairs:
        for tree_lookups, (_, values) in zip(lookups, trees):
            leaves = np.zeros(
                len(margins), np.min_scalar_type(len(values) + _MASK_BITS)
            )
            for node_offset, rows, bits in GroupedBlock(*columns).node_bits(
                tree_lookups
            ):
                leaf_indices = np.bitwise_count(bits - 1) + leaves.dtype.type(
                    node_offset
                )
                leaves[rows] += leaf_indices * (bits != 0)
            margins = margins + _take_unchecked(values, leaves)
        yield columns, margins


def _build_word_lookups(packing: BitLayout, masks: np.ndarray) -> list[Lookup]:
    """Convert per-bin masks to per-word lookup tables, omitting words that no path splits on."""
    lookups = []
    for bin_masks in masks:
        used_inputs = packing.input_of_bin()[
            bin_masks != np.bitwise_or.reduce(bin_masks)
        ]
        lookup = dict.fromkeys(
            packing.word[used_inputs].tolist() or [0], ~np.zeros(1, bin_masks.dtype)
        )
        for input_index in np.argsort(packing.shift).tolist():
            if (word := packing.word[input_index]) in lookup:
                bins = packing.starts[input_index] + np.arange(
                    1 << packing.bits[input_index]
                )
                lookup[word] = (
                    bin_masks.take(bins, mode="clip")[:, None] & lookup[word]
                ).ravel()
        lookups.append(lookup)
    return lookups


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values, skipping bounds checks for speed. The indices must be valid."""
    return values.take(indices, mode="wrap")


def _take_words(
    words: dict[int, np.ndarray], indices: np.ndarray
) -> dict[int, np.ndarray]:
    return {
        word_index: _take_unchecked(word, indices) for word_index, word in words.items()
    }
