"""The registry's representation of boosted trees, and its conversion to a fast scorer."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from staycast.ml.kernels import Bins, MaskScorer, Scorer, WalkingScorer
from staycast.ml.preprocessing import Preprocessor

LEAF = -1

# The scorer ships with every task, so fall back to tree traversal if its bitmasks would exceed this.
MAX_MASK_BYTES = 64 << 20


class Node(NamedTuple):
    """A split that compares one slot with a threshold, or a leaf value if the slot is `LEAF`."""

    slot: int = LEAF
    threshold: float = 0.0
    if_less: int = 0
    if_not: int = 0
    if_missing: int = 0
    leaf: float = 0.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees keyed by index in boosting order, each rooted at node 0.

    A row's margin is the base margin plus its leaf value from every tree.
    """

    base_margin: float
    trees: dict[int, list[Node]]

    @property
    def tested_slots(self) -> set[int]:
        return {node.slot for nodes in self.trees.values() for node in nodes} - {LEAF}

    def with_slots(self, numbers: Iterable[int]) -> "Forest":
        """Return a copy reindexed for a preprocessor with only the given slots, in that order."""
        slot_map = {old_idx: new_idx for new_idx, old_idx in enumerate(numbers)} | {
            LEAF: LEAF
        }
        trees = {
            tree_idx: [Node(slot_map[node.slot], *node[1:]) for node in nodes]
            for tree_idx, nodes in self.trees.items()
        }
        return Forest(self.base_margin, trees)

    def scorer(self, preprocessor: Preprocessor) -> Scorer:
        """Build a scorer that evaluates the trees on the preprocessor's inputs."""
        bins = self._bins(preprocessor)
        n_leaves = sum(
            node.slot == LEAF for nodes in self.trees.values() for node in nodes
        )
        if bins.count * (n_leaves + 64 * len(self.trees)) // 8 > MAX_MASK_BYTES:
            return WalkingScorer(list(self.trees.values()), preprocessor.sources)
        get_regions = cache(
            lambda slot, threshold: _branch_regions(bins, preprocessor, slot, threshold)
        )
        trees = [
            _leaves(nodes, bins.everything, get_regions)
            for nodes in self.trees.values()
        ]
        return MaskScorer(
            bins, list(map(list, trees)), [list(tree.values()) for tree in trees]
        )

    def _bins(self, preprocessor: Preprocessor) -> Bins:
        """Return the coarsest bins within which every split has a constant outcome."""
        edges = [[] for _ in preprocessor.inputs]
        splits = {
            (node.slot, node.threshold)
            for nodes in self.trees.values()
            for node in nodes
        }
        for slot, threshold in splits:
            if slot != LEAF:
                input_idx, code = preprocessor.sources[slot]
                edges[input_idx] += [threshold] if code is None else [code, code + 1]
        return Bins(edges)


def _branch_regions(
    bins: Bins, preprocessor: Preprocessor, slot: int, threshold: float
) -> list[int]:
    """Return the region bitmasks of a split's `<`, `>=` and missing branches; 0 if unreachable."""
    input_idx, code = preprocessor.sources[slot]
    start = bins.starts[input_idx]
    end = bins.starts[input_idx + 1]
    split_bin = bins.of(input_idx, threshold if code is None else code)
    if code is None:
        masks = [
            bins.span(start, split_bin),
            bins.span(split_bin, end - 1),
            bins.span(end - 1, end),
        ]
    else:
        masks = [0, 0, 0]
        masks[0 if 1 < threshold else 1] |= 1 << split_bin
        masks[0 if 0 < threshold else 1] |= bins.span(start, end) ^ (1 << split_bin)
    other_inputs_mask = bins.everything ^ bins.span(start, end)
    return [mask and mask | other_inputs_mask for mask in masks]


def _leaves(
    nodes: list[Node], root_region: int, get_regions: Callable
) -> dict[int, float]:
    """Map each leaf's region bitmask to its value."""
    leaves, stack = {}, [(0, root_region)]
    while stack:
        node_idx, region = stack.pop()
        node = nodes[node_idx]
        if node.slot == LEAF:
            leaves[region] = node.leaf
            continue
        child_masks = defaultdict(int)
        children = (node.if_less, node.if_not, node.if_missing)
        for child, mask in zip(children, get_regions(node.slot, node.threshold)):
            child_masks[child] |= mask
        stack += [(child, region & mask) for child, mask in child_masks.items() if mask]
    return leaves
