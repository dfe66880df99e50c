"""Plan data transfers between shards as a minimum-cost flow problem.

Bytes flow from each old shard either to the new shard with the same ID, at zero cost, or through
its zone's hub to any other shard. Cross-zone transfers cost extra. The costs are weighted to
minimize total bytes moved first and cross-zone bytes second. Routing through hubs needs only a few
edges per shard instead of one per pair of shards.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"
_MOVE_COST, _CROSSING_COST = 2, 1


class Transfer(NamedTuple):
    """A block of bytes assigned from a source shard to a target shard, which may be the same."""

    source: int
    target: int
    n_bytes: int


def even_capacities(total_bytes: int, n_shards: int) -> dict[int, int]:
    """Split `total_bytes` across shards 0 to `n_shards` - 1, with sizes at most one byte apart."""
    return {shard: (total_bytes + shard) // n_shards for shard in range(n_shards)}


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Assign all bytes to new shards. Transfers are sorted by source, with self-transfers first."""
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards cannot hold the bytes of the old ones")
    zones = zones or {}
    network = _FlowNetwork()
    total_bytes = sum(sizes.values())
    for shard, size in sorted(sizes.items()):
        network.add(_SOURCE, ("old", shard), size, 0)
        network.add(("old", shard), ("new", shard), size, 0)
        network.add(("old", shard), ("out", zones.get(shard)), size, _MOVE_COST)
    for shard, capacity in sorted(capacities.items()):
        network.add(("in", zones.get(shard)), ("new", shard), capacity, 0)
        network.add(("new", shard), _SINK, capacity, 0)
    for zone in dict.fromkeys(map(zones.get, sorted({*sizes, *capacities}))):
        network.add(("out", zone), ("in", zone), total_bytes, 0)
        network.add(("out", zone), _BACKBONE, total_bytes, _CROSSING_COST)
        network.add(_BACKBONE, ("in", zone), total_bytes, 0)
    network.saturate()
    transfers = [
        Transfer(path[1][1], path[-2][1], flow) for path, flow in network.paths()
    ]
    return sorted(transfers, key=lambda t: (t.source, t.target != t.source, t.target))


class _FlowNetwork:
    """An acyclic flow network, solved with the successive shortest path algorithm."""

    def __init__(self) -> None:
        self._heads: dict[Hashable, list] = defaultdict(list)
        self._cost: dict[Hashable, dict] = defaultdict(dict)
        self._room: dict[tuple, int] = {}

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        self._heads[tail].append(head)
        self._cost[tail][head], self._cost[head][tail] = cost, -cost
        self._room[tail, head], self._room[head, tail] = capacity, 0

    def saturate(self) -> None:
        """Augment along all shortest paths in each round, until the sink is unreachable."""
        while _SINK in (distance := self._distances()):
            level_graph = defaultdict(list)
            for tail, (path_cost, hops) in distance.items():
                for head, cost in self._cost[tail].items():
                    if distance.get(head) == (path_cost + cost, hops + 1):
                        level_graph[tail].append(head)
            for path, flow in _augment_paths(level_graph, self._room):
                for tail, head in pairwise(path):
                    self._room[head, tail] += flow

    def paths(self) -> Iterator[tuple[list, int]]:
        """Decompose the flow into source-to-sink paths and the flow along each."""
        flow = {
            (t, h): self._room[h, t] for t, heads in self._heads.items() for h in heads
        }
        return _augment_paths(self._heads, flow)

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return (cost, hops) to each reachable node in the residual graph.

        Uses Bellman-Ford because reverse edges can have negative costs.
        """
        distance, updated = {_SOURCE: (0, 0)}, [_SOURCE]
        while updated:
            frontier, updated = dict.fromkeys(updated), []
            for tail in frontier:
                for head, cost in self._cost[tail].items():
                    candidate = distance[tail][0] + cost, distance[tail][1] + 1
                    if self._room[tail, head] and candidate < distance.get(
                        head, (math.inf, 0)
                    ):
                        distance[head] = candidate
                        updated.append(head)
        return distance


def _augment_paths(
    adjacency: Mapping[Hashable, list], residual: dict[tuple, int]
) -> Iterator[tuple[list, int]]:
    """Yield augmenting paths and their flows until none remain, reducing `residual` in place."""
    unexplored, path = defaultdict(
        deque, {tail: deque(heads) for tail, heads in adjacency.items()}
    ), [_SOURCE]
    while path:
        tail = path[-1]
        if tail == _SINK:
            bottleneck = min(residual[edge] for edge in pairwise(path))
            for edge in pairwise(path):
                residual[edge] -= bottleneck
            yield path, bottleneck
            path = [_SOURCE]
        elif not unexplored[tail]:
            path.pop()
        elif residual[tail, (head := unexplored[tail][0])] and (
            head == _SINK or unexplored[head]
        ):
            path.append(head)
        else:
            unexplored[tail].popleft()
