"""Minimum-cost maximum flow, for networks with a few nodes per shard."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass


@dataclass(eq=False, slots=True, repr=False)
class Arc:
    tail: Hashable
    head: Hashable
    room: int
    cost: int = 0
    reverse: "Arc | None" = None


def min_cost_max_flow(
    arcs: list[Arc], source: Hashable, sink: Hashable
) -> Iterator[tuple[list[Hashable], int]]:
    """Compute a minimum-cost maximum flow and yield its paths as (intermediate nodes, flow) pairs.

    Uses successive shortest paths, augmenting all paths of equal distance in one pass, so a network with few distinct
    costs needs few passes. Mutates the arcs' residual capacities (``room``), so the arcs cannot be reused.
    """
    for arc in arcs:
        arc.reverse = Arc(arc.head, arc.tail, 0, -arc.cost, arc)
    residual_arcs = [*arcs, *(arc.reverse for arc in arcs)]
    while sink in (distances := _shortest_distances(residual_arcs, source)):
        admissible_arcs = (
            arc
            for arc in residual_arcs
            if arc.tail in distances
            and distances.get(arc.head) == _extend_distance(arc, distances)
        )
        for path, flow in _augmenting_paths(
            admissible_arcs, source, sink, lambda arc: arc.room
        ):
            for arc in path:
                arc.room -= flow
                arc.reverse.room += flow
    for path, flow in _augmenting_paths(
        arcs, source, sink, lambda arc: arc.reverse.room
    ):
        for arc in path:
            arc.reverse.room -= flow
        yield [arc.head for arc in path[:-1]], flow


def _shortest_distances(
    arcs: list[Arc], source: Hashable
) -> dict[Hashable, tuple[int, int]]:
    """Run Bellman-Ford on (cost, hops) distances. The hop count keeps the shortest-path subgraph acyclic."""
    outgoing = _group_by_tail(arc for arc in arcs if arc.room)
    distances = {source: (0, 0)}
    queue = deque([source])
    while queue:
        for arc in outgoing[queue.popleft()]:
            if (
                arc.head not in distances
                or _extend_distance(arc, distances) < distances[arc.head]
            ):
                distances[arc.head] = _extend_distance(arc, distances)
                queue.append(arc.head)
    return distances


def _extend_distance(
    arc: Arc, distances: dict[Hashable, tuple[int, int]]
) -> tuple[int, int]:
    cost, hops = distances[arc.tail]
    return cost + arc.cost, hops + 1


def _augmenting_paths(
    arcs: Iterable[Arc],
    source: Hashable,
    sink: Hashable,
    capacity_fn: Callable[[Arc], int],
) -> Iterator[tuple[list[Arc], int]]:
    """Yield source-to-sink paths in a DAG, each with its bottleneck capacity.

    The caller must subtract that capacity from the path before requesting the next one.
    """
    outgoing, path = _group_by_tail(arcs), []
    while path or outgoing[source]:
        node = path[-1].head if path else source
        if node == sink:
            yield path, min(map(capacity_fn, path))
            path = []
        elif not outgoing[node]:
            outgoing[path.pop().tail].popleft()
        elif capacity_fn(outgoing[node][0]):
            path.append(outgoing[node][0])
        else:
            outgoing[node].popleft()


def _group_by_tail(arcs: Iterable[Arc]) -> dict[Hashable, deque[Arc]]:
    outgoing = defaultdict(deque)
    for arc in arcs:
        outgoing[arc.tail].append(arc)
    return outgoing
