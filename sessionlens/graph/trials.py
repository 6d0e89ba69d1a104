"""Incremental cycle detection for components of bounded size, run in parallel with each component in a single task."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from graphlib import TopologicalSorter
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

_ROWS_PER_BATCH = 10_000
_AHEAD, _BEHIND = 1, -1

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def try_in_tasks(links: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Return the ``src`` and ``dst`` of the edges that would close a cycle in their ``component`` when added.

    Edges with ``is_kept`` form the initial graph and must be acyclic. The rest are candidates, added in ``order``.
    """
    partitioned_edges = links.repartition("component").sortWithinPartitions(
        "component", *order
    )
    return partitioned_edges.select("component", "src", "dst", "is_kept").mapInArrow(
        _check_candidate_batches, links.select("src", "dst").schema
    )


def _check_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = None

    def iter_rows() -> Iterator[tuple]:
        nonlocal schema
        for batch in batches:
            schema = pa.schema([batch.schema.field("src"), batch.schema.field("dst")])
            yield from zip(*batch.to_pydict().values())

    feedback_edges = (
        edge
        for _, component_rows in groupby(iter_rows(), itemgetter(0))
        for edge in _iter_cycle_closing_links(list(component_rows))
    )
    while output_rows := list(islice(feedback_edges, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)


def _iter_cycle_closing_links(links: list[tuple]) -> Iterator[tuple]:
    """Yield the candidates that would close a cycle, using a bidirectional search from each one's endpoints.

    The two searches alternate until they meet or one is exhausted. Topological levels never decrease along a kept
    edge, so only vertices with levels between the endpoints need to be visited. The exhausted side's levels are shifted
    past the opposite endpoint, which preserves the invariant for the new edge.
    """
    adjacency = {_AHEAD: defaultdict(list), _BEHIND: defaultdict(list)}

    def add_edge(src: int, dst: int) -> None:
        adjacency[_AHEAD][src].append(dst)
        adjacency[_BEHIND][dst].append(src)

    def try_reorder(src: int, dst: int) -> bool:
        queues = {_AHEAD: [dst], _BEHIND: [src]}
        bounds = {_AHEAD: levels[src], _BEHIND: levels[dst]}
        visited_by = {dst: _AHEAD, src: _BEHIND}
        slack = dict.fromkeys(queues, float(len(links)))
        searches = {
            direction: _iter_neighbours(queue, adjacency[direction])
            for direction, queue in queues.items()
        }
        direction = _AHEAD
        while (vertex := next(searches[direction], None)) is not None:
            if vertex in visited_by:
                if visited_by[vertex] != direction:
                    return False
            elif (gap := direction * (levels[vertex] - bounds[direction])) > 0:
                slack[direction] = min(slack[direction], gap)
            else:
                visited_by[vertex] = direction
                queues[direction].append(vertex)
            direction = -direction
        # Use only half of the slack so that floating-point rounding cannot push a level past a neighbour's.
        old_levels = sorted(
            {levels[vertex] for vertex in queues[direction]},
            reverse=direction == _BEHIND,
        )
        new_levels = {
            old: bounds[direction]
            + direction * slack[direction] * rank / (2 * len(old_levels))
            for rank, old in enumerate(old_levels, 1)
        }
        levels.update(
            {vertex: new_levels[levels[vertex]] for vertex in queues[direction]}
        )
        return True

    for _, src, dst, is_kept in links:
        if is_kept:
            add_edge(src, dst)
    topological_order = TopologicalSorter(adjacency[_BEHIND]).static_order()
    levels = defaultdict(
        float, {vertex: float(rank) for rank, vertex in enumerate(topological_order)}
    )
    for _, src, dst, is_kept in links:
        if is_kept:
            continue
        if levels[src] < levels[dst] or try_reorder(src, dst):
            add_edge(src, dst)
        else:
            yield src, dst


def _iter_neighbours(
    queue: list[int], adjacency: dict[int, list[int]]
) -> Iterator[int]:
    for vertex in queue:
        yield from adjacency[vertex]
