"""Small test graphs and brute-force reference implementations of graph algorithms."""

from collections import defaultdict
from itertools import pairwise
from random import Random

EDGE_SCHEMA = {"src": "bigint", "dst": "bigint"}


def random_graphs(seed, graphs):
    """Return the edges of disjoint random graphs of varying density, with self-loops and parallel edges."""
    rng = Random(seed)
    return [
        (offset - rng.randrange(16), offset - rng.randrange(16))
        for offset in range(0, 100 * graphs, 100)
        for _ in range(rng.randint(1, 40))
    ]


def path_edges(vertices):
    return list(pairwise(vertices))


def ring(vertices):
    return path_edges([*vertices, vertices[0]])


def reference_reachability(edges):
    """Map each vertex to the set of vertices reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for vertex in {endpoint for edge in edges for endpoint in edge}:
        reachable[vertex] = frontier = {vertex}
        while (
            frontier := set().union(*(successors[other] for other in frontier))
            - reachable[vertex]
        ):
            reachable[vertex] = reachable[vertex] | frontier
    return reachable


def reference_components(edges):
    """Return each vertex with the minimum vertex ID and the size of its strongly connected component."""
    reachable = reference_reachability(edges)
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    return [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]


def to_undirected(edges):
    return edges + [(dst, src) for src, dst in edges]
