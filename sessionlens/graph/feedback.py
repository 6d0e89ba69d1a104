"""Minimal feedback arc set that removes at most half of each component's weight.

For any ordering of a component's vertices, the forward edges are acyclic, and so are the backward edges. The set with
the greater total weight is kept. The remaining edges are candidates (``trials``): they are checked in descending weight
order, and each is kept unless it would close a cycle.

Candidates depend on each other only within a strongly connected component (SCC). Components of bounded size are
processed in parallel, each in a single task. Larger ones are never collected into one task. Their candidates are
bisected by weight, heavier half first; each half, combined with the kept edges, decomposes into smaller SCCs. Once a
large component's candidates fit in one block, bitsets are propagated along its kept edges to build a small reachability
matrix between the candidates, which determines the ones to remove.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_or,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from sessionlens.graph.components import circle_members
from sessionlens.graph.edges import (
    disable_broadcast_if_large,
    label_endpoints,
    vertices,
)
from sessionlens.graph.spreading import HOPS_PER_STEP
from sessionlens.graph.stored_links import StoredLinks
from sessionlens.graph.trials import try_in_tasks
from sessionlens.plans.iteration import NotConvergedError, iterate_until_converged
from sessionlens.plans.matching import join_group_aggregates
from sessionlens.plans.ordered import number_rows, top_per_group
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
    tracking_tables,
)
from sessionlens.plans.unions import union_by_name

TRIALS_PER_BLOCK = 512
LINKS_PER_TASK = 500_000

_LINK = ["src", "dst"]
_IS_RING = "count(*) = max(size)"


def feedback_links(
    links: DataFrame,
    trials_per_block: int = TRIALS_PER_BLOCK,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return the ``src`` and ``dst`` of the edges to remove. A single-cycle component loses its minimum-weight edge.

    ``links`` has one row per edge within an SCC, with that ``component``, its ``size`` and the edge's exact
    ``weight``. The remaining edges are verified to be acyclic before the result is returned.
    """
    feedback_edges = _find_cycle_closing_links(
        _with_heavier_direction(links), trials_per_block, links_per_task
    )
    if not circle_members(links.join(feedback_edges, _LINK, "left_anti")).isEmpty():
        raise NotConvergedError("The kept links still hold a cycle.")
    return feedback_edges


def intra_component_links(links: DataFrame, scc_members: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are in the same SCC, with its ``component`` and ``size``."""
    labelled_edges = label_endpoints(
        links,
        scc_members.selectExpr("id", "struct(component, size) AS circle"),
        "circle",
    )
    return labelled_edges.filter("src_circle = dst_circle").select(
        *links.columns, "src_circle.*"
    )


def _with_heavier_direction(links: DataFrame) -> DataFrame:
    """Flag the edges in each component's heavier direction as ``is_kept``, except in single-cycle components.

    Vertices are ordered by ascending net incoming weight, so that most of the weight points in one direction.
    """
    endpoint_weights = links.selectExpr(
        "stack(2, src, -weight, dst, weight) AS (id, gain)"
    )
    ranks = endpoint_weights.groupBy("id").agg(
        expr("struct(sum(gain), xxhash64(id)) AS rank")
    )
    ranks = disable_broadcast_if_large(ranks, links.count())
    directed_edges = label_endpoints(links, ranks, "rank").select(
        *links.columns, expr("src_rank < dst_rank AS is_forward")
    )
    aggregates = {
        "keeps_forward": expr("sum(IF(is_forward, weight, -weight)) >= 0"),
        "is_ring": expr(_IS_RING),
    }
    return join_group_aggregates(
        materialize(directed_edges), ["component"], **aggregates
    ).selectExpr(
        *_LINK,
        "weight",
        "component",
        "size",
        "is_forward = keeps_forward AND NOT is_ring AS is_kept",
    )


def _weight_desc_order() -> list[Column | str]:
    return [desc("weight"), *_LINK]


def _find_cycle_closing_links(
    links: DataFrame, trials_per_block: int, links_per_task: int
) -> DataFrame:
    """Materialize and return the candidates (``NOT is_kept``) that would close a cycle when added heaviest first."""
    method_sql = f"""CASE WHEN {_IS_RING} THEN 'ring' WHEN count(*) <= {links_per_task} THEN 'task'
        WHEN count_if(NOT is_kept) <= {trials_per_block} THEN 'block' ELSE 'halves' END"""
    recurse = partial(
        _find_cycle_closing_links,
        trials_per_block=trials_per_block,
        links_per_task=links_per_task,
    )
    solvers = {
        "task": partial(try_in_tasks, order=_weight_desc_order()),
        "block": partial(_check_candidate_block, trials_per_block=trials_per_block),
        "halves": partial(_bisect_candidates, settle=recurse),
    }
    with tracking_tables() as temp_tables:
        state, counts = materialize_measured(
            join_group_aggregates(
                links,
                ["component"],
                method=expr(method_sql),
                trials=count_if(~col("is_kept")),
            ),
            **{name: count_if(col("method") == name) for name in solvers},
        )
        results = [
            solver(state.filter(col("method") == name))
            for name, solver in solvers.items()
            if counts[name]
        ]
    feedback_edges = materialize(
        union_by_name([_break_rings(state.filter("method = 'ring'")), *results])
    )
    release(*temp_tables)
    return feedback_edges


def _break_rings(cycle_edges: DataFrame) -> DataFrame:
    min_weight_edges = (
        cycle_edges.filter("NOT is_kept")
        .groupBy("component")
        .agg(F.min(struct("weight", *_LINK)).alias("link"))
    )
    return min_weight_edges.select("link.src", "link.dst")


def _bisect_candidates(
    links: DataFrame, settle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the cycle-closing candidates in each half, heavier half first.

    A candidate is kept if it is on no cycle in the union of its half and the kept edges.
    """
    columns = [*_LINK, "weight", "is_kept"]
    results = []
    candidates = number_rows(
        links.filter("NOT is_kept"), _weight_desc_order(), ["component"]
    )
    kept_edges = links.filter("is_kept").select(*columns)
    for half_filter in ("2 * position <= trials", "2 * position > trials"):
        subgraph = materialize(
            kept_edges.union(candidates.filter(half_filter).select(*columns))
        )
        results.append(
            settle(intra_component_links(subgraph, circle_members(subgraph)))
        )
        kept_edges = subgraph.join(results[-1], _LINK, "left_anti").withColumn(
            "is_kept", lit(True)
        )
    return union_by_name(results)


def _check_candidate_block(links: DataFrame, trials_per_block: int) -> DataFrame:
    """Find the cycle-closing candidates in components of any size with at most ``trials_per_block`` candidates."""
    unranked_candidates = links.filter("NOT is_kept").select(
        "component", "weight", *_LINK
    )
    candidates = materialize(
        top_per_group(
            unranked_candidates, ["component"], _weight_desc_order(), trials_per_block
        )
    )
    initial_bitsets = candidates.selectExpr(
        "dst AS id",
        "(position - 1) div 64 AS word",
        "shiftleft(1L, position - 1) AS bits",
    )
    reachability = _propagate_bitsets(
        links.filter("is_kept").select(*_LINK), vertices(links), initial_bitsets
    )

    # Bit i of matrix row k is set if candidate i reaches candidate k. Keeping i ORs row i into every row with bit i set.
    def has_bit_sql(row: str) -> str:
        return f"getbit({row}[int(i div 64)], i % 64) = 1"

    matrix_sql = "transform(block, it -> transform(sequence(0L, (size(block) - 1) div 64), w -> nvl(it.words[w], 0L)))"
    update_sql = f"transform(m, row -> IF({has_bit_sql('row')}, zip_with(row, m[i], (own, more) -> own | more), row))"
    closure_sql = f"aggregate(sequence(0, size(block) - 1), {matrix_sql}, (m, i) -> IF({has_bit_sql('m[i]')}, m, {update_sql}))"
    bitset_words = map_from_entries(
        collect_list(when(isnotnull("word"), struct("word", "bits")))
    )
    sorted_candidates = array_sort(
        collect_list(struct("position", *_LINK, "words")),
        lambda a, b: a.position - b.position,
    )
    return (
        candidates.join(reachability.withColumnRenamed("id", "src"), "src", "left")
        .groupBy("component", "position", *_LINK)
        .agg(bitset_words.alias("words"))
        .groupBy("component")
        .agg(sorted_candidates.alias("block"))
        .selectExpr("block", f"posexplode({closure_sql}) AS (i, bits)")
        .filter(has_bit_sql("bits"))
        .selectExpr("block[i].src AS src", "block[i].dst AS dst")
    )


def _propagate_bitsets(
    links: DataFrame, all_vertices: DataFrame, start: DataFrame
) -> DataFrame:
    """For each ``id`` and ``word``, return the bitwise OR of the initial ``bits`` of the vertex and its ancestors."""
    bucketed_edges = StoredLinks(
        *materialize_counted(links.union(all_vertices.select("id", "id")))
    )

    def step(state: DataFrame) -> DataFrame:
        messages = state.filter("changed")
        for _ in range(HOPS_PER_STEP):
            messages = bucketed_edges.send(
                messages.groupBy("id", "word").agg(bit_or("bits").alias("bits"))
            )
        return (
            union_by_name(
                [messages, state.selectExpr("id", "word", "bits", "bits AS former")]
            )
            .groupBy("id", "word")
            .agg(
                expr("bit_or(bits) AS bits"),
                expr("bit_or(bits) IS DISTINCT FROM bit_or(former) AS changed"),
            )
        )

    return iterate_until_converged(start.withColumn("changed", lit(True)), step)
