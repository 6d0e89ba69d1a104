"""Queries over the graph of loan guarantees between companies.

Queries that need guarantee circles (strongly connected components with more than one company) can share an index:
given an ``index_dir``, each refreshes the component index in that directory from the current edges and reads the
circles from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionlens.graph import communities, components, cores, rank, reach
from sessionlens.graph.component_index import ComponentIndex
from sessionlens.graph.edges import vertices
from sessionlens.operators import guarantees, ledger
from sessionlens.plans.reuse import materialize
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.folders import ScratchFolder, new_shared_path
from sessionlens.sources.tables import read_table, write_table

CYCLE_VIEW = "guarantee_cycles"
AMOUNT_FLOORS = (1_000_000, 100_000, 0)

_GRAPH = """
edges AS (
    SELECT src_code AS src, dst_code AS dst, src_name, dst_name, amount FROM guarantee_edge
    WHERE src_code IS NOT NULL AND dst_code IS NOT NULL),
companies AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
neighbours AS (FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges) WHERE src <> dst)"""

# A company's component ID is the lowest company code that is mutually reachable with it.
_COMPONENTS = f"""{_GRAPH},
downstream(origin, id) AS (
    SELECT id, id FROM companies UNION SELECT origin, dst FROM downstream JOIN edges ON src = id AND dst > origin),
upstream(origin, id) AS (
    SELECT id, id FROM companies UNION SELECT origin, src FROM upstream JOIN edges ON dst = id AND src > origin),
labels AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS size
    FROM (SELECT id, min(origin) AS component FROM downstream JOIN upstream USING (origin, id) GROUP BY id)),
triplets AS (
    SELECT edges.*, s.component AS src_component, d.component AS dst_component
    FROM edges JOIN labels s ON s.id = src JOIN labels d ON d.id = dst)"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that give or receive a guarantee."""
    return vertices(_load_edges(spark, data_dir)).toDF("company_id")


GRAPH_VERTICES_SQL = f"WITH {_GRAPH} SELECT id AS company_id FROM companies"


def guarantee_company_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name, total guarantees given and received, and counterparty count."""
    return guarantees.compute_company_exposure(_load_edges(spark, data_dir))


GUARANTEE_COMPANY_EXPOSURE_SQL = f"""
WITH {_GRAPH},
ends AS (
    SELECT src AS id, src_name AS name, true AS gives, amount FROM edges
    UNION ALL SELECT dst, dst_name, false, amount FROM edges),
named AS (SELECT *, count(name) OVER (PARTITION BY id, name) AS uses FROM ends)
SELECT id AS company_id, first(name ORDER BY uses DESC, name) AS company_name,
       count(*) FILTER (gives) AS given_count, coalesce(sum(amount) FILTER (gives), 0) AS given_amount,
       count(*) FILTER (NOT gives) AS received_count,
       coalesce(sum(amount) FILTER (NOT gives), 0) AS received_amount,
       (SELECT count(*) FROM neighbours WHERE src = id) AS counterparties
FROM named GROUP BY id
"""


def guarantee_strong_components(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the ID and size of each company's strongly connected component."""
    edges, circles = _load_edges_and_circles(spark, data_dir, index_dir)
    return components.with_loners(vertices(edges), circles).toDF(
        "company_id", "component_id", "component_size"
    )


GUARANTEE_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_COMPONENTS} SELECT id AS company_id, component AS component_id, size AS component_size FROM labels
"""


def guarantee_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and size of each company's weakly connected component."""
    labels = components.weak_components(_load_edges(spark, data_dir))
    return labels.toDF("company_id", "component_id", "component_size")


GUARANTEE_WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
linked(origin, id) AS (
    SELECT id, id FROM companies UNION SELECT origin, dst FROM linked JOIN neighbours ON src = id AND dst > origin)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT id AS company_id, min(origin) AS component_id FROM linked GROUP BY id)
"""


def edge_triplets(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each guarantee edge with its source and destination component IDs."""
    return guarantees.with_components(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    ).drop("src_name", "dst_name")


EDGE_TRIPLETS_SQL = (
    f"WITH RECURSIVE {_COMPONENTS} SELECT * EXCLUDE (src_name, dst_name) FROM triplets"
)


def guarantee_cycle_job(
    spark: SparkSession,
    data_dir: str,
    view: str = CYCLE_VIEW,
    index_dir: str | None = None,
) -> DataFrame:
    """Find every guarantee edge that lies on a cycle and register the result as a temporary view."""
    guarantees.find_cycle_edges(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    ).createOrReplaceTempView(view)
    return spark.table(view)


GUARANTEE_CYCLE_JOB_SQL = f"""
WITH RECURSIVE {_COMPONENTS}
SELECT src_component AS cycle_id, src AS src_id, amount, dst AS dst_id FROM triplets WHERE src_component = dst_component
"""


def guarantee_component_links(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Aggregate exposure within and between strongly connected components."""
    return guarantees.aggregate_component_edges(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    )


GUARANTEE_COMPONENT_LINKS_SQL = f"""
WITH RECURSIVE {_COMPONENTS}
SELECT src_component, dst_component, count(*) AS guarantees, count(DISTINCT src) AS guarantors,
       coalesce(sum(amount), 0) AS total_amount
FROM triplets GROUP BY ALL
"""


def guarantee_circle_cover(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compare the amount guaranteed within each circle with its members' total deposits."""
    entries = ledger.get_valid_entries(read_table(spark, data_dir, "ledger_entry"))
    edges, circles = _load_edges_and_circles(spark, data_dir, index_dir)
    return guarantees.compute_circle_deposit_coverage(
        edges, read_table(spark, data_dir, "account_wide"), entries, circles
    )


GUARANTEE_CIRCLE_COVER_SQL = f"""
WITH RECURSIVE {_COMPONENTS}, {sql.ENTRIES_CTE},
inside AS (SELECT *, src_component AS cycle_id FROM triplets WHERE src_component = dst_component),
held AS (
    SELECT DISTINCT cycle_id, org_no, hqckzh
    FROM (SELECT cycle_id, unnest([src_name, dst_name]) AS zhmc FROM inside) JOIN account_wide USING (zhmc)
    WHERE org_no IS NOT NULL AND hqckzh IS NOT NULL)
SELECT id AS cycle_id, size AS companies,
       (SELECT coalesce(sum(amount), 0) FROM inside WHERE inside.cycle_id = id) AS guaranteed,
       (SELECT count(*) FROM held WHERE held.cycle_id = id) AS accounts,
       (SELECT coalesce(sum((balance * 100)::BIGINT), 0)::BIGINT FROM held JOIN balances USING (org_no, hqckzh)
        WHERE held.cycle_id = id) AS deposit_cents
FROM labels WHERE id = component AND size > 1
"""


def guarantee_circles_by_amount(
    spark: SparkSession, data_dir: str, floors: Sequence[float] = AMOUNT_FLOORS
) -> DataFrame:
    """Find the circles that remain after filtering out guarantees below each amount threshold."""
    index = ComponentIndex(spark, ScratchFolder(spark).location)
    return guarantees.find_circles_by_amount(
        _load_edges(spark, data_dir), floors, index
    )


GUARANTEE_CIRCLES_BY_AMOUNT_SQL = " UNION ALL ".join(
    f"""(WITH RECURSIVE {_COMPONENTS.replace("WHERE src_code", f"WHERE amount >= {floor} AND src_code")}
    SELECT {floor}::DOUBLE AS min_amount, id AS company_id, component AS cycle_id, size AS companies
    FROM labels WHERE size > 1)"""
    for floor in AMOUNT_FLOORS
)


def guarantee_keystone_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each circle's highest-degree company and summarize the circles left after removing its outgoing edges."""
    return guarantees.simulate_hub_exits(
        _load_edges(spark, data_dir),
        ComponentIndex(spark, ScratchFolder(spark).location),
    )


GUARANTEE_KEYSTONE_EXITS_SQL = f"""
WITH RECURSIVE {_COMPONENTS},
inside AS (
    SELECT DISTINCT src_component AS cycle_id, src, dst FROM triplets
    WHERE src_component = dst_component AND src <> dst),
keystones AS (
    SELECT cycle_id, id AS keystone_id, count(*) AS keystone_links
    FROM (SELECT cycle_id, unnest([src, dst]) AS id FROM inside) GROUP BY cycle_id, id
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY keystone_links DESC, id) = 1),
kept AS (SELECT cycle_id, src, dst FROM inside JOIN keystones USING (cycle_id) WHERE src <> keystone_id),
onward(cycle_id, origin, id) AS (
    SELECT cycle_id, src, src FROM kept
    UNION SELECT kept.cycle_id, origin, dst FROM onward JOIN kept ON src = id AND dst > origin),
backward(origin, id) AS (
    SELECT src, src FROM kept UNION SELECT origin, src FROM backward JOIN kept ON dst = id AND src > origin),
remnants AS (
    SELECT cycle_id, count(*) AS members
    FROM (SELECT cycle_id, min(origin) AS lowest FROM onward JOIN backward USING (origin, id) GROUP BY cycle_id, id)
    GROUP BY cycle_id, lowest HAVING members > 1)
SELECT cycle_id, size AS companies, keystone_id, keystone_links, count(members) AS remaining_circles,
       coalesce(sum(members), 0)::BIGINT AS remaining_companies, coalesce(max(members), 0) AS largest_remaining
FROM keystones JOIN labels ON id = cycle_id LEFT JOIN remnants USING (cycle_id) GROUP BY ALL
"""


def guarantee_circle_release_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the guarantees to release to break all cycles, and return both released and retained edges."""
    plan = guarantees.build_release_plan(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    )
    write_table(
        plan.filter("released").drop("released"),
        f"{output_dir or new_shared_path(spark, 'release')}/released_links",
    )
    return plan


def guarantee_short_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the simple cycles of length two to four, each with its minimum edge amount."""
    return guarantees.find_short_cycles(_load_edges(spark, data_dir))


GUARANTEE_SHORT_CYCLES_SQL = f"""
WITH RECURSIVE {_GRAPH},
links AS (SELECT src, dst, coalesce(sum(amount), 0) AS amount FROM edges WHERE src <> dst GROUP BY ALL),
walks(visited, here, weakest) AS (
    SELECT [src], dst, amount FROM links WHERE dst > src
    UNION ALL
    SELECT list_append(visited, here), dst, least(weakest, amount) FROM walks JOIN links ON src = here
    WHERE len(visited) < 4 AND here > visited[1] AND NOT list_contains(visited, here))
SELECT array_to_string(visited, '>') AS path, len(visited)::INT AS length, weakest AS weakest_amount
FROM walks WHERE here = visited[1]
"""


def guarantee_contagion_distance(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the guarantors that a default within a circle could propagate to, with their distance in hops."""
    return guarantees.compute_contagion_distance(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    )


GUARANTEE_CONTAGION_DISTANCE_SQL = f"""
WITH RECURSIVE {_COMPONENTS},
reached(company_id, hops, cycle_id) USING KEY (company_id) AS (
    SELECT id, 0, component FROM labels WHERE size > 1
    UNION ALL
    SELECT src, min(hops) + 1, min(cycle_id) FROM reached JOIN edges ON dst = company_id
    WHERE src NOT IN (SELECT company_id FROM recurring.reached) GROUP BY src)
FROM reached
"""


def guarantee_chain_depth(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute the longest downstream path length for each company, collapsing each circle into one vertex."""
    return guarantees.compute_chain_depth(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    )


GUARANTEE_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE {_COMPONENTS},
chains(component, depth) AS (
    SELECT component, 0 FROM labels
    UNION
    SELECT src_component, depth + 1 FROM chains JOIN triplets ON dst_component = component
    WHERE src_component <> dst_component)
SELECT id AS company_id, component AS component_id, max(depth) AS depth
FROM labels JOIN chains USING (component) GROUP BY ALL
"""


def approx_guarantee_reach(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Estimate how many companies are directly or transitively reachable from each guarantor."""
    estimates = reach.estimate_reach(
        *_load_edges_and_circles(spark, data_dir, index_dir)
    )
    return estimates.toDF("company_id", "direct_companies", "reached_companies")


def guarantee_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each guarantor's exposure to default risk using amount-weighted PageRank on the reversed graph."""
    reversed_edges = _load_edges(spark, data_dir).selectExpr(
        "dst AS src", "src AS dst", "amount AS weight"
    )
    return rank.page_rank(reversed_edges).toDF("company_id", "score")


GUARANTEE_RISK_RANK_SQL = f"""
WITH RECURSIVE {_GRAPH},
shares AS (
    SELECT src, dst, amount / sum(amount) OVER (PARTITION BY dst) AS share FROM edges WHERE amount > 0 AND src <> dst),
scores(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM companies
    UNION ALL
    SELECT step + 1, id,
           (0.15 + 0.85 * sum(if(id IN (SELECT dst FROM shares), 0, score)) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT src, sum(share * score) AS received FROM scores JOIN shares ON dst = id GROUP BY src) ON src = id
    WHERE step < 20)
SELECT id AS company_id, score FROM scores WHERE step = 20
"""


def guarantee_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's 3-core, the subgraph in which every company has at least three neighbours."""
    return cores.k_core(_load_edges(spark, data_dir), 3).withColumnRenamed(
        "id", "company_id"
    )


GUARANTEE_DENSE_CORE_SQL = f"""
WITH RECURSIVE {_GRAPH},
removed(id) USING KEY (id) AS (
    SELECT src FROM neighbours GROUP BY src HAVING count(*) < 3
    UNION ALL
    SELECT src FROM neighbours WHERE src NOT IN (FROM recurring.removed)
    GROUP BY src HAVING count(*) FILTER (dst NOT IN (FROM recurring.removed)) < 3)
SELECT src AS company_id, count(*) FILTER (dst NOT IN (FROM removed)) AS core_neighbours, count(*) AS all_neighbours
FROM neighbours WHERE src NOT IN (FROM removed) GROUP BY src
"""


def guarantee_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected companies that can be analysed separately."""
    labels = communities.find_communities(_load_edges(spark, data_dir))
    return labels.toDF("company_id", "community_id", "community_size")


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return guarantees.to_edges(read_table(spark, data_dir, "guarantee_edge"))


def _load_edges_and_circles(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and circle members, refreshing and reading the component index if ``index_dir`` is set."""
    edges = _load_edges(spark, data_dir)
    if index_dir is None:
        return edges, components.circle_members(edges)
    index = ComponentIndex(spark, index_dir)
    index.refresh(edges)
    return edges, materialize(index.members())
