"""Graph analysis of loan guarantees between companies.

Each row with both company codes is a directed edge from the guarantor to the guaranteed company. Components are
strongly connected components, identified by their lowest company code. A guarantee circle is a component with two
or more companies.

The optional ``circles`` argument is the result of ``components.circle_members`` and is computed if omitted.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from sessionlens.functions.numbers import to_cents
from sessionlens.graph import components, cycles, feedback, paths
from sessionlens.graph.component_index import ComponentIndex
from sessionlens.graph.edges import symmetrize, join_on_endpoint, vertices
from sessionlens.operators import ledger
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name


def to_edges(guarantees: DataFrame) -> DataFrame:
    """Convert guarantees to ``src``/``dst`` edges with their names and amount, dropping rows with a null code."""
    renamed = guarantees.withColumnsRenamed({"src_code": "src", "dst_code": "dst"})
    return renamed.filter("src IS NOT NULL AND dst IS NOT NULL")


def with_components(edges: DataFrame, circles: DataFrame | None = None) -> DataFrame:
    """Label each edge with the ``src_component`` and ``dst_component`` of its endpoints."""
    return components.label_components(
        edges, circles or components.circle_members(edges)
    )


def find_cycle_edges(edges: DataFrame, circles: DataFrame | None = None) -> DataFrame:
    """Return the edges on a cycle, with their component as ``cycle_id``. Self-loops and duplicates are kept."""
    return _filter_intra_component_edges(edges, circles).selectExpr(
        "cycle_id", "src AS src_id", "amount", "dst AS dst_id"
    )


def aggregate_component_edges(
    edges: DataFrame, circles: DataFrame | None = None
) -> DataFrame:
    """Aggregate guarantee count, distinct guarantors and total amount between and within components."""
    return (
        with_components(edges, circles)
        .groupBy("src_component", "dst_component")
        .agg(
            count("*").alias("guarantees"),
            count_distinct("src").alias("guarantors"),
            _sum_or_zero(col("amount")).alias("total_amount"),
        )
    )


def compute_company_exposure(edges: DataFrame) -> DataFrame:
    """Return each company's most frequent name, guarantees given and received, and number of counterparties."""
    is_guarantor = col("end") == 0
    amount = col("amount")
    metrics = {
        "given_count": count_if(is_guarantor),
        "given_amount": _sum_or_zero(when(is_guarantor, amount)),
        "received_count": count_if(~is_guarantor),
        "received_amount": _sum_or_zero(when(~is_guarantor, amount)),
    }
    endpoints = array(
        *(expr(f"struct({side} AS id, {side}_name AS name)") for side in ("src", "dst"))
    )
    by_name = (
        edges.select(amount, posexplode(endpoints).alias("end", "company"))
        .groupBy("company.id", "company.name")
        .agg(
            count("*").alias("uses"),
            *(value.alias(name) for name, value in metrics.items()),
        )
    )
    name = col("name")
    companies = by_name.groupBy(col("id").alias("company_id")).agg(
        min_by(name, struct(name.isNull(), -col("uses"), name)).alias("company_name"),
        *(F.sum(column).alias(column) for column in metrics),
    )
    counterparties = (
        symmetrize(edges).groupBy("src").count().toDF("company_id", "counterparties")
    )
    return companies.join(counterparties, "company_id", "left").fillna(
        {"counterparties": 0}
    )


def find_short_cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle of two to four companies as a ``path`` from its lowest code, with its minimum link amount."""
    links = (
        edges.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(_sum_or_zero(col("amount")).alias("weight"))
    )
    return cycles.short_cycles(links).select(
        array_join(col("vertices").cast("array<string>"), ">").alias("path"),
        size("vertices").alias("length"),
        col("weight").alias("weakest_amount"),
    )


def compute_contagion_distance(
    edges: DataFrame, circles: DataFrame | None = None
) -> DataFrame:
    """Return the direct and indirect guarantors of circles, with the number of ``hops`` to the nearest circle."""
    members = circles or components.circle_members(edges)
    nearest = paths.nearest_target(
        edges, members.selectExpr("id", "component AS label")
    )
    return nearest.selectExpr(
        "id AS company_id", "CAST(hops AS INT)", "label AS cycle_id"
    )


def compute_chain_depth(
    edges: DataFrame, circles: DataFrame | None = None
) -> DataFrame:
    """Compute the length of each company's longest downstream guarantee chain, treating a circle as one vertex."""
    members = circles or components.circle_members(edges)
    labels = components.with_loners(vertices(edges), members)
    depths = paths.longest_paths(components.condense(edges, members)).toDF(
        "component", "depth"
    )
    return labels.join(depths, "component", "left").selectExpr(
        "id AS company_id",
        "component AS component_id",
        "CAST(coalesce(depth, 0) AS INT) AS depth",
    )


def compute_circle_deposit_coverage(
    edges: DataFrame,
    register: DataFrame,
    entries: DataFrame,
    circles: DataFrame | None = None,
) -> DataFrame:
    """Return the amount guaranteed within each circle and its members' deposits, matched by company name."""
    internal_edges = materialize(_filter_intra_component_edges(edges, circles))
    circles = internal_edges.groupBy("cycle_id").agg(
        count_distinct("src").alias("companies"),
        _sum_or_zero(col("amount")).alias("guaranteed"),
    )
    account_holders = register.select("zhmc", *ledger.ACCOUNT_KEY).dropna().distinct()
    deposits = (
        internal_edges.select(
            "cycle_id", explode(array("src_name", "dst_name")).alias("zhmc")
        )
        .distinct()
        .join(account_holders, "zhmc")
        .drop("zhmc")
        .distinct()
        .join(ledger.get_current_balances(entries), ledger.ACCOUNT_KEY, "left")
        .select(
            "cycle_id",
            lit(1).alias("accounts"),
            to_cents(col("balance")).alias("deposit_cents"),
        )
    )
    metrics = ("companies", "guaranteed", "accounts", "deposit_cents")
    totals = (
        union_by_name([circles, deposits])
        .groupBy("cycle_id")
        .agg(*(_sum_or_zero(col(m)).alias(m) for m in metrics))
    )
    return totals.filter("companies > 1")


def find_circles_by_amount(
    edges: DataFrame, thresholds: Sequence[float], index: ComponentIndex
) -> DataFrame:
    """For each ``min_amount`` threshold, return the members of circles formed by guarantees of at least that amount.

    A circle found at a high threshold is connected by large guarantees alone. The index is built from the highest
    threshold and updated incrementally with each lower amount range, so known circles are not recomputed.
    """
    amount = col("amount")
    thresholds = sorted(set(thresholds), reverse=True)
    tiers = []
    for upper_bound, lower_bound in pairwise([None, *thresholds]):
        if upper_bound is None:
            index.refresh(edges.filter(amount >= lower_bound))
        else:
            index.add(edges.filter((amount >= lower_bound) & (amount < upper_bound)))
        tiers.append(
            index.members().select(lit(float(lower_bound)), "id", "component", "size")
        )
    return union_by_name(
        tier.toDF("min_amount", "company_id", "cycle_id", "companies") for tier in tiers
    )


def simulate_hub_exits(edges: DataFrame, index: ComponentIndex) -> DataFrame:
    """Remove each circle's hub as a guarantor of the other members and summarize the circles that remain.

    The hub is the member with the highest in-degree plus out-degree within the circle; ties go to the lowest code.
    A circle that dissolves depends on that one company, while one that stays mostly intact needs a release plan.
    ``index`` is modified in place and is left with those edges removed.
    """
    index.refresh(edges)
    circles = materialize(index.members())
    internal_links = materialize(feedback.intra_component_links(index.links(), circles))
    hubs = materialize(
        internal_links.selectExpr(
            "component AS cycle_id",
            "size AS companies",
            "explode(array(src, dst)) AS id",
        )
        .groupBy("cycle_id", "companies", "id")
        .count()
        .groupBy("cycle_id", "companies")
        .agg(
            expr("min_by(id, struct(-count, id)) AS keystone_id"),
            F.max("count").alias("keystone_links"),
        )
    )
    index.remove(
        join_on_endpoint(
            internal_links, "src", hubs.selectExpr("keystone_id AS id"), "left_semi"
        )
    )
    remaining_circles = (
        index.members()
        .join(circles.selectExpr("id", "component AS cycle_id"), "id")
        .filter("id = component")
        .groupBy("cycle_id")
        .agg(count("*"), F.sum("size"), F.max("size"))
        .toDF(
            "cycle_id", "remaining_circles", "remaining_companies", "largest_remaining"
        )
    )
    return hubs.join(remaining_circles, "cycle_id", "left").fillna(0)


def build_release_plan(edges: DataFrame, circles: DataFrame | None = None) -> DataFrame:
    """Return each link within a circle with its total guarantee ``amount`` and whether it should be ``released``.

    The released links are a minimal feedback arc set: the remaining graph is acyclic, and restoring any one of them
    creates a cycle. They account for at most half of a circle's amount. Null and negative amounts count as zero.
    Weights are decimals so that their sums, and therefore the plan, do not depend on row order.
    """
    amount = greatest("amount", lit(0.0))
    weight = least(amount, lit(1e21)).cast("decimal(28, 6)")
    links = (
        edges.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(F.sum(amount), F.sum(weight))
    )
    links = links.toDF("src", "dst", "amount", "weight")
    links = materialize(
        feedback.intra_component_links(
            links, circles or components.circle_members(edges)
        )
    )
    released_links = feedback.feedback_links(links).withColumn("released", lit(True))
    return links.join(released_links, ["src", "dst"], "left").selectExpr(
        "component AS cycle_id",
        "src AS src_id",
        "dst AS dst_id",
        "amount",
        "released IS TRUE AS released",
    )


def _filter_intra_component_edges(
    edges: DataFrame, circles: DataFrame | None
) -> DataFrame:
    internal_edges = with_components(edges, circles).filter(
        "src_component = dst_component"
    )
    return internal_edges.withColumnRenamed("src_component", "cycle_id").drop(
        "dst_component"
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
