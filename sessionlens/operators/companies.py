"""Entity resolution that merges account holders and guarantee network companies into one company master.

A record is a row of the account register or a company code in the network. Records match if they share a name,
ignoring surrounding spaces and ASCII case, or if they are accounts with the same registration code. Each company is
a connected component of the match graph.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from sessionlens.graph.stars import to_stars
from sessionlens.plans.matching import join_group_aggregates
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name

RECORD_KEY = ["source", "record_id"]
MASTER_KEY = ["master_source", "master_id"]


class CompanyMaster(NamedTuple):
    """Resolved companies and the mapping from source records to them.

    ``companies`` has ``MASTER_KEY``, ``records`` and ``company_name``; ``mapping`` has ``RECORD_KEY`` and
    ``MASTER_KEY``.
    """

    companies: DataFrame
    mapping: DataFrame


def merge_companies(register: DataFrame, guarantees: DataFrame) -> CompanyMaster:
    """Merge matching records into companies, keyed by lowest guarantee code or, failing that, lowest account id.

    The company name is the most frequent name among its records, with ties broken lexicographically. Null or empty
    names and registration codes never match. Each record is linked only to the first record with the same match key,
    which avoids generating all pairs.
    """
    name_records = materialize(_extract_company_names(register, guarantees))
    vertex_ids = materialize(
        name_records.select(*RECORD_KEY)
        .distinct()
        .withColumn("src", monotonically_increasing_id())
    )
    match_keys = name_records.join(vertex_ids, RECORD_KEY).selectExpr(
        "src", "posexplode(array(name, code)) AS (kind, key)"
    )
    components = to_stars(
        join_group_aggregates(
            materialize(match_keys.filter("key IS NOT NULL")),
            ["kind", "key"],
            dst=F.min("src"),
        )
    )
    members = materialize(
        vertex_ids.join(components, "src", "left").selectExpr(
            *RECORD_KEY, "coalesce(dst, src) AS company"
        )
    )

    canonical_names = (
        name_records.filter("name IS NOT NULL")
        .join(members, RECORD_KEY)
        .groupBy("company", "name")
        .count()
        .groupBy("company")
        .agg(F.min(struct(-col("count"), "name"))["name"].alias("company_name"))
    )
    min_guarantee_code = F.min(when(col("source") == "guarantee", col("record_id")))
    companies = materialize(
        members.groupBy("company")
        .agg(
            when(min_guarantee_code.isNull(), "account")
            .otherwise("guarantee")
            .alias("master_source"),
            coalesce(min_guarantee_code, F.min("record_id")).alias("master_id"),
            count("*").alias("records"),
        )
        .join(canonical_names, "company", "left")
    )
    return CompanyMaster(
        companies.drop("company"),
        members.join(companies, "company").select(*RECORD_KEY, *MASTER_KEY),
    )


def _extract_company_names(register: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Return one row per record and normalized ``name``, with the registration ``code`` for accounts."""
    accounts = register.selectExpr(
        "'account' AS source",
        "id AS record_id",
        "zhmc AS name",
        "nullif(unified_code, '') AS code",
    )
    endpoints = "stack(2, src_code, src_name, dst_code, dst_name) AS (record_id, name)"
    name_records = union_by_name(
        [accounts, guarantees.selectExpr("'guarantee' AS source", endpoints)]
    ).filter("record_id IS NOT NULL")
    normalized_name = translate(trim("name"), ascii_uppercase, ascii_lowercase)
    return name_records.withColumn("name", nullif(normalized_name, lit(""))).distinct()
