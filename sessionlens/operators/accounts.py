"""Version history (SCD Type 2) and point-in-time lookups for the account register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull, struct

from sessionlens.functions.times import HOUR, period_index, to_second
from sessionlens.operators import ledger
from sessionlens.plans.ordered import number_in_blocks, with_running_aggregate
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.schemas import ACCOUNT_SCHEMA


def build_version_history(register: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return every version of each account, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The initial version from the register has a null ``valid_from``, and a current version has a null ``valid_to``.
    A delete only closes the previous version. A change superseded at the same timestamp produces no version.
    """
    changed_at = col("changed_at")
    changes = with_running_aggregate(
        change_feed.distinct(),
        "valid_to",
        F.min,
        changed_at,
        keys=["id"],
        order=[changed_at.desc(), desc("change_id")],
        block=-period_index(to_second(changed_at), HOUR),
        inclusive=False,
    )
    upserts = changes.filter("NOT is_deleted AND valid_to IS DISTINCT FROM changed_at")
    initial = register.join(
        change_feed.groupBy("id").agg(F.min(changed_at).alias("valid_to")), "id", "left"
    )
    return union_by_name([initial, upserts]).select(
        *ACCOUNT_SCHEMA, "change_id", changed_at.alias("valid_from"), "valid_to"
    )


def with_holders(bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Join each booking to its account holder as of ``booked_at``.

    ``matches`` is the number of versions valid for the account at that time. The one with the lowest id supplies
    ``account_id``, ``unified_code``, ``zhmc`` and ``version`` (numbered from 1 per id). Bookings are unioned with the
    holder changes and the latest change is forward-filled, which avoids a many-to-many join on accounts with many
    bookings and versions.
    """
    changes = _build_holder_timeline(history).selectExpr(
        *ledger.ACCOUNT_KEY,
        "time AS booked_at",
        "struct(position, matches, holder) AS change"
    )
    merged = with_running_aggregate(
        union_by_name([bookings, changes]),
        "current",
        F.max,
        col("change"),
        keys=ledger.ACCOUNT_KEY,
        order=["booked_at", isnull("change")],
        block=_hour("booked_at"),
    )
    return merged.filter("change IS NULL").selectExpr(
        *bookings.columns, "coalesce(current.matches, 0) AS matches", "current.holder.*"
    )


def _build_holder_timeline(history: DataFrame) -> DataFrame:
    """Return the ``matches`` and ``holder`` in effect from each ``time`` at which an account version starts or ends.

    Each version covers a range of these change points. The range is split into aligned power-of-two intervals, as in
    a segment tree, so each version produces only O(log n) rows even when many ids overlap on one account.
    """
    account_key = ledger.ACCOUNT_KEY
    versions = materialize(
        number_in_blocks(
            materialize(history), ["valid_from"], ["id"], _hour("valid_from")
        )
        .dropna(subset=account_key)
        .withColumn(
            "holder",
            expr(
                "struct(id AS account_id, int(position) AS version, unified_code, zhmc)"
            ),
        )
    )
    endpoints = versions.selectExpr(
        *account_key,
        "holder",
        "stack(2, true, valid_from, false, valid_to) AS (begins, time)"
    )
    endpoints = endpoints.filter("begins OR time IS NOT NULL").withColumn(
        "moment", struct(*account_key, "time")
    )
    change_points = endpoints.select(*account_key, "time", "moment").distinct()
    change_points = materialize(
        number_in_blocks(
            materialize(change_points), ["time"], account_key, _hour("time")
        )
    )

    version_ranges = (
        endpoints.join(change_points.select("moment", "position"), "moment")
        .groupBy(*account_key, "holder")
        .agg(
            F.min("position").alias("low"),
            expr("max(position) FILTER (WHERE NOT begins) AS high"),
        )
        .join(materialize(change_points.groupBy(*account_key).count()), account_key)
        .withColumn("high", coalesce("high", col("count") + 1))
    )
    tree_nodes = (
        version_ranges.selectExpr(
            "*", "explode(sequence(0, int(log2(high)) + 1)) AS level"
        )
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first",
            "shiftright(high, level) AS beyond",
        )
        .filter("first < beyond")
        .selectExpr(
            "*",
            "explode(array(IF(first % 2 = 1, first, 0), IF(beyond % 2 = 1, beyond - 1, 0))) AS cell",
        )
        .filter("cell > 0")
        .groupBy(*account_key, "level", "cell")
        .agg(count("*").alias("matches"), F.min("holder").alias("holder"))
    )
    return materialize(
        change_points.selectExpr(
            "*", "explode(sequence(0, int(log2(position + 1)))) AS level"
        )
        .withColumn("cell", expr("shiftright(position, level)"))
        .join(materialize(tree_nodes), [*account_key, "level", "cell"], "left")
        .groupBy(*account_key, "time", "position")
        .agg(F.sum("matches").alias("matches"), F.min("holder").alias("holder"))
    )


def _hour(time_column: str) -> Column:
    return period_index(to_second(col(time_column)), HOUR)
