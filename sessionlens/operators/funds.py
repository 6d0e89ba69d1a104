"""FIFO allocation of an account's credits to its debits.

Credits (funds) and debits (uses) are each mapped to consecutive ranges of cumulative cents. The start of every range
opens a segment in which one credit pays for one debit. There are about as many segments as entries, which avoids a
cross join of credits and debits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from sessionlens.functions.numbers import to_cents
from sessionlens.operators.ledger import ACCOUNT_KEY, CREDIT
from sessionlens.plans.ordered import (
    number_rows,
    with_running_aggregate,
    with_running_aggregates,
)
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name

ENTRIES_PER_BLOCK = 100_000


def trace_funds(
    entries: DataFrame, block_entries: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Compute the ``amount_cents`` allocated from each ``credit_position`` to each ``debit_position``.

    ``entries`` must be numbered by ``with_account_position``. The opening balance has position 0 and counts as a
    credit or, if overdrawn, as a debit. A later credit may cover an earlier debit, so ``days_held`` can be negative.
    An unmatched remainder has a null position on the other side. Entries without a positive amount are ignored. No
    task sorts more than ``block_entries`` entries of an account.
    """
    ranges = materialize(
        _compute_cumulative_ranges(materialize(entries), block_entries)
    )
    # Append a sentinel with a null end and position to each side to represent "unmatched".
    totals = ranges.groupBy(*ACCOUNT_KEY).agg(
        *(F.max(_value_for_side(is_fund, col("end"))) for is_fund in (True, False))
    )
    sentinels = totals.toDF(*ACCOUNT_KEY, "funds", "uses").selectExpr(
        *ACCOUNT_KEY,
        "stack(2, true, nvl(funds, 0), false, nvl(uses, 0)) AS (is_fund, start)",
    )
    range_struct = struct("start", "end", "position", "txn_date")
    segments = with_running_aggregates(
        number_rows(
            union_by_name([ranges, sentinels]),
            ["start", "is_fund"],
            ACCOUNT_KEY,
            "place",
        ),
        {
            "fund": _value_for_side(True, range_struct),
            "use": _value_for_side(False, range_struct),
        },
        F.max,
        keys=ACCOUNT_KEY,
        order=["place"],
        block=expr(f"place div {block_entries:d}"),
    )
    # When a credit and a debit start at the same offset, the first row has a zero amount or a null side and is dropped.
    return (
        segments.filter("fund IS NOT NULL AND use IS NOT NULL")
        .selectExpr(
            *ACCOUNT_KEY,
            "fund.position AS credit_position",
            "use.position AS debit_position",
            "least(fund.end, use.end) - start AS amount_cents",
            "datediff(use.txn_date, fund.txn_date) AS days_held",
        )
        .filter("amount_cents > 0")
    )


def _compute_cumulative_ranges(entries: DataFrame, block_entries: int) -> DataFrame:
    """Compute the ``start`` and ``end`` of each credit and debit, in cumulative cents per account and side."""
    amount = to_cents(col("jyje"))
    signed_amount = when(col("jdbz") == CREDIT, amount).otherwise(-amount)
    opening_balances = entries.filter("position = 1").select(
        *ACCOUNT_KEY,
        lit(0).alias("position"),
        (to_cents(col("zhye")) - signed_amount).alias("cents"),
    )
    transactions = entries.filter(amount > 0).select(
        *ACCOUNT_KEY, "position", signed_amount.alias("cents"), "txn_date"
    )
    movements = (
        union_by_name([transactions, opening_balances])
        .filter("cents <> 0")
        .withColumn("is_fund", col("cents") > 0)
    )
    block = expr(f"position div {block_entries:d}")
    running_totals = with_running_aggregate(
        movements,
        "end",
        F.sum,
        F.abs("cents"),
        keys=[*ACCOUNT_KEY, "is_fund"],
        order=["position"],
        block=block,
    )
    return running_totals.withColumn("start", col("end") - F.abs("cents")).drop("cents")


def _value_for_side(is_fund: bool, value: Column) -> Column:
    return when(col("is_fund") == is_fund, value)
