"""Ordering, balances and totals of ledger entries.

An account is keyed by branch and account number. Entries have no sequence number, so ties within a second are
broken by direction and balance: debits first by descending balance, then credits by ascending balance.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    isnull,
    lead,
    lit,
    lpad,
    regexp_replace,
    struct,
    when,
)

from sessionlens.functions.numbers import to_cents
from sessionlens.functions.times import parse_compact_day
from sessionlens.graph.trails import order_trails
from sessionlens.plans.matching import semi_join
from sessionlens.plans.ordered import number_in_blocks, with_running_aggregate
from sessionlens.plans.reuse import with_columns_evaluated_once, materialize
from sessionlens.sources.schemas import INPUT_SCHEMAS

# Values of the debit/credit indicator ``jdbz``.
CREDIT = "贷"
DEBIT = "借"

ACCOUNT_KEY = ["org_no", "hqckzh"]
ACCOUNT_TIME_KEY = [*ACCOUNT_KEY, "txn_date", "txn_time"]

_TIME_PATTERN = r"\A\d{1,6}\z"


def get_valid_entries(ledger: DataFrame) -> DataFrame:
    """Return the complete, well-formed entries, with ``txn_date`` as a date and ``txn_time`` as an integer."""
    return (
        _parse_entries(ledger)
        .filter("reason IS NULL")
        .select(*ACCOUNT_TIME_KEY, "jdbz", "jyje", "zhye")
    )


def unusable_entries(ledger: DataFrame) -> DataFrame:
    """Return the invalid entries with their original columns and a rejection ``reason``."""
    return (
        _parse_entries(ledger)
        .filter("reason IS NOT NULL")
        .select(*ledger.columns, "reason")
    )


def with_booking_times(ledger: DataFrame) -> DataFrame:
    """Add a ``booked_at`` timestamp and any rejection ``reason`` to each entry. The time of day must be valid."""
    time_suffix = regexp_replace(lpad("hxjysj", 6, "0"), "(..)(..)(..)", " $1:$2:$3")
    booked_at = concat(col("txn_date").cast("string"), time_suffix).try_cast(
        "timestamp_ntz"
    )
    reason = coalesce("reason", when(isnull("booked_at"), "bad_time"))
    timestamped = with_columns_evaluated_once(
        _parse_entries(ledger), booked_at=booked_at
    )
    return timestamped.select(*ledger.columns, "booked_at", reason.alias("reason"))


def count_rejects_by_branch(ledger: DataFrame) -> DataFrame:
    """Count rejected ``entries`` by branch and ``reason``, with their ``share`` of all the branch's entries."""
    return (
        _parse_entries(ledger)
        .groupBy("org_no", "reason")
        .agg(count("*").alias("entries"))
        .withColumn(
            "share",
            col("entries") / F.sum("entries").over(Window.partitionBy("org_no")),
        )
        .filter("reason IS NOT NULL")
    )


def with_account_position(
    entries: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Add each entry's ``position`` within its account. Duplicate entries get consecutive positions.

    Skewed accounts are sorted in blocks. If ``is_hot_key`` is omitted, an extra scan detects them.
    """
    ten_minute_block = expr("struct(txn_date, txn_time div 1000 AS period)")
    numbered = number_in_blocks(
        entries, _booking_order(), ACCOUNT_KEY, ten_minute_block, is_large=is_hot_key
    )
    return numbered.select(
        *ACCOUNT_KEY, "position", "txn_date", "txn_time", "jdbz", "jyje", "zhye"
    )


def get_current_balances(entries: DataFrame) -> DataFrame:
    """Return each account's latest ``balance``, latest entry time and number of ``entries``. Supports streaming."""
    last_entry = _last_entry()
    return entries.groupBy(*ACCOUNT_KEY).agg(
        last_entry["zhye"].alias("balance"),
        last_entry["txn_date"].alias("txn_date"),
        last_entry["txn_time"].alias("txn_time"),
        count("*").alias("entries"),
    )


def find_balance_breaks(entries: DataFrame) -> DataFrame:
    """Return entries whose opening balance matches no other closing balance in the same or previous active second.

    These indicate missing or corrupt entries. An account's first second has no prior balance and is excluded.
    """
    distinct_entries = materialize(_distinct_in_cents(entries))
    closing_counts = distinct_entries.groupBy(
        *ACCOUNT_TIME_KEY, col("balance_cents").alias("opening_cents")
    ).count()
    self_match_count = (col("opening_cents") == col("balance_cents")).cast("int")
    unmatched = distinct_entries.join(
        closing_counts, [*ACCOUNT_TIME_KEY, "opening_cents"], "left"
    ).filter(coalesce("count", lit(0)) == self_match_count)
    timestamp = struct("txn_date", "txn_time")
    timestamps = with_running_aggregate(
        distinct_entries.select(*ACCOUNT_TIME_KEY).distinct(),
        "previous",
        F.max,
        timestamp,
        keys=ACCOUNT_KEY,
        order=["txn_time"],
        block=col("txn_date"),
        inclusive=False,
    )
    prior_balances = distinct_entries.select(
        *ACCOUNT_KEY,
        timestamp.alias("previous"),
        col("balance_cents").alias("opening_cents"),
    )
    return (
        unmatched.join(timestamps.filter("previous IS NOT NULL"), ACCOUNT_TIME_KEY)
        .join(prior_balances, prior_balances.columns, "left_anti")
        .select(*distinct_entries.columns)
    )


def order_by_balance_chain(entries: DataFrame) -> DataFrame:
    """Order entries in each second with both debits and credits so that each opens at the previous closing balance.

    With balances as vertices and entries as edges, this ordering is an Eulerian trail. If none exists,
    ``chainable`` is false and ``position`` is null.
    """
    flags = entries.groupBy(*ACCOUNT_TIME_KEY).agg(
        (bool_or(_is_credit()) & bool_or(~_is_credit())).alias("mixed")
    )
    edges = _distinct_in_cents(
        semi_join(entries, flags.filter("mixed"), ACCOUNT_TIME_KEY)
    ).select(
        struct(*ACCOUNT_TIME_KEY).alias("group"),
        col("opening_cents").alias("src"),
        col("balance_cents").alias("dst"),
        struct("jdbz", "amount_cents", "balance_cents").alias("payload"),
    )
    chainable = col("position").isNotNull().alias("chainable")
    return order_trails(edges).select(
        "group.*", "payload.*", chainable, col("position").cast("int")
    )


def compute_average_daily_balance(entries: DataFrame) -> DataFrame:
    """Compute each account's average and minimum closing balance from its first day to the ledger's last day.

    Each closing balance is weighted by the number of days it applies, so inactive days need no forward-filled rows.
    """
    closing_balances = materialize(
        entries.groupBy(*ACCOUNT_KEY, "txn_date").agg(
            to_cents(_last_entry()["zhye"]).alias("cents")
        )
    )
    exclusive_end_date = date_add(
        closing_balances.select(F.max("txn_date")).scalar(), 1
    )
    next_day = lead("txn_date").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("txn_date")
    )
    cents, days = col("cents"), col("days")
    return (
        closing_balances.withColumn("next_day", next_day)
        .withColumn(
            "days", datediff(coalesce("next_day", exclusive_end_date), "txn_date")
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("txn_date").alias("first_day"),
            F.sum(days).cast("int").alias("days"),
            F.sum(cents * days).alias("balance_days_cents"),
            (F.sum(cents * days) / F.sum(days) / 100).alias("average_balance"),
            F.min(cents).alias("lowest_cents"),
            F.sum(when(cents < 0, days).otherwise(0))
            .cast("int")
            .alias("overdrawn_days"),
        )
    )


def compute_monthly_turnover(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate credits, debits, active and unregistered accounts, and the cumulative net by branch and month."""

    def sum_cents_if(condition: Column) -> Column:
        return F.sum(when(condition, to_cents(col("jyje"))).otherwise(0))

    registered_accounts = (
        register.select(*ACCOUNT_KEY).distinct().withColumn("registered", lit(True))
    )
    cumulative_window = Window.partitionBy("org_no").orderBy("month")
    return (
        entries.groupBy(
            *ACCOUNT_KEY, col("txn_date").cast("string").substr(1, 7).alias("month")
        )
        .agg(
            count("*").alias("entries"),
            sum_cents_if(_is_credit()).alias("credit_cents"),
            sum_cents_if(~_is_credit()).alias("debit_cents"),
        )
        .join(registered_accounts, ACCOUNT_KEY, "left")
        .groupBy("org_no", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("entries", "credit_cents", "debit_cents")
            ),
            count("*").alias("accounts"),
            count_if(isnull("registered")).alias("unregistered_accounts"),
        )
        .withColumn(
            "net_to_date_cents",
            F.sum(col("credit_cents") - col("debit_cents")).over(cumulative_window),
        )
    )


def _parse_entries(ledger: DataFrame) -> DataFrame:
    time = col("hxjysj")
    parsed = with_columns_evaluated_once(
        ledger,
        txn_date=parse_compact_day(col("hxjyrq")),
        txn_time=when(time.rlike(_TIME_PATTERN), time.try_cast("int")),
    )
    reason = (
        when(
            reduce(operator.or_, map(isnull, INPUT_SCHEMAS["ledger_entry"])),
            "missing_value",
        )
        .when(~col("jdbz").isin(CREDIT, DEBIT), "bad_direction")
        .when(isnull("txn_date"), "bad_date")
        .when(isnull("txn_time"), "bad_time")
    )
    return parsed.withColumn("reason", reason)


def _is_credit() -> Column:
    return col("jdbz") == CREDIT


def _signed(value: Column) -> Column:
    return when(_is_credit(), value).otherwise(-value)


def _booking_order() -> list[Column]:
    return [
        col("txn_date"),
        col("txn_time"),
        _is_credit(),
        _signed(col("zhye")),
        col("jyje"),
    ]


def _last_entry() -> Column:
    return F.max(struct(*_booking_order(), "zhye"))


def _distinct_in_cents(entries: DataFrame) -> DataFrame:
    amount = to_cents(col("jyje"))
    balance = to_cents(col("zhye"))
    return entries.select(
        *ACCOUNT_TIME_KEY,
        "jdbz",
        amount.alias("amount_cents"),
        balance.alias("balance_cents"),
        (balance - _signed(amount)).alias("opening_cents"),
    ).distinct()
