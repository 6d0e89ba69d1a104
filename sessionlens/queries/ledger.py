"""Queries for ledger entry ordering, account balances and turnover."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.ledger_order import order_ledger
from sessionlens.operators import accounts, funds, ledger
from sessionlens.queries import shared_sql as sql
from sessionlens.queries.accounts import (
    ACCOUNT_VERSION_HISTORY_SQL,
    account_version_history,
)
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table, write_table


def ledger_sequence_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign sequence numbers to each account's entries and write rejected entries to a separate table."""
    base_dir = output_dir or new_shared_path(spark, "ledger")
    return order_ledger(
        read_table(spark, data_dir, "ledger_entry"), f"{base_dir}/unusable_entries"
    )


LEDGER_SEQUENCE_JOB_SQL = f"WITH {sql.ENTRIES_CTE} FROM sequenced"


def ledger_fund_tracing_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match credits to debits in FIFO order and write the traced amounts with their holding periods."""
    base_dir = output_dir or new_shared_path(spark, "fund-tracing")
    return write_table(
        funds.trace_funds(ledger_sequence_job(spark, data_dir, base_dir)),
        f"{base_dir}/traced_amounts",
    )


LEDGER_FUND_TRACING_JOB_SQL = f"""
WITH {sql.ENTRIES_CTE},
signed AS (SELECT *, if(jdbz = '贷', 1, -1) * (jyje * 100)::BIGINT AS cents FROM sequenced),
items AS (
    SELECT *, sum(abs(cents)) OVER (PARTITION BY org_no, hqckzh, cents > 0 ORDER BY position) AS high,
           high - abs(cents) AS low
    FROM (SELECT org_no, hqckzh, position, cents, txn_date FROM signed WHERE jyje > 0
          UNION ALL SELECT org_no, hqckzh, 0, (zhye * 100)::BIGINT - cents, NULL FROM signed WHERE position = 1)
    WHERE cents <> 0),
shared AS (
    SELECT org_no, hqckzh, f.position AS credit_position, u.position AS debit_position,
           (least(f.high, u.high) - greatest(f.low, u.low))::BIGINT AS amount_cents,
           (u.txn_date - f.txn_date)::INT AS days_held
    FROM items f JOIN items u USING (org_no, hqckzh)
    WHERE f.cents > 0 AND u.cents < 0 AND f.low < u.high AND u.low < f.high),
spent AS (
    SELECT org_no, hqckzh, position, sum(amount_cents) AS spent
    FROM (SELECT *, unnest([credit_position, debit_position]) AS position FROM shared) GROUP BY ALL)
FROM shared
UNION ALL
SELECT org_no, hqckzh, if(cents > 0, position, NULL), if(cents < 0, position, NULL),
       (abs(cents) - coalesce(spent, 0))::BIGINT AS rest, NULL
FROM items LEFT JOIN spent USING (org_no, hqckzh, position) WHERE rest > 0
"""


def ledger_holder_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid entry with its account holder as of booking time, and write rejected entries separately."""
    base_dir = output_dir or new_shared_path(spark, "ledger-holders")
    entries = ledger.with_booking_times(read_table(spark, data_dir, "ledger_entry"))
    write_table(
        entries.filter("reason IS NOT NULL").drop("booked_at"),
        f"{base_dir}/unusable_entries",
    )
    valid_entries = entries.filter("reason IS NULL").select(
        *ledger.ACCOUNT_KEY, "booked_at", "jdbz", "jyje", "zhye"
    )
    return write_table(
        accounts.with_holders(valid_entries, account_version_history(spark, data_dir)),
        f"{base_dir}/bookings",
    )


LEDGER_HOLDER_JOB_SQL = f"""
WITH {sql.ENTRIES_CTE},
bookings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS booking,
           txn_date + to_seconds(txn_time // 10000 * 3600 + txn_time // 100 % 100 * 60 + txn_time % 100) AS booked_at
    FROM entries WHERE txn_time < 240000 AND txn_time % 10000 < 6000 AND txn_time % 100 < 60),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)::INT AS version
    FROM ({ACCOUNT_VERSION_HISTORY_SQL}))
SELECT b.org_no, b.hqckzh, booked_at, jdbz, jyje, zhye, count(id) OVER (PARTITION BY booking) AS matches,
       id AS account_id, version, unified_code, zhmc
FROM bookings b LEFT JOIN versions v ON b.org_no = v.org_no AND b.hqckzh = v.hqckzh
     AND coalesce(valid_from, '-infinity') <= booked_at AND booked_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY booking ORDER BY id) = 1
"""


def ledger_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected entries by branch and rejection reason."""
    return ledger.count_rejects_by_branch(read_table(spark, data_dir, "ledger_entry"))


LEDGER_REJECT_SUMMARY_SQL = """
SELECT org_no,
       CASE WHEN list_count([org_no, hqckzh, jdbz, jyje::VARCHAR, zhye::VARCHAR, hxjyrq, hxjysj]) < 7
                 THEN 'missing_value'
            WHEN jdbz NOT IN ('贷', '借') THEN 'bad_direction'
            WHEN NOT regexp_full_match(hxjyrq, '[0-9]{8}') OR hxjyrq < '0001'
                 OR try_strptime(hxjyrq, '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(hxjysj, '[0-9]{1,6}') THEN 'bad_time' END AS reason,
       count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY org_no) AS share
FROM ledger_entry GROUP BY org_no, reason QUALIFY reason IS NOT NULL
"""


def ledger_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose opening balance matches no other entry's closing balance at the same or previous timestamp."""
    return ledger.find_balance_breaks(_load_valid_entries(spark, data_dir))


LEDGER_BALANCE_BREAKS_SQL = f"""
WITH {sql.ENTRIES_CTE},
bookings AS MATERIALIZED (
    SELECT *, balance_cents - if(jdbz = '贷', amount_cents, -amount_cents) AS opening_cents,
           dense_rank() OVER (PARTITION BY org_no, hqckzh ORDER BY txn_date, txn_time) AS moment,
           row_number() OVER () AS booking
    FROM (SELECT DISTINCT org_no, hqckzh, txn_date, txn_time, jdbz,
                 (jyje * 100)::BIGINT AS amount_cents, (zhye * 100)::BIGINT AS balance_cents FROM entries))
SELECT * EXCLUDE (moment, booking) FROM bookings b
WHERE moment > 1 AND NOT EXISTS (
    FROM bookings o
    WHERE o.org_no = b.org_no AND o.hqckzh = b.hqckzh AND o.balance_cents = b.opening_cents
      AND o.moment BETWEEN b.moment - 1 AND b.moment AND o.booking <> b.booking)
"""


def ledger_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the order of mixed credits and debits within the same second from their running balances."""
    return ledger.order_by_balance_chain(_load_valid_entries(spark, data_dir))


def ledger_average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average and minimum end-of-day balance, forward-filling days without entries."""
    return ledger.compute_average_daily_balance(_load_valid_entries(spark, data_dir))


LEDGER_AVERAGE_DAILY_BALANCE_SQL = f"""
WITH {sql.ENTRIES_CTE},
closings AS (
    SELECT org_no, hqckzh, txn_date AS day, (arg_max(zhye, position) * 100)::BIGINT AS cents
    FROM sequenced GROUP BY ALL),
calendar AS (
    SELECT org_no, hqckzh,
           unnest(generate_series(min(day), (SELECT max(day) FROM closings), INTERVAL 1 DAY))::DATE AS day
    FROM closings GROUP BY org_no, hqckzh)
SELECT org_no, hqckzh, min(day) AS first_day, count(*)::INT AS days, sum(cents)::BIGINT AS balance_days_cents,
       sum(cents) / count(*) / 100 AS average_balance, min(cents) AS lowest_cents,
       (count(*) FILTER (cents < 0))::INT AS overdrawn_days
FROM calendar ASOF JOIN closings USING (org_no, hqckzh, day) GROUP BY org_no, hqckzh
"""


def branch_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credits and debits by branch and month, and count active accounts missing from the account table."""
    return ledger.compute_monthly_turnover(
        _load_valid_entries(spark, data_dir),
        read_table(spark, data_dir, "account_wide"),
    )


BRANCH_MONTHLY_TURNOVER_SQL = f"""
WITH {sql.ENTRIES_CTE},
months AS (
    SELECT org_no, strftime(txn_date, '%Y-%m') AS month, count(*) AS entries,
           sum(if(jdbz = '贷', jyje * 100, 0)::BIGINT)::BIGINT AS credit_cents,
           sum(if(jdbz = '借', jyje * 100, 0)::BIGINT)::BIGINT AS debit_cents,
           count(DISTINCT hqckzh) AS accounts,
           count(DISTINCT hqckzh) FILTER (registered IS NULL) AS unregistered_accounts
    FROM entries
    LEFT JOIN (SELECT DISTINCT org_no, hqckzh, true AS registered FROM account_wide) USING (org_no, hqckzh)
    GROUP BY ALL)
SELECT *, (sum(credit_cents - debit_cents) OVER (PARTITION BY org_no ORDER BY month))::BIGINT AS net_to_date_cents
FROM months
"""


def _load_valid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.get_valid_entries(read_table(spark, data_dir, "ledger_entry"))
