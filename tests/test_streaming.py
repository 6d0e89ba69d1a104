"""Tests for streaming jobs, including recovery from a failure between batch write and commit."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from sessionlens.queries import streams
from sessionlens.sources.tables import read_table
from sessionlens.streaming.balances import AccountBalances
from sessionlens.streaming.base import STATE_STORE_SETTINGS, ReplayConfig
from sessionlens.streaming.clicks import (
    CitySlidingClicks,
    ClickBlocklist,
    DailyTopCategories,
)
from sessionlens.streaming.ingest import DistinctActions, LineIngest
from sessionlens.streaming.sessions import OrderPayments, SessionCounters, SessionRollup
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    START_TIME,
    make_action,
    timestamp_at,
    log_line,
    write_parquet_file,
    write_tables,
)

EXPECTED_SQL_BY_JOB = {
    LineIngest: streams.STREAM_ACTION_INGEST_SQL,
    DistinctActions: streams.STREAM_DISTINCT_ACTIONS_SQL,
    SessionRollup: streams.STREAM_SESSION_ROLLUP_SQL,
    SessionCounters: streams.STREAM_SESSION_COUNTERS_SQL,
    DailyTopCategories: streams.STREAM_TOP_CATEGORIES_SQL,
    CitySlidingClicks: streams.STREAM_CITY_SLIDING_CLICKS_SQL,
    OrderPayments: streams.STREAM_ORDER_PAYMENTS_SQL,
    ClickBlocklist: streams.STREAM_CLICK_BLOCKLIST_SQL,
    AccountBalances: streams.STREAM_ACCOUNT_BALANCES_SQL,
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a new input file and runs a job on all available data."""
    landing_dir = tmp_path / "landing"

    def write_and_process(job, rows):
        write_parquet_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            job.source,
            rows,
        )
        stream_df = job.watch(str(landing_dir), files_per_batch=1)
        job.start(
            stream_df, {"spark.sql.shuffle.partitions": "2"}, availableNow=True
        ).awaitTermination()
        return job.result()

    return write_and_process


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_uncommitted_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, deliver, kind
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "tables", **tables)
    rows = Random(0).sample(tables[kind.source], len(tables[kind.source]))
    static_dfs = (
        [read_table(spark, data_dir, "user_info")] if kind is CitySlidingClicks else []
    )

    class FailingJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise OSError("stopped")

    deliver(kind(spark, str(tmp_path / "job"), *static_dfs), rows[0::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(FailingJob(spark, str(tmp_path / "job"), *static_dfs), rows[1::3])
    result_df = deliver(kind(spark, str(tmp_path / "job"), *static_dfs), rows[2::3])
    assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[kind], data_dir)


def test_updated_session_is_removed_from_previous_bucket(spark, tmp_path, deliver):
    job = SessionCounters(spark, str(tmp_path / "job"))
    initial_df = deliver(job, [make_action("s", 10), make_action("s", 12)])
    assert_rows_equal(
        initial_df.filter("sessions > 0"),
        [("session_count", 1), ("1s_3s", 1), ("1_3", 1)],
    )
    updated_df = deliver(job, [make_action("s", 0), make_action("s", 0)])
    assert_rows_equal(
        updated_df.filter("sessions > 0"),
        [("session_count", 1), ("10s_30s", 1), ("4_6", 1)],
    )


def test_outranked_category_is_removed_from_top_n(spark, tmp_path, deliver):
    job = DailyTopCategories(spark, str(tmp_path / "job"), limit=1)
    deliver(
        job,
        [
            make_action("s", click_category_id=1),
            make_action("s", 86400, click_category_id=1),
        ],
    )
    result_df = deliver(
        job, [make_action("s", click_category_id=2, pay_category_ids="2")]
    )
    assert_rows_equal(
        result_df, [("2024-03-01", 1, 2, 1, 0, 1), ("2024-03-02", 1, 1, 1, 0, 0)]
    )


def test_payment_matching_handles_out_of_order_events(spark, tmp_path, deliver):
    job = OrderPayments(spark, str(tmp_path / "job"))
    assert deliver(job, [make_action("s", 1801, pay_product_ids="5")]).isEmpty()
    orders = [
        make_action("s", 0, order_product_ids="5"),
        make_action("s", 1, order_product_ids="5"),
    ]
    assert_rows_equal(
        deliver(job, orders),
        [
            ("s", 5, timestamp_at(0), None),
            ("s", 5, timestamp_at(1), timestamp_at(1801)),
        ],
    )
    assert_rows_equal(
        deliver(job, [make_action("s", 1, pay_product_ids="5")]),
        [
            ("s", 5, timestamp_at(0), timestamp_at(1)),
            ("s", 5, timestamp_at(1), timestamp_at(1)),
        ],
    )


def test_replay_runs_multiple_batches_and_restores_spark_conf(spark, tmp_path, odd_dir):
    conf_keys = [*STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions"]
    original_conf = [spark.conf.get(key, None) for key in conf_keys]
    job = AccountBalances(spark, str(tmp_path))
    first_run_rows = job.replay(odd_dir).collect()
    assert_rows_equal(job.replay(odd_dir), first_run_rows)
    assert job.balances.latest_number() == 2
    assert [spark.conf.get(key, None) for key in conf_keys] == original_conf


def test_partitioned_table_is_replayed_in_place(spark, tmp_path, odd_dir):
    actions_df = read_table(spark, odd_dir, "user_visit_action")
    actions_df.write.partitionBy("date").parquet(
        str(tmp_path / "user_visit_action.parquet")
    )
    job = DailyTopCategories(spark, str(tmp_path / "job"))
    assert_matches_sql(
        job.replay(str(tmp_path)), streams.STREAM_TOP_CATEGORIES_SQL, odd_dir
    )
    assert not (tmp_path / "job/replayed").exists()
    assert job.counts.latest_number() >= 2


@pytest.mark.parametrize(
    ("pace", "batches"), [(ReplayConfig(), 3), (ReplayConfig(bytes_per_core=1), 6)]
)
def test_replay_partitions_sessions_by_byte_limited_batch(
    spark, tmp_path, pace, batches
):
    for index in range(6):
        write_parquet_file(
            tmp_path / f"user_visit_action.parquet/{index}.parquet",
            "user_visit_action",
            [make_action(str(index))],
        )
    counters_df = SessionCounters(spark, str(tmp_path / "job")).replay(
        str(tmp_path), pace
    )
    assert_rows_equal(
        counters_df.filter("sessions > 0"), [("session_count", 6), ("1_3", 6)]
    )
    assert (
        len({path.name for path in tmp_path.glob("job/session_lengths/*/part=*")})
        == batches
    )


def test_replay_started_from_staged_copy_does_not_reprocess_source(spark, tmp_path):
    table_dir = tmp_path / "user_visit_action.parquet"
    job = SessionRollup(spark, str(tmp_path / "job"))
    write_parquet_file(table_dir / "0.parquet", job.source, [make_action("s")])
    job.replay(str(tmp_path))
    for index in (1, 2):
        write_parquet_file(table_dir / f"{index}.parquet", job.source, [])
    assert [row.step_length for row in job.replay(str(tmp_path)).collect()] == [1]


def test_larger_replay_adds_batches_but_not_state_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        user_visit_action=[make_action(str(index)) for index in range(8)],
    )
    job = SessionRollup(spark, str(tmp_path / "job"))
    replay_config = ReplayConfig(
        files_per_batch=1, state_partitions=3, rows_per_file=2, min_batches=1
    )
    assert job.replay(data_dir, replay_config).count() == 8
    assert job.sessions.latest_number() == 3
    assert len(list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*"))) == 3


@pytest.mark.parametrize(
    "kind",
    [
        DailyTopCategories,
        CitySlidingClicks,
        ClickBlocklist,
        DistinctActions,
        LineIngest,
    ],
)
def test_batch_does_not_read_or_rewrite_other_date_partitions(
    spark, tmp_path, deliver, kind
):
    def make_rows_for_day(day):
        click = make_action(
            "s",
            day * 86400 + 40_000,
            user_id=day,
            click_category_id=1,
            click_product_id=1,
        )
        lines = [
            (f"file{day}", position, START_TIME, line)
            for position, line in enumerate([log_line(click), "cut"])
        ]
        return lines if kind is LineIngest else [click] * 20

    users_df = read_table(spark, write_tables(tmp_path / "tables"), "user_info")
    job = kind(
        spark, str(tmp_path / "job"), *([users_df] if kind is CitySlidingClicks else [])
    )
    rows_per_day = deliver(job, make_rows_for_day(1)).count()
    first_day_files = {
        path: path.read_bytes() for path in (tmp_path / "job").rglob("*.parquet")
    }
    # Corrupt these files so the next batch fails if it opens any of them.
    for path in first_day_files:
        path.write_bytes(b"unreadable")

    deliver(job, make_rows_for_day(2))

    for path, content in first_day_files.items():
        assert path.read_bytes() == b"unreadable"
        path.write_bytes(content)
    assert job.result().count() == 2 * rows_per_day > 0


def test_blocked_user_is_updated_without_reading_blocklist(spark, tmp_path, deliver):
    job = ClickBlocklist(spark, str(tmp_path / "job"), min_clicks=2)
    later_click, earlier_click = (
        make_action("s", offset, click_product_id=1) for offset in (86400, 0)
    )
    deliver(job, [later_click] * 2)
    blocklist_files = {
        path: path.read_bytes()
        for path in (tmp_path / "job/blocklist").rglob("*.parquet")
    }
    # Corrupt the blocklist files so any attempt to read them fails.
    for path in blocklist_files:
        path.write_bytes(b"unreadable")

    deliver(job, [later_click])
    deliver(job, [earlier_click] * 2)

    for path, content in blocklist_files.items():
        path.write_bytes(content)
    assert_rows_equal(job.result(), [(1, "2024-03-01", 2, 3)])


def test_counters_update_without_reading_other_arrival_time_partitions(spark, tmp_path):
    def make_update_df(*values):
        return spark.sql(f"VALUES {values}").toDF(*job.lengths.schema)

    job = SessionCounters(spark, str(tmp_path))
    job.apply(make_update_df("old", 2, 1, 100), 0)
    # Corrupt the existing session files so any attempt to read them fails.
    for path in (tmp_path / "session_lengths").rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    job.apply(make_update_df("new", 2, 1, 101), 1)
    job.apply(make_update_df("new", 5, 2, 101), 2)
    assert_rows_equal(
        job.result().filter("sessions > 0"),
        [("session_count", 2), ("1s_3s", 1), ("4s_6s", 1), ("1_3", 2)],
    )
