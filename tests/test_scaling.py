"""Tests for query plan properties that determine scalability on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from sessionlens.graph.contraction import contract, to_pairs
from sessionlens.graph.edges import degrees, label_endpoints
from sessionlens.graph.paths import longest_paths, nearest_target
from sessionlens.jobs.ledger_order import order_ledger
from sessionlens.models.recommendations import explode_ranks
from sessionlens.operators import actions, affinity, cohort, ledger, sessions, traffic
from sessionlens.operators.tasks import Task, explode_actions_by_task
from sessionlens.plans.matching import join_group_aggregates
from sessionlens.plans.pairs import count_co_occurrences
from sessionlens.queries.index import all_queries
from sessionlens.sources.tables import register_and_read_tables, read_table
from tests.comparing import assert_rows_equal
from tests.plans import get_final_plan, count_shuffled_rows
from tests.rows import make_action, make_df

QUERIES = all_queries()


def get_log_scan_columns(plans: str) -> list[list[str]]:
    """Return the columns read by each scan of the action log."""
    scans = re.findall(r"FileScan.*user_visit_action.*ReadSchema: struct<(.*)>", plans)
    return [re.findall(r"(\w+):", scan) for scan in scans]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, path):
        original_write(writer, path)
        plans.append(get_final_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


@pytest.fixture
def plans_of(spark, small_dir, written_plans):
    """Provide a function that returns the plans of a query's intermediate writes and final result."""

    def get_plans(name: str) -> str:
        result_df = QUERIES[name](spark, small_dir)
        return "\n".join([*written_plans, get_final_plan(result_df)])

    return get_plans


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})


@pytest.mark.parametrize("tasks", [1, 2])
def test_task_dates_prune_catalog_table_partitions(spark, tmp_path, tasks):
    actions_df = make_df(
        spark, "user_visit_action", [make_action("s", day * 86400) for day in range(5)]
    )
    actions_df.write.partitionBy("date").parquet(
        str(tmp_path / "user_visit_action.parquet")
    )
    (catalog_df,) = register_and_read_tables(spark, str(tmp_path), "user_visit_action")
    selected_tasks = [
        Task(1, "2024-03-02", "2024-03-03"),
        Task(2, "2024-03-03", "2024-03-03"),
    ][:tasks]
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]",
        get_final_plan(explode_actions_by_task(catalog_df, selected_tasks)),
    )[1]
    assert ">= 2024-03-02" in partition_filters and "<= 2024-03-03" in partition_filters


def test_partitions_between_disjoint_task_dates_are_pruned(spark, tmp_path):
    actions_df = make_df(
        spark, "user_visit_action", [make_action("s", day * 86400) for day in range(5)]
    )
    actions_df.write.partitionBy("date").parquet(
        str(tmp_path / "user_visit_action.parquet")
    )
    # Corrupt these files so the scan fails if it opens any of them.
    for path in tmp_path.glob("*/date=2024-03-0[234]/*.parquet"):
        path.write_bytes(b"unreadable")
    tasks = [Task(1, "2024-03-01", "2024-03-01"), Task(2, "2024-03-05", "2024-03-05")]
    rows = explode_actions_by_task(
        read_table(spark, str(tmp_path), "user_visit_action"), tasks
    ).collect()
    assert sorted((row.task_id, row.date) for row in rows) == [
        (1, "2024-03-01"),
        (2, "2024-03-05"),
    ]


def test_user_filters_are_pushed_down(spark, small_dir):
    actions_df, users_df = (
        read_table(spark, small_dir, name)
        for name in ("user_visit_action", "user_info")
    )
    plan = get_final_plan(
        cohort.select_cohort(
            actions_df, users_df, [Task(1, start_age=18, end_age=40, sex="male")]
        )
    )
    pushed_filters = re.search(r"user_info.*PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "GreaterThanOrEqual(age,18)" in pushed_filters
        and "EqualTo(sex,male)" in pushed_filters
    )


def test_category_counts_are_shuffled_once_for_all_tasks(plans_of, like_a_cluster):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+L?", "", plans_of("top_categories")),
    )
    assert [
        keys for keys in shuffle_keys if "session" in keys and "category" in keys
    ] == ["session_id, date, category_id"]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_cell_export_job", 0),
        ("category_ranking", 0),
        ("ledger_sequence_job", 1),
    ],
)
def test_row_numbering_adds_no_extra_shuffle(
    spark, small_dir, settings, name, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    assert (
        len(
            re.findall(
                r"Exchange (hash|range)",
                get_final_plan(QUERIES[name](spark, small_dir)),
            )
        )
        == shuffles
    )


def test_multiple_tasks_replicate_session_aggregates_instead_of_actions(spark):
    # Each input partition has one action per session, so map-side aggregation cannot reduce the shuffle.
    actions_df = spark.range(0, 20_000, 1, 20).selectExpr(
        "id % 1000 AS user_id",
        "string(id % 1000) AS session_id",
        "IF(id < 10000, '2024-03-01', '2024-03-02') AS date",
        "'' AS action_time",
        "string(id div 1000) AS search_keyword",
        "id AS click_category_id",
    )
    user_columns = (f"string(id) AS {name}" for name in ("professional", "city", "sex"))
    users_df = spark.range(1000).selectExpr("id AS user_id", "id AS age", *user_columns)
    tasks = [
        Task(task_id, end_date="2024-03-01", keywords=[str(task_id)])
        for task_id in range(5, 15)
    ]
    tasks.append(Task(-1, keywords=["0"], category_ids=["19999"]))

    cohort_df = cohort.select_cohort(actions_df, users_df, tasks)

    expected = [(-1, 20, 1), *((task_id, 10, 1000) for task_id in range(5, 10))]
    assert_rows_equal(cohort_df.groupBy("task_id", "step_length").count(), expected)
    assert count_shuffled_rows(cohort_df) <= 20_000 + 12_000


def test_small_cohort_shuffles_small_fraction_of_log(spark, like_a_cluster):
    empty_columns = (
        f"'' AS {name}"
        for name in ("action_time", "search_keyword", "click_category_id")
    )
    actions_df = spark.range(200_000).selectExpr(
        "id div 10 AS user_id",
        "string(id div 10) AS session_id",
        "id AS date",
        *empty_columns,
    )
    user_columns = (
        "id % 100 AS age",
        *(f"string(id) AS {name}" for name in ("professional", "city", "sex")),
    )
    users_df = spark.range(20_000).selectExpr("id AS user_id", *user_columns)
    tasks = [Task(1, start_age=7, end_age=7), Task(2, start_age=8, end_age=8)]

    result_df = cohort.get_cohort_actions(actions_df, users_df, tasks)

    assert_rows_equal(
        result_df,
        cohort.get_session_actions(
            actions_df, tasks, cohort.select_cohort(actions_df, users_df, tasks)
        ),
    )
    assert result_df.count() == 4000 <= count_shuffled_rows(result_df) < 6000


@pytest.mark.parametrize(("rows_per_task", "scans"), [(5000, 3), (1_000_000, 2)])
def test_invalid_entry_scan_also_detects_skewed_accounts(
    spark, tmp_path, like_a_cluster, written_plans, rows_per_task, scans
):
    spark.range(30_000).selectExpr(
        "'01' AS org_no",
        "string(IF(id % 3 = 0, 0, id % 1000)) AS hqckzh",
        f"IF(id % 101 = 0, NULL, '{ledger.CREDIT}') AS jdbz",
        *(f"double(id) AS {name}" for name in ("jyje", "zhye")),
        "string(20240101 + id % 28) AS hxjyrq",
        "string(id) AS hxjysj",
    ).write.save(str(tmp_path / "ledger_entry.parquet"))
    entries_df = read_table(spark, str(tmp_path), "ledger_entry")

    ordered_df = order_ledger(entries_df, str(tmp_path / "unusable"), rows_per_task)

    assert (
        len(
            re.findall(
                "FileScan.*ledger_entry",
                "\n".join([*written_plans, get_final_plan(ordered_df)]),
            )
        )
        == scans
    )
    rows = ordered_df.withColumn("task", spark_partition_id()).collect()
    assert (len({row.task for row in rows if row.hqckzh == "0"}) > 1) == (
        rows_per_task < 10_000
    )
    assert_rows_equal(
        [row[:-1] for row in rows],
        ledger.with_account_position(ledger.get_valid_entries(entries_df)),
    )


def test_session_counters_use_single_scan(plans_of):
    assert plans_of("session_counters").count("FileScan") == 1


def test_crawler_sessions_alone_generate_no_candidate_pairs(spark, monkeypatch):
    num_products = 2000
    candidate_dfs = []
    get_candidates = affinity._meetings
    # Three crawlers click every product. Each product also has seven sessions of its own, but 0 and 1 share theirs.
    actions_df = spark.range(10 * num_products).selectExpr(
        "id div 10 AS click_product_id",
        "string(IF(id % 10 < 3 OR id < 20, id % 10, id)) AS session_id",
    )
    monkeypatch.setattr(
        affinity,
        "_meetings",
        lambda clicks: candidate_dfs.append(get_candidates(clicks)) or candidate_dfs[0],
    )
    assert affinity.find_similar_products(actions_df).collect() == [(0, 1, 10, 1.0)]
    assert candidate_dfs[0].count() == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("step_length_histogram", "session_id"),
        ("hourly_sample_quota", "session_id action_time"),
        ("stratified_session_sample", "user_id session_id action_time"),
        ("session_cohort", "date user_id session_id search_keyword click_category_id"),
        ("category_counts", "click_category_id order_category_ids pay_category_ids"),
        ("city_top_products", "user_id click_product_id"),
        ("page_transitions", "session_id page_id action_time"),
        ("peak_open_sessions", "session_id action_time"),
        ("unpaid_orders", "user_id action_time order_product_ids pay_product_ids"),
        ("approx_daily_audience", "date user_id session_id click_product_id"),
    ],
)
def test_log_is_scanned_once_with_column_pruning(plans_of, name, columns):
    assert get_log_scan_columns(plans_of(name)) == [columns.split()]


@pytest.mark.parametrize("name", ["session_analysis_job", "session_task_queue_job"])
def test_session_analysis_scans_log_three_times_regardless_of_task_count(
    plans_of, name
):
    assert len(get_log_scan_columns(plans_of(name))) == 3


@pytest.mark.parametrize(
    "name", ["top_categories", "top_sessions_per_category", "daily_top_keywords"]
)
def test_top_n_applies_partial_limit_before_shuffle(plans_of, name):
    assert re.search(r"WindowGroupLimit.*Partial", plans_of(name))


def test_global_top_n_avoids_full_sort(plans_of):
    assert "TakeOrderedAndProject" in plans_of("lowest_paid_staff")


@pytest.mark.parametrize(
    "name",
    [
        "staff_salary_grades",
        "graded_staff_report",
        "category_daily_trend",
        "page_flow_conversion",
    ],
)
def test_range_and_grid_queries_avoid_nested_loop_joins(plans_of, like_a_cluster, name):
    assert not re.search("NestedLoop|Cartesian", plans_of(name))


class TestLargeGraphIterationsAvoidBroadcast:
    @pytest.fixture
    def chains(self, spark):
        """Return 30,000 two-edge chains, each ending at a vertex ID divisible by three."""
        return (
            spark.range(90_000)
            .filter("id % 3 > 0")
            .selectExpr("id AS src", "id - 1 AS dst")
        )

    def test_contraction(self, spark, chains, written_plans):
        cycles_df = chains.union(spark.range(0, 90_000, 3).selectExpr("id", "id + 2"))
        assert contract(to_pairs(cycles_df), 90_000).count == 0
        assert len(written_plans) == 2 and "Broadcast" not in "".join(written_plans)

    def test_nearest_targets(self, spark, chains, written_plans):
        nearest_df = nearest_target(
            chains, spark.range(0, 90_000, 3).selectExpr("id", "id AS label")
        )
        assert_rows_equal(
            nearest_df.groupBy("hops").count(), [(hops, 30_000) for hops in range(3)]
        )
        assert len(written_plans) > 2 and "Broadcast" not in "".join(written_plans[1:])

    def test_longest_paths(self, chains, written_plans):
        assert_rows_equal(
            longest_paths(chains).groupBy("length").count(), [(1, 30_000), (2, 30_000)]
        )
        assert len(written_plans) > 2 and "Broadcast" not in "".join(written_plans)


class TestSkewJoinOptimization:
    @pytest.fixture
    def skewed(self, spark, settings):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.shuffle.partitions": 32,
            }
        )
        return spark.range(0, 30_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS other"
        )

    def test_user_joins_with_skewed_user_id(self, spark, skewed):
        actions_df = skewed.selectExpr(
            "key AS user_id",
            "string(other) AS session_id",
            "'' AS action_time",
            "other AS date",
        )
        user_columns = (
            f"id AS {name}"
            for name in ("user_id", "username", "age", "professional", "city", "sex")
        )
        users_df = spark.range(30_000).selectExpr(*user_columns).repartition(4)
        assert "skew=true" in get_final_plan(
            sessions.with_users(sessions.summarize(actions_df), users_df)
        )
        assert "skew=true" in get_final_plan(
            actions.with_login_and_age(actions_df, users_df)
        )

    def test_endpoint_join_with_high_degree_vertex(self, skewed):
        edges_df = skewed.toDF("src", "dst")
        assert "skew=true" in get_final_plan(
            label_endpoints(edges_df, degrees(edges_df), "degree")
        )

    def test_group_aggregate_join_with_skewed_key(self, skewed):
        assert "skew=true" in get_final_plan(
            join_group_aggregates(skewed, ["key"], lowest=F.min("other"))
        )

    def test_bot_detection_with_skewed_session_id(self, skewed):
        time_expr = "string(TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, 0, 0, pmod(other, 20000))) AS action_time"
        actions_df = skewed.selectExpr(
            "string(key) AS session_id", "other AS user_id", time_expr
        )
        assert "skew=true" in get_final_plan(traffic.detect_bot_sessions(actions_df))

    def test_co_occurrence_counts_with_skewed_group(self, skewed, written_plans):
        count_co_occurrences(
            skewed.selectExpr("key AS group", "other AS item", "1 AS weight")
        )
        assert "skew=true" in written_plans[-1]

    def test_large_rank_range_is_spread_across_partitions(self, spark, skewed):
        ranks = (
            explode_ranks(spark.range(1), lit(30_000))
            .select("rank", spark_partition_id())
            .collect()
        )
        assert sorted(rank for rank, _ in ranks) == list(range(1, 30_001))
        assert max(Counter(partition_id for _, partition_id in ranks).values()) < 6000
