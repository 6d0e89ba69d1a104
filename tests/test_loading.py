import shutil

import pytest

from sessionlens.jobs.action_load import LineLoader, Quarantine, action_table, backfill
from sessionlens.jobs.text_export import TextExport
from sessionlens.queries.loading import normalize_actions
from sessionlens.sources.tables import get_or_create_database
from tests.comparing import assert_rows_equal
from tests.rows import START_TIME, make_action, make_df, log_line, write_tables

SECONDS_PER_DAY = 86400

# Synthetic test data: valid lines, plus one malformed line for each rejection reason the loader recognises.
VALID_LINES = [
    log_line(make_action("a", search_keyword=' "x\\ ')),
    log_line(make_action("b", SECONDS_PER_DAY, page_id="")),
]
INVALID_LINES_BY_REASON = {
    "field_count": "cut\x01short",
    "bad_date": log_line(make_action("c", date="2024-02-30", user_id="x")),
    "bad_number": log_line(make_action("c", user_id="-1")),
}


def make_log_lines_df(spark, lines, file_name="f"):
    return make_df(
        spark,
        "action_log_lines",
        [(file_name, line_no, START_TIME, line) for line_no, line in enumerate(lines)],
    )


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_each_line_is_loaded_or_quarantined_once(spark, tmp_path):
    table = f"{get_or_create_database(spark, str(tmp_path))}.actions"
    loader = LineLoader(spark, str(tmp_path), table)
    lines = make_log_lines_df(spark, [*VALID_LINES, *INVALID_LINES_BY_REASON.values()])
    loader.load(lines.filter("line_no IN (0, 2)"))
    loader.load(lines.union(lines))
    loader.load(make_log_lines_df(spark, VALID_LINES[:1], "other"))

    loaded = spark.sql(
        f"SELECT file_name, session_id, page_id, search_keyword FROM {table}"
    )
    assert_rows_equal(
        loaded,
        [
            ("f", "a", None, ' "x\\ '),
            ("other", "a", None, ' "x\\ '),
            ("f", "b", None, None),
        ],
    )
    assert_rows_equal(
        spark.sql(f"SHOW PARTITIONS {table}"),
        [("date=2024-03-01",), ("date=2024-03-02",)],
    )
    assert_rows_equal(
        loader.quarantine.read().select("status", "line"),
        INVALID_LINES_BY_REASON.items(),
    )


def test_restart_does_not_publish_uncommitted_files_from_killed_load(spark, tmp_path):
    LineLoader(spark, str(tmp_path / "whole")).load(
        make_log_lines_df(spark, VALID_LINES)
    )
    task_output_dir = (
        tmp_path / "killed/actions/_temporary/0/task_202401010000_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "whole/actions/date=2024-03-01", task_output_dir / "date=2024-03-01"
    )

    restarted_loader = LineLoader(spark, str(tmp_path / "killed"))
    restarted_loader.load(make_log_lines_df(spark, VALID_LINES))
    assert_rows_equal(restarted_loader.outcomes().select("line_no"), [(0,), (1,)])


def test_backfill_inserts_only_new_actions_and_preserves_other_partitions(
    spark, tmp_path
):
    existing_action = make_action("a")
    new_actions = [
        make_action("a", SECONDS_PER_DAY, search_keyword=""),
        make_action("a", SECONDS_PER_DAY),
    ]
    target = action_table(spark, str(tmp_path / "actions"))
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    target.initialize(
        make_df(spark, "user_visit_action", [existing_action, existing_action])
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "actions")
    lines = make_log_lines_df(
        spark,
        [
            *map(log_line, [existing_action, *new_actions, *new_actions]),
            INVALID_LINES_BY_REASON["bad_date"],
        ],
    )

    assert_rows_equal(
        backfill(lines, target, quarantine),
        [("2024-03-01", 2, 0, 1, 2), ("2024-03-02", 0, 2, 0, 2)],
    )
    assert get_parquet_mtimes(tmp_path / "actions/date=2024-03-01") == initial_mtimes

    target.initialize(make_df(spark, "user_visit_action", []))
    assert_rows_equal(
        backfill(lines, target, quarantine),
        [("2024-03-01", 2, 0, 1, 2), ("2024-03-02", 2, 0, 2, 2)],
    )
    assert quarantine.read().count() == 1


def test_normalize_actions_writes_partitioned_table_with_id_arrays(spark, tmp_path):
    rows = [make_action("a", order_product_ids="02,x,2", pay_product_ids=",")]
    data_dir = write_tables(tmp_path / "in", user_visit_action=rows)
    normalize_actions(spark, data_dir, str(tmp_path))
    actual = spark.read.parquet(str(tmp_path / "clean_actions/date=2024-03-01"))
    assert_rows_equal(
        actual.select("order_product_ids", "pay_product_ids"), [([2, 2], None)]
    )


class TestTextExport:
    PLAIN = [(1, ' "q" \\ 茶 ', ""), (-2, None, "a,b\tc")]
    UNWRITABLE = [(3, "a\nb", None), (4, None, "a\rb"), (5, "a\x01b", "")]

    @pytest.fixture
    def export(self, spark, tmp_path):
        export = TextExport(spark, str(tmp_path))
        export.write(
            {
                "product_info": make_df(
                    spark, "product_info", self.PLAIN + self.UNWRITABLE
                )
            }
        )
        return export

    def test_lines_are_neither_quoted_nor_trimmed(self, export, tmp_path):
        lines = [
            line
            for part in (tmp_path / "product_info").glob("part-*")
            for line in part.read_bytes().splitlines()
        ]
        assert sorted(lines) == [
            b"-2\x01null\x01a,b\tc",
            '1\x01 "q" \\ 茶 \x01'.encode(),
        ]

    def test_every_row_round_trips_or_is_quarantined(self, export):
        assert_rows_equal(export.read("product_info"), self.PLAIN)
        assert_rows_equal(export.unwritable("product_info"), self.UNWRITABLE)

    @pytest.mark.parametrize("append", [True, False])
    def test_second_export_overwrites_unless_append_is_set(self, spark, export, append):
        export.write(
            {"product_info": make_df(spark, "product_info", [(9, "null", "x")])}, append
        )
        assert_rows_equal(
            export.read("product_info"),
            [(9, None, "x"), *(self.PLAIN if append else [])],
        )
        assert_rows_equal(
            export.unwritable("product_info"), self.UNWRITABLE if append else []
        )
