import json
import uuid

import pytest

from sessionlens import cli
from sessionlens.jobs.cell_store import export_cells
from sessionlens.queries.index import all_queries
from sessionlens.sources.tables import get_or_create_database
from tests.comparing import assert_rows_equal
from tests.rows import make_action, make_df, log_line, write_parquet_file, write_tables

TASKS = [
    {"task_id": 1, "task_type": "session", "task_param": "{}"},
    {"task_id": 2, "task_type": "session"},
]
ACTIONS = [make_action(session_id, click_category_id=4) for session_id in "abc"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda hive: spark)


@pytest.fixture
def data(tmp_path):
    tables = {
        "analysis_task": TASKS,
        "user_visit_action": ACTIONS,
        "user_info": [{"user_id": 1, "city": "Ash"}],
    }
    return ["--data-dir", write_tables(tmp_path / "in", **tables)]


@pytest.mark.parametrize(
    ("task_id", "message"), [("7", "no task with id 7"), ("2", "not a JSON object")]
)
def test_analyse_reports_missing_or_invalid_task(
    data, tmp_path, capsys, task_id, message
):
    assert cli.main(["analyse", task_id, *data, "--output", str(tmp_path / "out")]) == 2
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_analyse_rejects_non_session_task(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        analysis_task=[{"task_id": 1, "task_type": "page", "task_param": "{}"}],
    )
    assert (
        cli.main(
            ["analyse", "1", "--data-dir", data_dir, "--output", str(tmp_path / "out")]
        )
        == 2
    )
    assert "of type page, not session" in capsys.readouterr().err


class TestBank:
    @pytest.fixture
    def database(self, spark, tmp_path):
        return get_or_create_database(spark, str(tmp_path))

    @pytest.fixture
    def command(self, spark, tmp_path, database):
        accounts = [
            (12, None, "b", "Acme", "1", None),
            (31, None, "b", "acme", "1", None),
            {"id": 9},
        ]
        make_df(spark, "account_wide", accounts).write.saveAsTable(
            f"{database}.register"
        )
        options = ["--output", str(tmp_path / "out"), "--output-database", database]
        return ["bank", *options, "--accounts-table", f"{database}.register"]

    def test_cell_export_needs_only_a_catalog_table_and_overwrites_on_rerun(
        self, spark, tmp_path, command
    ):
        assert [cli.main([*command, "--part", "cells"]) for _ in range(2)] == [0, 0]
        assert [path.name for path in (tmp_path / "out").iterdir()] == ["account_cells"]
        assert spark.read.parquet(str(tmp_path / "out/account_cells")).count() == 18

    def test_full_run_writes_one_report_row_per_account(
        self, spark, tmp_path, database, command
    ):
        entries = [
            ("b", "1", "贷", 5.0, 5.0, "20240101", "1"),
            ("b", "1", "借", 2.0, 3.0, "20240101", "2"),
            {},
        ]
        make_df(spark, "ledger_entry", entries).write.saveAsTable(
            f"{database}.bookings"
        )
        edges = [(7, "Other", 8, "Acme", 1.0), (8, None, 7, None, None)]
        make_df(spark, "guarantee_edge", edges).write.saveAsTable(f"{database}.edges")

        table_args = [
            "--ledger-table",
            f"{database}.bookings",
            "--guarantees-table",
            f"{database}.edges",
        ]
        assert cli.main([*command, *table_args]) == 0

        report = spark.read.parquet(str(tmp_path / "out/account_report"))
        assert_rows_equal(
            report,
            [
                (31, "13", 1, 2, 3.0, None),
                (12, "21", 7, 2, 3.0, 7),
                (9, "9", 13, 0, None, None),
            ],
        )
        output_tables = ("ledger_sequence", "unusable_entries", "guarantee_cycles")
        assert [
            spark.table(f"{database}.{name}").count() for name in output_tables
        ] == [2, 1, 2]

    @pytest.mark.parametrize(
        ("table", "message"),
        [("absent", "no table"), ("register", "lacks these columns: jdbz")],
    )
    def test_missing_table_or_column_fails_before_writing_output(
        self, tmp_path, database, command, capsys, table, message
    ):
        assert cli.main([*command, "--ledger-table", f"{database}.{table}"]) == 2
        assert message in capsys.readouterr().err
        assert not (tmp_path / "out").exists()


def test_load_text_ingests_lines_exactly_once_including_appends(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    database = get_or_create_database(spark, str(tmp_path))
    input_dir = tmp_path / "texts"
    command = [
        "load-text",
        "--actions",
        str(input_dir),
        "--output",
        str(tmp_path / "out"),
        "--output-database",
        database,
    ]
    lines = [
        f"{log_line(make_action('s', page_id=page_id))}\n" for page_id in range(1, 63)
    ]
    input_dir.mkdir()
    # The blank and truncated lines are synthetic test data.
    (input_dir / "a b+c%.txt").write_text("".join(lines[:60]) + "\n")
    assert cli.main(command) == 0
    (input_dir / "a b+c%.txt").write_text("".join(lines[:60]) + "\n" + lines[61])
    (input_dir / "new.txt").write_text(lines[0] + " cut\x01short")
    assert [cli.main(command), cli.main(command)] == [0, 0]

    table = f"{database}.user_visit_action"
    assert_rows_equal(spark.sql(f"SHOW PARTITIONS {table}"), [("date=2024-03-01",)])
    loaded = spark.table(table).select("file_name", "line_no", "page_id")
    assert_rows_equal(
        loaded,
        [
            ("new.txt", 1, 1),
            *(("a b+c%.txt", line_no, line_no) for line_no in [*range(1, 61), 62]),
        ],
    )
    quarantine = spark.read.parquet(
        str(tmp_path / "out/quarantine/user_visit_action")
    ).drop("shelf")
    bad_lines = [("a b+c%.txt", 61, ""), ("new.txt", 2, " cut\x01short")]
    assert_rows_equal(quarantine, [(*line, "field_count", None) for line in bad_lines])


def test_run_writes_result_alongside_query_output_tables(spark, data, tmp_path):
    assert cli.main(["run", "session_counters", *data, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "session_counters/result")).count() == 16
    assert spark.read.parquet(str(tmp_path / "session_counters/sessions")).count() == 3


def test_run_forwards_parameters_to_query(spark, data, tmp_path):
    command = [
        "run",
        "delimited_text_export_job",
        *data,
        "--output",
        str(tmp_path),
        "--set",
        "append=true",
    ]
    assert [cli.main(command), cli.main(command)] == [0, 0]
    assert (
        spark.read.text(
            str(tmp_path / "delimited_text_export_job/user_visit_action")
        ).count()
        == 6
    )


def test_stream_processes_available_files_in_landing_directory(data, tmp_path, capsys):
    write_parquet_file(tmp_path / "landing/0.parquet", "user_visit_action", ACTIONS)
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["stream", "city-clicks", *data, *path_args]) == 0
    assert capsys.readouterr().out.count("Ash") == 6


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_convert_text_writes_utf_8(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/log").write_bytes("火锅\n".encode("gbk"))
    path_args = ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    assert cli.main(["convert-text", *path_args, "--charset", "GBK"]) == 0
    assert [
        part.read_bytes() for part in tmp_path.glob("out/text/source=log/*/part-*")
    ] == ["火锅\n".encode()]


def test_load_regions_reads_split_keys_from_file(spark, tmp_path):
    export_cells(
        make_df(spark, "account_wide", [{"id": 1}, {"id": 7}]), str(tmp_path / "cells")
    )
    (tmp_path / "keys").write_text("3\n5\n")
    path_args = ["--cells", str(tmp_path / "cells"), "--output", str(tmp_path / "out")]
    assert (
        cli.main(["load-regions", *path_args, "--split-keys", str(tmp_path / "keys")])
        == 0
    )
    assert sorted(path.name for path in tmp_path.glob("out/loads/*/region=*")) == [
        "region=0",
        "region=2",
    ]
