"""Command-line interface."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions.charsets import UTF_8
from sessionlens.jobs.bank_warehouse import PARTS, BankTables, BankWarehouse
from sessionlens.jobs.region_load import LoadError, RegionLoad
from sessionlens.jobs.session_analysis import AnalysisOptions, ranking_report, run_task
from sessionlens.jobs.task_queue import TaskQueue, status_table
from sessionlens.jobs.text_conversion import TextConversion
from sessionlens.jobs.text_load import TEXT_TABLES, TextLoader
from sessionlens.operators.actions import clear_click_placeholder
from sessionlens.operators.tasks import TaskError
from sessionlens.queries.index import all_queries
from sessionlens.session import build_session
from sessionlens.sources.jdbc import Database, DatabaseResults
from sessionlens.sources.results import ParquetResults, ResultStore
from sessionlens.sources.schemas import INPUT_SCHEMAS
from sessionlens.sources.tables import (
    TableError,
    read_catalog_input,
    register_and_read_tables,
    write_table,
)
from sessionlens.streaming.balances import AccountBalances
from sessionlens.streaming.clicks import (
    CitySlidingClicks,
    ClickBlocklist,
    DailyTopCategories,
)
from sessionlens.streaming.ingest import DistinctActions, LineIngest
from sessionlens.streaming.sessions import OrderPayments, SessionCounters, SessionRollup

STREAMS = {
    "ingest": LineIngest,
    "distinct-actions": DistinctActions,
    "sessions": SessionRollup,
    "counters": SessionCounters,
    "top-categories": DailyTopCategories,
    "city-clicks": CitySlidingClicks,
    "order-payments": OrderPayments,
    "blocklist": ClickBlocklist,
    "balances": AccountBalances,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _analyse and not (args.output or args.jdbc_url):
        parser.error("analyse needs --output or --jdbc-url")
    if args.command is _load_text and not any(
        getattr(args, table) for table in TEXT_TABLES
    ):
        parser.error("load-text needs --actions, --users or --products")
    try:
        return args.command(args)
    except (LoadError, TaskError, TableError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _analyse(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    store = _create_result_store(spark, args)
    run_task(
        args.task_id,
        *_read_analysis_inputs(spark, args),
        store,
        _build_analysis_options(args),
    )
    ranking_report(store, [args.task_id]).orderBy(
        "click_count", "session_clicks", ascending=False
    ).show()
    return 0


def _run_queue(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    statuses = status_table(spark, f"{args.output}/analysis_task")
    outcomes = TaskQueue(
        *_read_analysis_inputs(spark, args),
        _create_result_store(spark, args),
        statuses,
        _build_analysis_options(args),
    ).run()
    for task_id, outcome in outcomes.items():
        print(f"task {task_id}: {outcome}")
    return 1 if "failed" in outcomes.values() else 0


def _run_bank_warehouse(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    parts = args.part or PARTS
    input_tables = BankTables(
        args.accounts_table, args.ledger_table, args.guarantees_table
    )
    warehouse = BankWarehouse(
        spark, args.output, _resolve_output_database(spark, args), input_tables
    )
    warehouse.run(parts)
    if set(parts) == set(PARTS):
        write_table(warehouse.report(), f"{args.output}/account_report").show()
    return 0


def _load_text(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    for table in TEXT_TABLES:
        if input_dir := getattr(args, table):
            TextLoader(
                spark, table, args.output, _resolve_output_database(spark, args)
            ).load(input_dir, args.charset)
    return 0


def _convert_text(args: argparse.Namespace) -> int:
    conversion = TextConversion(_create_session(args), args.output)
    conversion.convert(args.source, args.charset)
    conversion.outcomes().groupBy("status").count().show()
    return 0


def _load_regions(args: argparse.Namespace) -> int:
    job = RegionLoad(_create_session(args), args.output)
    job.deliver(args.cells, args.split_keys.read_text(encoding="utf-8").splitlines())
    job.manifest().orderBy("region").show()
    return 0


def _run(args: argparse.Namespace) -> int:
    query = all_queries()[args.name]
    query_kwargs = dict(args.set)
    if args.output and "output_dir" in inspect.signature(query).parameters:
        query_kwargs["output_dir"] = f"{args.output}/{args.name}"
    result = query(_create_session(args), args.data_dir, **query_kwargs)
    if args.output:
        result = write_table(result, f"{args.output}/{args.name}/result")
    result.show()
    return 0


def _stream(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    job_cls = STREAMS[args.name]
    job = job_cls(
        spark,
        args.output,
        *(
            _read_tables(spark, args, "user_info")
            if job_cls is CitySlidingClicks
            else ()
        ),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    spark_conf = (
        {"spark.sql.shuffle.partitions": str(args.state_partitions)}
        if args.state_partitions
        else {}
    )
    job.start(
        job.watch(args.landing, args.files_per_batch), spark_conf, **trigger
    ).awaitTermination()
    job.result().show()
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(hive=args.hive)


def _read_tables(
    spark: SparkSession, args: argparse.Namespace, *names: str
) -> list[DataFrame]:
    if args.data_dir:
        return register_and_read_tables(spark, args.data_dir, *names)
    return [read_catalog_input(spark, name, args.database) for name in names]


def _resolve_output_database(spark: SparkSession, args: argparse.Namespace) -> str:
    database = args.output_database or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        raise TableError(f"There is no database {database}.")
    return database


def _create_jdbc_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark,
        args.jdbc_url,
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {},
    )


def _read_analysis_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    actions, users = _read_tables(spark, args, "user_visit_action", "user_info")
    if args.no_click_id is not None:
        actions = clear_click_placeholder(actions, args.no_click_id)
    if args.jdbc_url:
        lookup_by_id = args.command is _analyse
        return (
            _create_jdbc_database(spark, args).read(
                args.task_table, INPUT_SCHEMAS["analysis_task"], lookup_by_id
            ),
            actions,
            users,
        )
    return *_read_tables(spark, args, "analysis_task"), actions, users


def _create_result_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    return (
        DatabaseResults(_create_jdbc_database(spark, args))
        if args.jdbc_url
        else ParquetResults(spark, args.output)
    )


def _build_analysis_options(args: argparse.Namespace) -> AnalysisOptions:
    return AnalysisOptions(
        args.sample_size, args.seed, args.top_categories, args.top_sessions
    )


def _parse_assignment(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    source_group = input_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data-dir", help="folder that holds <table>.parquet for each input table"
    )
    source_group.add_argument(
        "--database",
        help="catalog database of the input tables (default: the current one)",
    )
    input_parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )

    defaults = AnalysisOptions()
    analysis_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    analysis_parser.add_argument(
        "--jdbc-url", help="database that holds the tasks and receives the results"
    )
    analysis_parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    analysis_parser.add_argument(
        "--task-table",
        default="analysis_task",
        help="name of the task table in that database",
    )
    analysis_parser.add_argument(
        "--no-click-id",
        type=int,
        help="id that the log uses in place of null for no click",
    )
    analysis_parser.add_argument(
        "--sample-size", type=int, default=defaults.sample_size
    )
    analysis_parser.add_argument("--seed", type=int, default=defaults.seed)
    analysis_parser.add_argument(
        "--top-categories", type=int, default=defaults.top_categories
    )
    analysis_parser.add_argument(
        "--top-sessions", type=int, default=defaults.top_sessions
    )

    parser = argparse.ArgumentParser(prog="sessionlens")
    subparsers = parser.add_subparsers(required=True)

    analyse = subparsers.add_parser(
        "analyse",
        parents=[analysis_parser],
        help="write the five result tables of one task",
    )
    analyse.add_argument("task_id", type=int)
    analyse.add_argument(
        "--output", help="folder of the result tables, unless they go to a database"
    )
    analyse.set_defaults(command=_analyse)

    queue = subparsers.add_parser(
        "queue", parents=[analysis_parser], help="work off all unfinished session tasks"
    )
    queue.add_argument(
        "--output",
        required=True,
        help="folder of the task statuses and the result tables",
    )
    queue.set_defaults(command=_run_queue)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        required=True,
        help="folder for the files of the tables that are written",
    )
    output_parser.add_argument(
        "--output-database",
        help="catalog database of those tables (default: the current one)",
    )
    output_parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )

    bank = subparsers.add_parser(
        "bank", parents=[output_parser], help="run the bank's jobs on catalog tables"
    )
    bank.add_argument(
        "--part",
        choices=PARTS,
        action="append",
        help="run only this part (default: all, and a report)",
    )
    bank.add_argument("--accounts-table", default=BankTables.accounts)
    bank.add_argument("--ledger-table", default=BankTables.ledger)
    bank.add_argument("--guarantees-table", default=BankTables.guarantees)
    bank.set_defaults(command=_run_bank_warehouse)

    load_text = subparsers.add_parser(
        "load-text", parents=[output_parser], help="load folders of raw delimited text"
    )
    for option, table in zip(("--actions", "--users", "--products"), TEXT_TABLES):
        load_text.add_argument(
            option, dest=table, metavar="FOLDER", help=f"text files for {table}"
        )
    load_text.add_argument(
        "--charset", default=UTF_8, help="charset of the files, such as GBK"
    )
    load_text.set_defaults(command=_load_text)

    convert = subparsers.add_parser(
        "convert-text", help="convert a folder of text files to UTF-8"
    )
    convert.add_argument("--source", required=True, help="folder of the text files")
    convert.add_argument("--charset", required=True, help="their charset, such as GBK")
    convert.add_argument(
        "--output",
        required=True,
        help="folder for the converted text and the quarantine",
    )
    convert.set_defaults(command=_convert_text, hive=False)

    regions = subparsers.add_parser(
        "load-regions", help="cut exported cell files at a table's split keys"
    )
    regions.add_argument(
        "--cells", required=True, help="folder of the exported cell files"
    )
    regions.add_argument(
        "--split-keys",
        type=Path,
        required=True,
        help="text file with one split key per line",
    )
    regions.add_argument(
        "--output", required=True, help="folder for the load and its manifest"
    )
    regions.set_defaults(command=_load_regions, hive=False)

    run = subparsers.add_parser("run", help="run a ready-made query")
    run.add_argument("name", choices=all_queries(), metavar="NAME")
    run.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    run.add_argument(
        "--output",
        help="folder for the result and for any tables that the query writes",
    )
    run.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        help="a parameter, such as append=true",
    )
    run.set_defaults(command=_run, hive=False)

    stream = subparsers.add_parser(
        "stream", parents=[input_parser], help="start or resume a streaming job"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.set_defaults(command=_stream)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
