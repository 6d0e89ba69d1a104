"""Loading of collector log lines and actions into date-partitioned tables.

All loads are insert-only merges, so the target table itself tracks what has been loaded. This makes them idempotent:
rerunning a load, or restarting it at any point, inserts exactly the rows that are still missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod

from sessionlens.operators.log_lines import parse_lines
from sessionlens.plans.reuse import cached, materialize
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.insert_only import InsertOnlyTable
from sessionlens.sources.schemas import ACTION_SCHEMA, INPUT_SCHEMAS, Schema

LINE_KEY = ("file_name", "line_no")

LOADED: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "logged_at": "timestamp_ntz",
    **ACTION_SCHEMA,
}
QUARANTINED: Schema = {**INPUT_SCHEMAS["action_log_lines"], "status": "string"}


class Quarantine:
    """A deduplicated table of rejected lines, with their raw text and the rejection reason in ``status``.

    Rejected lines have no usable date, so they are partitioned by a hash of the file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema = QUARANTINED,
        num_partitions: int = 256,
    ):
        self.table = InsertOnlyTable(
            spark, folder, {**schema, "shelf": "int"}, LINE_KEY, "shelf", "file_name"
        )
        self._shelves = num_partitions

    def read(self) -> DataFrame:
        return self.table.read().drop("shelf")

    def add(self, parsed_lines: DataFrame) -> None:
        rejected_lines = parsed_lines.filter("status <> 'ok'").withColumn(
            "shelf", pmod(F.hash("file_name"), lit(self._shelves))
        )
        self.table.insert_missing(
            rejected_lines.select(*self.table.schema).dropDuplicates(LINE_KEY)
        )


def action_table(spark: SparkSession, folder: str) -> InsertOnlyTable:
    """Return an actions table that uses all columns as its deduplication key."""
    return InsertOnlyTable(
        spark, folder, ACTION_SCHEMA, tuple(ACTION_SCHEMA), "date", "action_time"
    )


class LineLoader:
    """Loads each collector line once: valid lines into ``<folder>/actions`` and invalid lines into the quarantine.

    Loaded rows keep their file name and line number. If ``table`` is given, they are also published in the catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None):
        self.actions = InsertOnlyTable(
            spark, f"{folder}/actions", LOADED, LINE_KEY, "date", "file_name"
        )
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._spark = spark
        self._table = table

    def load(self, lines: DataFrame) -> None:
        deduplicated_lines = lines.groupBy(*LINE_KEY, "line").agg(
            F.max("logged_at").alias("logged_at")
        )
        with cached(parse_lines(deduplicated_lines)) as parsed_lines:
            self.actions.insert_missing(parsed_lines.filter("status = 'ok'"))
            self.quarantine.add(parsed_lines)
        if self._table:
            self.actions.publish(self._table)

    def outcomes(self) -> DataFrame:
        """Return every stored line with its ``status`` and, if it was loaded, its action columns."""
        loaded_lines = (
            self._spark.table(self._table) if self._table else self.actions.read()
        )
        all_lines = union_by_name(
            [loaded_lines.withColumn("status", lit("ok")), self.quarantine.read()]
        )
        return all_lines.select(*LINE_KEY, "logged_at", "status", *ACTION_SCHEMA)


def backfill(
    lines: DataFrame, target: InsertOnlyTable, quarantine: Quarantine
) -> DataFrame:
    """Insert the distinct actions in ``lines`` that are missing from the target, and return row counts per date."""
    parsed_lines = parse_lines(lines)
    quarantine.add(parsed_lines)
    valid_actions = materialize(
        parsed_lines.filter("status = 'ok'").select(*ACTION_SCHEMA).distinct()
    )
    new_actions = materialize(target.missing(valid_actions))
    target.append(new_actions)

    def count_by_date(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("date").agg(count("*").alias(name))

    metric_sources = {
        "offered": valid_actions,
        "inserted": new_actions,
        "rows_after": target.read(),
    }
    return (
        union_by_name(count_by_date(df, name) for name, df in metric_sources.items())
        .groupBy("date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_sources))
        .selectExpr(
            "date",
            "rows_after - inserted AS rows_before",
            "inserted",
            "offered - inserted AS already_present",
            "rows_after",
        )
    )
