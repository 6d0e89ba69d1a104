"""Incrementally load folders of raw delimited text into typed catalog tables.

Lines are keyed by file name and line number. New files may be added, and complete lines appended to existing ones.
Each load reads only the files that are new or have changed size, and inserts only the lines not already loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size, when

from sessionlens.functions.charsets import UTF_8
from sessionlens.jobs.action_load import LINE_KEY, Quarantine
from sessionlens.operators.log_lines import parse_lines
from sessionlens.plans.reuse import materialize, release, tracking_tables
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.delimited import (
    serialize_row,
    read_lines,
    split_line,
    parse_fields,
)
from sessionlens.sources.insert_only import InsertOnlyTable
from sessionlens.sources.schemas import INPUT_SCHEMAS, Schema
from sessionlens.sources.tables import create_append_writer, read_or_empty

TEXT_TABLES = ("user_visit_action", "user_info", "product_info")
FILES_PER_BATCH = 5000

_LINEAGE_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint"}
_FILE_SCHEMA: Schema = {"file_name": "string", "file_size": "bigint"}


class TextLoader:
    """Loads one of the ``TEXT_TABLES`` into ``<folder>/<table>`` and publishes it in ``database``.

    Rows include the lineage columns ``file_name`` and ``line_no``, and actions are partitioned by date.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, database: str):
        self._spark = spark
        self._table = table
        self._name = f"{database}.{table}"
        self._schema = INPUT_SCHEMAS[table]
        self._done_folder = f"{folder}/loaded_files/{table}"
        partition_col = "date" if "date" in self._schema else None
        table_schema = {**self._schema, **_LINEAGE_SCHEMA}
        self.rows = InsertOnlyTable(
            spark,
            f"{folder}/{table}",
            table_schema,
            LINE_KEY,
            partition_col,
            "file_name",
        )
        quarantine_schema = {
            **_LINEAGE_SCHEMA,
            "line": "string",
            "status": "string",
            "raw": "binary",
        }
        self.quarantine = Quarantine(
            spark, f"{folder}/quarantine/{table}", quarantine_schema
        )

    def load(
        self,
        text_folder: str,
        charset: str = UTF_8,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Load new lines from a folder of text files. An interrupted load resumes on the next run.

        Files are loaded and checkpointed in batches, in name order. This bounds the number of file names in a query
        plan, the temporary storage and the work lost to an interruption. A line that is not valid in the charset is
        quarantined as ``undecodable``, with its ``raw`` bytes.
        """
        if files_per_batch < 1:
            raise ValueError("files_per_batch must be positive.")
        source_files = self._spark.read.load(text_folder, "binaryFile").select(
            *(f"_metadata.{name}" for name in _FILE_SCHEMA)
        )
        loaded_files = read_or_empty(self._spark, self._done_folder, _FILE_SCHEMA)
        pending_files = changed_files = materialize(
            source_files.join(loaded_files, list(_FILE_SCHEMA), "left_anti")
        )
        while file_names := [
            row.file_name
            for row in pending_files.orderBy("file_name").take(files_per_batch)
        ]:
            self._load_files(text_folder, charset, file_names)
            create_append_writer(
                pending_files.filter(col("file_name") <= file_names[-1])
            ).parquet(self._done_folder)
            pending_files = changed_files.filter(col("file_name") > file_names[-1])
        release(changed_files)
        self.rows.publish(self._name)

    def outcomes(self) -> DataFrame:
        """Return each stored line's ``status`` and ``content``: the reserialized row, or the quarantined line."""
        loaded = self.rows.read().withColumns(
            {"status": lit("ok"), "line": serialize_row(self._schema)}
        )
        return union_by_name([loaded, self.quarantine.read()]).select(
            lit(self._table).alias("target_table"),
            "file_name",
            col("line_no").alias("position"),
            "status",
            col("line").alias("content"),
        )

    def _load_files(
        self, text_folder: str, charset: str, file_names: list[str]
    ) -> None:
        with tracking_tables() as temp_tables:
            lines = read_lines(
                self._spark,
                text_folder,
                charset,
                col("_metadata.file_name").isin(file_names),
            )
            parsed = materialize(
                self._parse(
                    lines.selectExpr("file_name", "position AS line_no", "line", "raw")
                )
            )
            self.rows.insert_missing(parsed.filter("status = 'ok'"))
            self.quarantine.add(parsed)
        release(*temp_tables)

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into typed columns and a ``status``. Only rejected lines keep their original text."""
        if self._table == "user_visit_action":
            parsed = parse_lines(lines)
        else:
            fields = col("fields")
            status = when(size(fields) == len(self._schema), "ok").otherwise(
                "field_count"
            )
            lines_with_fields = lines.withColumn("fields", split_line(col("line")))
            parsed = lines_with_fields.withColumns(
                {"status": status, **parse_fields(fields, self._schema)}
            ).drop("fields")
        is_undecodable = isnull("line")
        parsed = parsed.withColumn(
            "status", when(is_undecodable, "undecodable").otherwise(col("status"))
        )
        parsed = parsed.withColumn("raw", when(is_undecodable, col("raw")))
        return parsed.withColumn("line", when(col("status") != "ok", col("line")))
