"""Convert a folder of text files from a legacy charset to UTF-8."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    lit,
    row_number,
    when,
)

from sessionlens.functions.charsets import with_decoded
from sessionlens.plans.reuse import materialize, release, tracking_tables
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.folders import qualify_path
from sessionlens.sources.schemas import Schema
from sessionlens.sources.tables import read_or_empty, write_table
from sessionlens.sources.text_files import read_byte_lines

_PART_SCHEMA: Schema = {"source": "string", "part": "string"}
_LINEAGE_SCHEMA: Schema = {
    "source": "string",
    "position": "bigint",
    "byte_offset": "bigint",
}
_LINE_MAP_SCHEMA: Schema = {**_LINEAGE_SCHEMA, "part": "string", "part_line": "int"}
_QUARANTINE_SCHEMA: Schema = {**_LINEAGE_SCHEMA, "raw": "binary"}


@dataclass(frozen=True)
class TextConversion:
    """A UTF-8 copy of a folder of text files. Line content is never trimmed, normalised or replaced.

    ``text/source=<file name>/part=<number>`` holds the decodable lines from one range of ``lines_per_part`` source
    lines, so a large file is written in parallel and can be reassembled by concatenating its parts in name order.
    ``line_map`` records the lineage of those lines, and ``quarantine`` holds undecodable lines with their raw bytes.
    """

    spark: SparkSession
    folder: str
    lines_per_part: int = 1_000_000

    def convert(self, source_folder: str, charset: str) -> None:
        """Convert the source files, overwriting any previous output. The source files are not modified."""
        source_path, target_path = (
            f"{qualify_path(self.spark, folder)}/"
            for folder in (source_folder, self.folder)
        )
        if source_path.startswith(target_path) or target_path.startswith(source_path):
            raise ValueError(
                "The source folder and the output folder must not lie inside each other."
            )
        with tracking_tables() as temp_tables:
            lines = read_byte_lines(self.spark, source_folder).withColumnRenamed(
                "file_name", "source"
            )
            lines = with_decoded(lines, "raw", "line", charset)
            lines = materialize(
                lines.withColumn("raw", when(isnull("line"), col("raw")))
            )
        part = format_string(
            "%010d", expr(f"(position - 1) div {self.lines_per_part:d}")
        )
        decoded_lines = lines.filter("line IS NOT NULL").withColumn("part", part)

        sorted_lines = (
            decoded_lines.repartition(*_PART_SCHEMA)
            .sortWithinPartitions(*_PART_SCHEMA, "position")
            .select(*_PART_SCHEMA, "line")
        )
        writer = sorted_lines.write.mode("overwrite").options(
            partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        writer.partitionBy(*_PART_SCHEMA).text(f"{self.folder}/text")
        part_line = row_number().over(
            Window.partitionBy(*_PART_SCHEMA).orderBy("position")
        )
        write_table(
            decoded_lines.withColumn("part_line", part_line).select(*_LINE_MAP_SCHEMA),
            f"{self.folder}/line_map",
        )
        write_table(
            lines.filter("line IS NULL").select(*_QUARANTINE_SCHEMA),
            f"{self.folder}/quarantine",
        )
        release(*temp_tables)

    def outcomes(self) -> DataFrame:
        """Return the output for each source line: its location, ``status``, and ``content`` or ``raw_hex``."""
        output_lines = read_byte_lines(
            self.spark, f"{self.folder}/text", partitions=_PART_SCHEMA
        ).selectExpr(
            *_PART_SCHEMA,
            "position AS part_line",
            "'ok' AS status",
            "CAST(raw AS string) AS content",
        )
        converted = output_lines.join(
            read_or_empty(self.spark, f"{self.folder}/line_map", _LINE_MAP_SCHEMA),
            [*_PART_SCHEMA, "part_line"],
        )
        quarantined = read_or_empty(
            self.spark, f"{self.folder}/quarantine", _QUARANTINE_SCHEMA
        )
        return union_by_name(
            [converted, quarantined.withColumn("status", lit("undecodable"))]
        ).selectExpr(
            "source AS file_name",
            "position",
            "byte_offset",
            "status",
            "content",
            "hex(raw) AS raw_hex",
        )
