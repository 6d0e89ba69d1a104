"""Export tables as folders of delimited text."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from sessionlens.functions.charsets import UTF_8, with_decoded, with_encoded
from sessionlens.plans.parallel import in_parallel
from sessionlens.sources import delimited
from sessionlens.sources.schemas import INPUT_SCHEMAS
from sessionlens.sources.tables import create_append_writer, read_or_empty


@dataclass(frozen=True)
class TextExport:
    """Writes one text folder per table. Rows that cannot be serialized or encoded go to ``<table>_unwritable``."""

    spark: SparkSession
    folder: str
    charset: str = UTF_8

    def write(self, tables: Mapping[str, DataFrame], append: bool = False) -> None:
        """Export the given tables, overwriting their folders unless ``append`` is set."""

        def create_writer(df: DataFrame) -> DataFrameWriter:
            return create_append_writer(df) if append else df.write.mode("overwrite")

        def write_table(name: str) -> None:
            lines = tables[name].withColumn(
                "line", delimited.serialize_row(INPUT_SCHEMAS[name])
            )
            encoded = with_encoded(lines, "line", "raw", self.charset)
            is_writable = (
                delimited.is_serializable(INPUT_SCHEMAS[name]) & col("raw").isNotNull()
            )
            # The cast and the text writer both pass the bytes through without UTF-8 validation.
            create_writer(
                encoded.filter(is_writable).select(col("raw").cast("string"))
            ).text(f"{self.folder}/{name}")
            create_writer(encoded.filter(~is_writable).drop("line", "raw")).parquet(
                f"{self.folder}/{name}_unwritable"
            )

        in_parallel(self.spark, write_table, tables)

    def lines(self, name: str) -> DataFrame:
        """Read each exported ``line`` in a single text scan, which skips a byte order mark at the start of a file."""
        raw_lines = self.spark.read.text(f"{self.folder}/{name}").select(
            col("value").cast("binary").alias("raw")
        )
        return with_decoded(raw_lines, "raw", "line", self.charset).drop("raw")

    def read(self, name: str) -> DataFrame:
        """Parse the exact exported bytes back into typed rows. The literal text ``null`` is read as a null."""
        return delimited.read_delimited(
            self.spark, f"{self.folder}/{name}", INPUT_SCHEMAS[name], self.charset
        ).rows

    def unwritable(self, name: str) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.folder}/{name}_unwritable", INPUT_SCHEMAS[name]
        )
