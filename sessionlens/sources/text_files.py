"""Read text files as raw byte lines, with line numbers and byte offsets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from sessionlens.plans.reuse import materialize
from sessionlens.sources.folders import list_folder
from sessionlens.sources.schemas import Schema, to_ddl

_BYTE_ORDER_MARK = "\ufeff".encode()
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_byte_lines(
    spark: SparkSession,
    path: str,
    file_filter: Column | None = None,
    partitions: Schema | None = None,
) -> DataFrame:
    """Read each line's ``raw`` bytes, ``file_name``, 1-based line number (``position``) and starting ``byte_offset``.

    A line feed is the only line terminator and the only byte dropped. ``file_filter`` is a predicate on ``_metadata``
    that selects files, and ``partitions`` is the schema of the partition columns encoded in directory names.

    Large files are read in parallel blocks. Positions within a file are derived from per-block line and byte counts.
    Lines are shuffled (by block) only if ``byte_offset`` is used.
    """
    partitions = partitions or {}
    text_df = spark.read.schema(to_ddl({"value": "string", **partitions})).text(
        path, lineSep="\n"
    )
    if partitions and not any("=" in name for name in list_folder(spark, path)):
        # Without partition directories, Spark would look for the partition columns in the files.
        text_df = text_df.limit(0)
    block = struct(
        *(
            f"_metadata.file_{field}"
            for field in ("path", "name", "size", "block_start")
        )
    ).alias("block")
    lines_df = materialize(
        (text_df if file_filter is None else text_df.filter(file_filter)).select(
            *partitions,
            block,
            col("value").cast("binary").alias("raw"),
            monotonically_increasing_id().alias("n"),
        )
    )
    line_number = col("position")
    line_size = length("raw") + 1
    raw_with_bom = when(
        col("has_mark") & (line_number == 1), concat(lit(_BYTE_ORDER_MARK), "raw")
    )
    bom_offset = when(
        col("has_mark") & (line_number > 1), len(_BYTE_ORDER_MARK)
    ).otherwise(0)
    offset_in_block = (
        F.sum(line_size).over(Window.partitionBy("block").orderBy("n")) - line_size
    )
    return (
        lines_df.join(materialize(_compute_block_offsets(lines_df)), "block")
        .withColumn("position", col("n") + col("line_offset"))
        .select(
            *partitions,
            # Spark reports URI-encoded file names. Escape "+" so url_decode does not turn it into a space.
            expr("url_decode(replace(block.file_name, '+', '%2B')) AS file_name"),
            line_number,
            (col("bytes_before") + bom_offset + offset_in_block).alias("byte_offset"),
            coalesce(raw_with_bom, "raw").alias("raw"),
        )
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line and byte offsets, and whether its file starts with a UTF-8 BOM (``has_mark``).

    Hadoop's reader silently skips the BOM, so it is inferred from the file size, which then exceeds the total line
    size by three bytes, or two if there is no trailing newline. This does not work for compressed files.
    """
    file_window = Window.partitionBy("block.file_path")
    cumulative_window = file_window.orderBy("block.file_block_start")
    skipped_bytes = col("block.file_size") - F.sum("bytes").over(file_window)
    return (
        lines_df.groupBy("block")
        .agg(
            count("*").alias("lines"),
            F.max("n").alias("last"),
            F.sum(length("raw") + 1).alias("bytes"),
        )
        .select(
            "block",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("line_offset"),
            (F.sum("bytes").over(cumulative_window) - col("bytes")).alias(
                "bytes_before"
            ),
            (
                skipped_bytes.between(2, 3)
                & ~col("block.file_name").rlike(_COMPRESSED_FILE_PATTERN)
            ).alias("has_mark"),
        )
    )
