"""Table schemas and reader for a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.sources.schemas import Schema, conform_to_schema
from sessionlens.sources.tables import table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, keeping only the columns declared in its schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), CORPUS_TABLES[table_name]
    )
