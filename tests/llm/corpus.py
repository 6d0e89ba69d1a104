"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema({"doc_id": "int64", "text": "string", "source": "string"})
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "te",
    "vi",
    "wo",
    "zu",
]
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "lot",
    "position",
    "fingerprint",
    "seed",
    "path",
    "offset",
    "a.b",
    "c d",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def make_df(
    spark: SparkSession, schema: pa.Schema | dict[str, str], rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def split(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
