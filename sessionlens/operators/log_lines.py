"""Parsing of delimited collector log lines, which contain twelve action fields and one unused field."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from sessionlens.functions.times import parse_day
from sessionlens.sources.delimited import NULL_TEXT, split_line, parse_fields
from sessionlens.sources.schemas import ACTION_SCHEMA

FIELD_COUNT = len(ACTION_SCHEMA) + 1

_OPTIONAL_ID_PATTERN = rf"\A({NULL_TEXT}|\d{{0,18}})\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` and the typed action columns, which are null unless the status is ``ok``.

    Invalid lines get the status of the first failed check: ``field_count``, ``bad_date`` or ``bad_number``.
    """
    fields = col("fields")
    id_fields = (
        get(fields, index)
        for index, dtype in enumerate(ACTION_SCHEMA.values())
        if dtype == "bigint"
    )
    status = (
        when(size(fields) != FIELD_COUNT, "field_count")
        .when(parse_day(get(fields, 0)).isNull(), "bad_date")
        .when(
            ~reduce(
                operator.and_,
                (field.rlike(_OPTIONAL_ID_PATTERN) for field in id_fields),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        lines.withColumn("fields", split_line(col("line")))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(is_valid, value)
                for name, value in parse_fields(fields, ACTION_SCHEMA).items()
            }
        )
        .drop("fields")
    )
