"""Encode and decode text in any JVM charset that, like ASCII, encodes a newline as the single byte 0x0A."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    contains,
    decode,
    encode,
    lit,
    try_validate_utf8,
    when,
)

UTF_8 = "UTF-8"

# Without these configs, Spark supports only a few charsets and fails the job on the first malformed byte.
_LEGACY_CHARSET_CONFIGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)
_CONFIG_LOCK = threading.Lock()


def with_decoded(
    df: DataFrame, binary_col: str, text_col: str, charset: str
) -> DataFrame:
    """Decode ``binary_col`` into ``text_col``, which is null where the bytes are invalid in the charset."""
    if charset == UTF_8:
        return df.withColumn(
            text_col, try_validate_utf8(col(binary_col).cast("string"))
        )
    with _allow_legacy_charsets(df.sparkSession, charset):
        decoded = decode(binary_col, charset)
        # A replacement character indicates a malformed byte, unless the input actually encodes U+FFFD.
        is_valid = ~contains(text_col, lit("\ufffd")) | (
            encode(text_col, charset) == col(binary_col)
        )
        return df.withColumn(text_col, decoded).withColumn(
            text_col, when(is_valid, col(text_col))
        )


def with_encoded(
    df: DataFrame,
    text_col: str,
    binary_col: str,
    charset: str,
    replace_unmappable: bool = False,
) -> DataFrame:
    """Encode ``text_col`` into ``binary_col``.

    The result is null if a character is unmappable. With ``replace_unmappable``, such characters become ``?`` instead.
    """
    if charset == UTF_8:
        return df.withColumn(binary_col, col(text_col).cast("binary"))
    with _allow_legacy_charsets(df.sparkSession, charset):
        is_valid = lit(replace_unmappable) | (
            decode(binary_col, charset) == col(text_col)
        )
        return df.withColumn(binary_col, encode(text_col, charset)).withColumn(
            binary_col, when(is_valid, col(binary_col))
        )


@contextmanager
def _allow_legacy_charsets(spark: SparkSession, charset: str) -> Iterator[None]:
    """Temporarily enable the legacy configs. Expressions capture them at analysis time, so restoring them is safe."""
    try:
        if "\n".encode(charset) != b"\n":
            raise ValueError(f"{charset} does not end its lines with a single byte.")
    except LookupError as error:
        raise ValueError(f"{charset} is not a known charset.") from error
    with _CONFIG_LOCK:
        original_conf = {name: spark.conf.get(name) for name in _LEGACY_CHARSET_CONFIGS}
        try:
            for name in _LEGACY_CHARSET_CONFIGS:
                spark.conf.set(name, True)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)
