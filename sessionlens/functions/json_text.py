"""Parse JSON in string columns. Single quotes are accepted in place of double quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, lit, to_json, when, xxhash64

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_document(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless it is exactly one JSON value matching that schema.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    followed by a sentinel, and must parse as exactly two elements with the sentinel last. The sentinel is the hash
    of the text, so input that closes the array early cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')), "array<string>"
    )
    return when(F.slice(wrapped, 2, 2) == array(sentinel), from_json(text, data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed string of digits as an integer, returning null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a finite double, or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def variant_to_text(value: Column) -> Column:
    """Cast a variant to string. Strings are unchanged, numbers use their shortest form, objects and arrays are null."""
    return when(~to_json(value).substr(1, 1).isin("{", "["), value.try_cast("string"))
