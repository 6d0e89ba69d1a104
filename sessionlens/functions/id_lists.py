"""Parse and validate comma-separated id lists. A valid id consists solely of 1 to 18 digits."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, regexp_extract_all

_ENTRY_START = r"(?<![^,])"
_ID_ENTRY = r"\d{1,18}(?![^,])"


def parse_ids(text: Column) -> Column:
    """Parse the list into ``array<bigint>``, preserving order and duplicates. Invalid entries are ignored."""
    return regexp_extract_all(text, lit(_ENTRY_START + _ID_ENTRY), 0).cast(
        "array<bigint>"
    )


def has_id(text: Column) -> Column:
    """Return whether the list contains a valid id. Never null."""
    return text.isNotNull() & text.rlike(_ENTRY_START + _ID_ENTRY)


def has_invalid_entry(text: Column) -> Column:
    """Return whether the list contains a non-empty entry that is not a valid id. Never null."""
    return text.isNotNull() & text.rlike(f"{_ENTRY_START}(?!{_ID_ENTRY})[^,]")


def join_with_commas(values: Column) -> Column:
    """Join an array into a comma-separated string."""
    return array_join(values.cast("array<string>"), ",")
