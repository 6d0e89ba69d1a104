"""Session-level split into training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql.functions import substring

# Session ids are random hex strings, so these suffixes hold out 25% of sessions.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")


def is_held_out() -> Column:
    return substring("session_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
