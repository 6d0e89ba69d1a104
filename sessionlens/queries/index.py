"""Registry for looking up the built-in queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from sessionlens.queries import (
    accounts,
    analysis,
    behaviour,
    catalogue,
    cohorts,
    estimates,
    guarantees,
    ledger,
    loading,
    models,
    sessions,
    staff,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    analysis,
    cohorts,
    sessions,
    catalogue,
    behaviour,
    loading,
    streams,
    estimates,
    models,
    guarantees,
    ledger,
    accounts,
    staff,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
