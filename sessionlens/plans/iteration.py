"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from sessionlens.plans.reuse import materialize_measured, release, tracking_tables


class NotConvergedError(RuntimeError):
    """Raised when an iteration reaches its step limit without converging."""


def iterate_until_converged(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    max_steps: int | None = None,
) -> DataFrame:
    """Apply ``step_fn`` until no row has ``changed`` set, materializing the state after each step.

    Tables materialized by a step are released once the next state is written, so ``step_fn`` must not retain them.
    """
    previous_tables: list[DataFrame] = []
    for _ in count() if max_steps is None else range(max_steps):
        with tracking_tables() as step_tables:
            state, metrics = materialize_measured(
                step_fn(state), changed=count_if("changed")
            )
        release(*previous_tables, *step_tables[:-1])
        previous_tables = [state]
        if not metrics["changed"]:
            return state.drop("changed")
    raise NotConvergedError(f"The result was still changing after {max_steps} steps.")
