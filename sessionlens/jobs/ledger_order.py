"""Order ledger entries within each account and quarantine the invalid ones."""

from pyspark.sql import DataFrame

from sessionlens.operators import ledger
from sessionlens.plans.heavy_keys import HeavyKeys
from sessionlens.plans.ordered import ROWS_PER_TASK
from sessionlens.sources.tables import write_table


def order_ledger(
    entries: DataFrame, rejected_folder: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Write rejected entries to ``rejected_folder`` and return the valid ones with their per-account positions.

    The scan for rejected entries also builds a sketch to detect accounts with more than ``rows_per_task`` entries.
    A second scan counts the rows in each chunk of those skewed accounts, if any, and the last assigns the positions.
    """
    heavy_keys = HeavyKeys(ledger.ACCOUNT_KEY, rows_per_task)
    write_table(ledger.unusable_entries(heavy_keys.watch(entries)), rejected_folder)
    return ledger.with_account_position(
        ledger.get_valid_entries(entries), heavy_keys.is_heavy()
    )
