"""Three batch jobs on the bank's warehouse tables: cell export, ledger ordering and guarantee cycle detection."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from sessionlens.jobs.cell_store import export_cells, read_export
from sessionlens.jobs.ledger_order import order_ledger
from sessionlens.operators import guarantees, ledger
from sessionlens.plans.parallel import in_parallel
from sessionlens.plans.reuse import materialize
from sessionlens.sources.schemas import INPUT_SCHEMAS
from sessionlens.sources.tables import read_catalog_table, publish_table, write_table

PARTS = ("cells", "ledger", "cycles")


@dataclass(frozen=True)
class BankTables:
    """Catalog names of the input tables."""

    accounts: str = "account_wide"
    ledger: str = "ledger_entry"
    guarantees: str = "guarantee_edge"


@dataclass(frozen=True)
class BankWarehouse:
    """Writes job results under ``folder`` and publishes all except the cell files as tables in ``database``."""

    spark: SparkSession
    folder: str
    database: str
    inputs: BankTables = BankTables()

    def run(self, parts: Collection[str] = PARTS) -> None:
        """Overwrite the selected jobs' results. A missing table or column raises ``TableError`` before any write."""
        steps = {
            "cells": self._export_cells,
            "ledger": self._order_ledger,
            "cycles": self._find_cycles,
        }
        input_dfs = {part: self._input(part) for part in parts}
        in_parallel(self.spark, lambda part: steps[part](input_dfs[part]), input_dfs)

    def report(self) -> DataFrame:
        """Summarize the output per account id: first cell position, entry count, balance and the holder's cycle."""
        account_id = expr("bigint(max(value) FILTER (WHERE qualifier = 'id')) AS id")
        cells = (
            read_export(self.spark, self._cell_folder)
            .groupBy("row_key")
            .agg(account_id, F.min("position").alias("first_cell"))
        )
        balances = (
            self._result("ledger_sequence")
            .groupBy(*ledger.ACCOUNT_KEY)
            .agg(
                count("*").alias("entries"), max_by("zhye", "position").alias("balance")
            )
        )
        cycles = (
            self._result("guarantee_cycles")
            .groupBy("src_id")
            .agg(F.min("cycle_id").alias("cycle_id"))
        )
        holder_cycles = (
            self._input("cycles")
            .selectExpr(
                "stack(2, src_name, src_code, dst_name, dst_code) AS (zhmc, src_id)"
            )
            .distinct()
            .join(cycles, "src_id")
            .groupBy("zhmc")
            .agg(F.min("cycle_id").alias("cycle_id"))
        )
        # Materialize so that Spark can split skewed joins when many ids share an account or a holder.
        return (
            self._input("cells")
            .join(cells, "id")
            .join(materialize(balances), ledger.ACCOUNT_KEY, "left")
            .join(materialize(holder_cycles), "zhmc", "left")
            .selectExpr(
                "id",
                "row_key",
                "first_cell",
                "coalesce(entries, 0) AS entries",
                "balance",
                "cycle_id",
            )
        )

    @property
    def _cell_folder(self) -> str:
        return f"{self.folder}/account_cells"

    def _input(self, part: str) -> DataFrame:
        table, schema_name = {
            "cells": (self.inputs.accounts, "account_wide"),
            "ledger": (self.inputs.ledger, "ledger_entry"),
            "cycles": (self.inputs.guarantees, "guarantee_edge"),
        }[part]
        return read_catalog_table(self.spark, table, INPUT_SCHEMAS[schema_name])

    def _export_cells(self, accounts: DataFrame) -> None:
        export_cells(accounts, self._cell_folder)

    def _order_ledger(self, entries: DataFrame) -> None:
        rejected_folder = f"{self.folder}/unusable_entries"
        self._publish(order_ledger(entries, rejected_folder), "ledger_sequence")
        schema = {**INPUT_SCHEMAS["ledger_entry"], "reason": "string"}
        publish_table(
            self.spark, f"{self.database}.unusable_entries", schema, rejected_folder
        )

    def _find_cycles(self, df: DataFrame) -> None:
        self._publish(
            guarantees.find_cycle_edges(guarantees.to_edges(df)), "guarantee_cycles"
        )

    def _publish(self, df: DataFrame, name: str) -> None:
        write_table(df, f"{self.folder}/{name}")
        publish_table(
            self.spark,
            f"{self.database}.{name}",
            dict(df.dtypes),
            f"{self.folder}/{name}",
        )

    def _result(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")
