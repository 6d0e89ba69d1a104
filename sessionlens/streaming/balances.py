"""A streaming job that tracks account balances."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import ledger
from sessionlens.sources.schemas import Schema
from sessionlens.sources.versioned import VersionedTable
from sessionlens.streaming.base import StreamingJob

BALANCE_SCHEMA: Schema = {
    "org_no": "string",
    "hqckzh": "string",
    "balance": "double",
    "txn_date": "date",
    "txn_time": "int",
    "entries": "bigint",
}


class AccountBalances(StreamingJob):
    """Maintains each account's latest balance. A late-arriving entry is counted but never overwrites a newer one."""

    source = "ledger_entry"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.balances = VersionedTable(
            spark, f"{folder}/balances", BALANCE_SCHEMA, ledger.ACCOUNT_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return ledger.get_current_balances(ledger.get_valid_entries(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.balances.read()
