"""Account queries: wide-column cells, version history and per-account bank warehouse results."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.bank_warehouse import BankTables, BankWarehouse
from sessionlens.jobs.cell_store import CellStore, export_cells, read_export
from sessionlens.jobs.region_load import RegionLoad
from sessionlens.operators import companies
from sessionlens.operators.accounts import build_version_history
from sessionlens.operators.cells import to_cells
from sessionlens.queries import shared_sql as sql
from sessionlens.queries.guarantees import GUARANTEE_CYCLE_JOB_SQL
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.schemas import ACCOUNT_SCHEMA
from sessionlens.sources.tables import (
    register_and_read_tables,
    get_or_create_database,
    read_table,
    write_table,
)

# Start keys of the target table's regions.
SPLIT_KEYS = ("0", "021", "1", "15", "3", "5", "55", "8")

_CELLS = f"""
reverse(id::VARCHAR) AS row_key, 'cf1' AS family, unnest({list(ACCOUNT_SCHEMA)}) AS qualifier,
unnest([{", ".join(f"coalesce({name}::VARCHAR, '')" for name in ACCOUNT_SCHEMA)}]) AS value"""


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six columns of the account table through the catalog."""
    (accounts,) = register_and_read_tables(spark, data_dir, "account_wide")
    return accounts


SCAN_CATALOG_TABLE_SQL = f"SELECT {', '.join(ACCOUNT_SCHEMA)} FROM account_wide"


def wide_column_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot accounts into one string cell per account and column, using the reversed id as the row key."""
    return to_cells(read_table(spark, data_dir, "account_wide"))


WIDE_COLUMN_CELLS_SQL = f"SELECT {_CELLS} FROM account_wide"


def account_cell_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_keys: Sequence[str] = (),
) -> DataFrame:
    """Export the account table as globally sorted cell files and return the cells with their positions."""
    export_path = f"{output_dir or new_shared_path(spark, 'cell-export')}/account_cells"
    export_cells(scan_catalog_table(spark, data_dir), export_path, split_keys)
    return read_export(spark, export_path)


ACCOUNT_CELL_EXPORT_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, qualifier) AS position, * FROM ({WIDE_COLUMN_CELLS_SQL})
"""


def cell_region_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_keys: Sequence[str] = SPLIT_KEYS,
) -> DataFrame:
    """Export account cells, bulk load them into the target table's regions and return the per-region manifest."""
    base_path = output_dir or new_shared_path(spark, "region-load")
    export_cells(scan_catalog_table(spark, data_dir), f"{base_path}/account_cells")
    loader = RegionLoad(spark, f"{base_path}/regions")
    loader.deliver(f"{base_path}/account_cells", split_keys)
    return loader.manifest().drop("files")


def company_master_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge account holders and guarantee network companies into a master table and return the record mapping."""
    base_path = output_dir or new_shared_path(spark, "company-master")
    master = companies.merge_companies(
        *(
            read_table(spark, data_dir, name)
            for name in ("account_wide", "guarantee_edge")
        )
    )
    master_records = write_table(master.companies, f"{base_path}/companies")
    mapping = write_table(master.mapping, f"{base_path}/company_records")
    return mapping.join(master_records, companies.MASTER_KEY).select(
        *mapping.columns, "records", "company_name"
    )


COMPANY_MASTER_JOB_SQL = """
WITH RECURSIVE mentions AS (
    SELECT DISTINCT (source = 'account', record_id) AS record, source, record_id, nullif(code, '') AS code,
           nullif(translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM (SELECT 'account' AS source, id AS record_id, zhmc AS name, unified_code AS code FROM account_wide
          UNION ALL SELECT 'guarantee', unnest([src_code, dst_code]), unnest([src_name, dst_name]), NULL
          FROM guarantee_edge)
    WHERE record_id IS NOT NULL),
records AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY record) AS number FROM mentions),
matches AS (
    SELECT a.number, b.number AS other FROM records a JOIN records b USING (name)
    UNION SELECT a.number, b.number FROM records a JOIN records b USING (code)),
reached(origin, number) AS (
    SELECT number, number FROM records
    UNION SELECT origin, other FROM reached JOIN matches USING (number) WHERE other > origin),
members AS (FROM records JOIN (SELECT number, min(origin) AS company FROM reached GROUP BY number) USING (number)),
masters AS (
    SELECT company, arg_min(source, number) AS master_source, arg_min(record_id, number) AS master_id,
           count(DISTINCT number) AS records, first(name ORDER BY uses DESC, name) AS company_name
    FROM (SELECT *, count(name) OVER (PARTITION BY company, name) AS uses FROM members) GROUP BY company)
SELECT DISTINCT source, record_id, master_source, master_id, records, company_name
FROM members JOIN masters USING (company)
"""


def account_cell_upsert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the account table as cells and upsert the change feed, keeping each account's latest version."""
    store = CellStore(
        spark, f"{output_dir or new_shared_path(spark, 'cell-store')}/cell_store"
    )
    store.initialize(read_table(spark, data_dir, "account_wide"))
    store.apply(read_table(spark, data_dir, "account_delta"))
    return store.read()


ACCOUNT_CELL_UPSERT_JOB_SQL = f"""
WITH winners AS (
    FROM account_delta QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT {_CELLS}, change_id
FROM (FROM winners WHERE NOT is_deleted UNION ALL BY NAME FROM account_wide ANTI JOIN winners USING (id))
"""


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity interval (SCD Type 2)."""
    return build_version_history(
        read_table(spark, data_dir, "account_wide"),
        read_table(spark, data_dir, "account_delta"),
    )


ACCOUNT_VERSION_HISTORY_SQL = f"""
SELECT {", ".join(ACCOUNT_SCHEMA)}, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
FROM (FROM account_wide UNION BY NAME FROM account_delta)
QUALIFY is_deleted IS NOT TRUE AND (valid_from = valid_to) IS NOT TRUE
"""


def bank_warehouse_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run cell export, ledger ordering and guarantee cycle detection on catalog tables, and report per account."""
    table_names = astuple(BankTables())
    database = get_or_create_database(spark, data_dir)
    register_and_read_tables(spark, data_dir, *table_names)
    inputs = BankTables(*(f"{database}.{name}" for name in table_names))
    warehouse = BankWarehouse(
        spark, output_dir or new_shared_path(spark, "bank"), database, inputs
    )
    warehouse.run()
    return warehouse.report()


BANK_WAREHOUSE_JOB_SQL = f"""
WITH {sql.ENTRIES_CTE},
names AS (SELECT src_name AS zhmc, src_code AS src_id FROM guarantee_edge
          UNION SELECT dst_name, dst_code FROM guarantee_edge),
holders AS (
    SELECT zhmc, min(cycle_id) AS cycle_id FROM names JOIN ({GUARANTEE_CYCLE_JOB_SQL}) USING (src_id) GROUP BY zhmc)
SELECT id, reverse(id::VARCHAR) AS row_key,
       {len(ACCOUNT_SCHEMA)} * (row_number() OVER (ORDER BY reverse(id::VARCHAR)) - 1) + 1 AS first_cell,
       coalesce(balances.entries, 0) AS entries, balance, cycle_id
FROM account_wide LEFT JOIN balances USING (org_no, hqckzh) LEFT JOIN holders USING (zhmc)
"""
