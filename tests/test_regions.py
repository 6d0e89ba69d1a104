from bisect import bisect_right
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from sessionlens.jobs import region_load
from sessionlens.jobs.cell_store import export_cells, read_export, write_regions
from sessionlens.jobs.region_load import LoadError, RegionLoad
from sessionlens.operators.cells import CELL_SCHEMA, region_index
from sessionlens.queries.accounts import (
    SPLIT_KEYS,
    WIDE_COLUMN_CELLS_SQL,
    cell_region_load_job,
)
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

CELLS = [
    (str(key), "cf1", qualifier, "茶" * (key % 3))
    for key in range(200)
    for qualifier in "ba"
]


def reference_region(key, split_keys):
    return bisect_right(sorted(map(str.encode, split_keys)), key.encode())


def reference_manifest(cells, split_keys):
    for region, bounds in enumerate(zip([None, *split_keys], [*split_keys, None])):
        region_cells = [
            cell for cell in cells if reference_region(cell[0], split_keys) == region
        ]
        keys = sorted({cell[0] for cell in region_cells})
        size_and_checksum = sum(len(cell[3].encode()) for cell in region_cells), sum(
            crc32("\x01".join(cell).encode()) for cell in region_cells
        )
        yield region, *bounds, len(keys), min(keys, default=None), max(
            keys, default=None
        ), len(region_cells), *size_and_checksum


def assert_sorted_files_within_regions(files, split_keys):
    seen = []
    for path in files:
        cells = pq.read_table(path, columns=["row_key", "qualifier"]).to_pydict()
        assert {
            f"region={reference_region(key, split_keys)}" for key in cells["row_key"]
        } == {path.split("/")[-2]}
        assert not seen or seen[-1][0] < cells["row_key"][0]
        seen += zip(*cells.values())
    assert seen and seen == sorted(seen)


@pytest.fixture
def cell_folder(spark, tmp_path):
    """Write unsorted cells to Parquet, with row keys split across files, and return the directory."""
    make_df(spark, CELL_SCHEMA, CELLS).repartition(5).write.parquet(
        str(tmp_path / "cells")
    )
    return str(tmp_path / "cells")


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 9])
def test_region_index_uses_byte_order_and_inclusive_start_keys(spark, count):
    keys = ["2", "10", "1", "\U0001f600", "Ａ", "a", "021", "é", "B", "", "3"]
    regions = make_df(spark, {"row_key": "string"}, zip(keys)).select(
        "row_key", region_index(keys[:count])
    )
    assert_rows_equal(
        regions, [(key, reference_region(key, keys[:count])) for key in keys]
    )


@pytest.mark.parametrize("split_keys", [["1", "1"], [""], [5]])
def test_rejects_invalid_split_keys(spark, split_keys):
    with pytest.raises(ValueError, match="Split keys"):
        region_index(split_keys)


def test_export_partitioned_by_region_preserves_positions(spark, tmp_path):
    accounts = make_df(
        spark, "account_wide", [{"id": account_id} for account_id in range(300)]
    )
    export_cells(accounts, str(tmp_path / "plain"))
    export_cells(accounts, str(tmp_path / "cut"), SPLIT_KEYS)

    assert_sorted_files_within_regions(
        sorted(map(str, tmp_path.glob("cut/*/*.parquet"))), SPLIT_KEYS
    )
    assert_rows_equal(
        read_export(spark, str(tmp_path / "cut")),
        read_export(spark, str(tmp_path / "plain")),
    )


def test_manifest_lists_files_from_latest_load(spark, tmp_path, cell_folder):
    loader = RegionLoad(spark, str(tmp_path / "table"))
    split_keys = ["0", "15", "150", "9"]
    loader.deliver(cell_folder, ["5"])
    loader.deliver(cell_folder, split_keys)

    manifest = sorted(loader.manifest().collect())
    assert_rows_equal(
        [row[:-1] for row in manifest], reference_manifest(CELLS, split_keys)
    )
    files = [path for row in manifest for path in row.files]
    assert_sorted_files_within_regions(files, split_keys)
    assert_rows_equal(spark.read.parquet(*files), CELLS)
    assert (
        manifest[0].files == []
        and len(manifest[3].files) > 1
        and len(loader.superseded_folders()) == 1
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda cells: cells.filter("row_key <> '7'"),
        lambda cells: cells.replace("7", "8", "row_key"),
    ],
    ids=["lost", "one in place of another"],
)
def test_corrupted_load_is_not_published(
    spark, tmp_path, cell_folder, monkeypatch, damage
):
    loader = RegionLoad(spark, str(tmp_path / "table"))
    loader.deliver(cell_folder, [])
    monkeypatch.setattr(
        region_load,
        "write_regions",
        lambda cells, *args: write_regions(damage(cells), *args),
    )
    with pytest.raises(LoadError):
        loader.deliver(cell_folder, ["5"])
    assert_rows_equal(loader.manifest().drop("files"), reference_manifest(CELLS, []))


def test_export_with_duplicate_cell_is_not_published(spark, tmp_path, cell_folder):
    make_df(spark, CELL_SCHEMA, CELLS[:1]).write.mode("append").parquet(cell_folder)
    with pytest.raises(LoadError):
        RegionLoad(spark, str(tmp_path / "table")).deliver(cell_folder, ["5"])


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_loads_accounts_into_nine_regions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells = connect_duckdb(data_dir).sql(WIDE_COLUMN_CELLS_SQL).fetchall()
    assert_rows_equal(
        cell_region_load_job(spark, data_dir), reference_manifest(cells, SPLIT_KEYS)
    )
