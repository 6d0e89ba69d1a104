import pyarrow.parquet as pq
import pytest

from sessionlens.jobs.cell_store import CellStore, export_cells, read_export
from sessionlens.operators.cells import to_cells
from tests.comparing import assert_rows_equal
from tests.rows import timestamp_at, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def accounts(spark, ids):
    return make_df(
        spark,
        "account_wide",
        [{"id": account_id, "zhmc": "first"} for account_id in ids],
    )


def make_account_change(change_id, second, account_id, name=None):
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(second),
        "is_deleted": name is None,
        "id": account_id,
        "zhmc": name,
    }


def keys_in_file_order(directory):
    """Return the (row key, qualifier) pairs in file order, asserting that no row key spans multiple files."""
    cells_by_file = [
        pq.read_table(path).to_pydict() for path in sorted(directory.glob("*.parquet"))
    ]
    row_keys = [key for cells in cells_by_file for key in set(cells["row_key"])]
    assert len(cells_by_file) > 1 and len(row_keys) == len(set(row_keys))
    return [
        key
        for cells in cells_by_file
        for key in zip(cells["row_key"], cells["qualifier"])
    ]


def test_to_cells_emits_one_string_cell_per_column(spark):
    cells = to_cells(make_df(spark, {"id": "bigint", "name": "string"}, [(120, None)]))
    assert_rows_equal(cells, [("021", "cf1", "id", "120"), ("021", "cf1", "name", "")])


def test_export_is_globally_sorted_and_overwritten_on_rerun(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": 7})
    export_dir = tmp_path / "cells"
    export_cells(accounts(spark, [5000]), str(export_dir))
    export_cells(accounts(spark, range(300)), str(export_dir))

    keys = keys_in_file_order(export_dir)
    assert len(keys) == 1800 and keys == sorted(keys)
    positions = read_export(spark, str(export_dir)).select(
        "position", "row_key", "qualifier"
    )
    assert_rows_equal(
        positions, [(position, *key) for position, key in enumerate(keys, 1)]
    )


class TestCellStore:
    NEWER = [
        make_account_change(1, 9, 1),
        make_account_change(2, 9, 2, "renamed"),
        make_account_change(7, 5, 3, "tie winner"),
        make_account_change(4, 9, 777),
    ]
    OLDER = [
        make_account_change(5, 0, 1, "revived"),
        make_account_change(6, 0, 2),
        make_account_change(3, 5, 3, "tie loser"),
        make_account_change(8, 0, 99, "new"),
    ]

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = CellStore(spark, str(tmp_path))
        store.initialize(accounts(spark, range(1, 5)))
        return store

    @pytest.mark.parametrize("feeds", [[NEWER + OLDER], [NEWER, OLDER], [OLDER, NEWER]])
    def test_keeps_latest_change_regardless_of_arrival_order(
        self, spark, tmp_path, store, feeds
    ):
        for changes in feeds:
            store.apply(make_df(spark, "account_delta", changes))
        assert (
            store.apply(make_df(spark, "account_delta", self.NEWER + self.OLDER)) == 0
        )

        names = (
            store.read()
            .filter("qualifier = 'zhmc'")
            .select("row_key", "value", "change_id")
        )
        assert_rows_equal(
            names,
            [
                ("2", "renamed", 2),
                ("3", "tie winner", 7),
                ("4", "first", None),
                ("99", "new", 8),
            ],
        )
        keys = keys_in_file_order(max(tmp_path.iterdir()))
        assert keys == sorted(keys)

    def test_uncommitted_merge_leaves_store_unchanged(self, spark, tmp_path, store):
        before = store.read().collect()
        changes = make_df(spark, "account_delta", self.NEWER)
        store.apply(changes)
        after = store.read().collect()
        (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
        assert_rows_equal(store.read(), before)
        store.apply(changes)
        assert_rows_equal(store.read(), after)
