from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sessionlens.plans.reuse import materialize
from sessionlens.sources.folders import get_shared_root
from sessionlens.sources.schemas import INPUT_SCHEMAS
from sessionlens.sources.tables import (
    TableError,
    read_catalog_input,
    register_and_read_tables,
    publish_table,
    read_table,
)
from sessionlens.sources.versioned import VersionedTable
from tests.comparing import assert_rows_equal
from tests.rows import make_action, make_df

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_direct_and_catalog_reads_match_for_partitioned_table(spark, tmp_path):
    actions_df = make_df(
        spark, "user_visit_action", [make_action("a"), make_action("b", 86400)]
    )
    data_dir = str(tmp_path / "it's a folder")
    actions_df.write.partitionBy("date").parquet(
        f"{data_dir}/user_visit_action.parquet"
    )
    assert_rows_equal(read_table(spark, data_dir, "user_visit_action"), actions_df)
    assert_rows_equal(
        register_and_read_tables(spark, data_dir, "user_visit_action")[0], actions_df
    )


def test_narrow_catalog_types_are_widened(spark):
    make_df(
        spark, {**INPUT_SCHEMAS["dept"], "deptno": "int"}, [(1, "a", "b")]
    ).createOrReplaceGlobalTempView("dept")
    assert (
        dict(read_catalog_input(spark, "dept", "global_temp").dtypes)
        == INPUT_SCHEMAS["dept"]
    )


def test_publish_repoints_external_tables_only_and_preserves_files(spark, tmp_path):
    for name in ("old", "new"):
        make_df(spark, KEY_VALUE_SCHEMA, [(name, 1)]).write.parquet(
            str(tmp_path / name)
        )
        publish_table(spark, "moving_pairs", KEY_VALUE_SCHEMA, str(tmp_path / name))
    assert_rows_equal(spark.table("moving_pairs"), [("new", 1)])
    assert list((tmp_path / "old").glob("*.parquet"))

    make_df(spark, KEY_VALUE_SCHEMA, [("managed", 1)]).write.saveAsTable(
        "managed_pairs"
    )
    with pytest.raises(TableError, match="not an external table"):
        publish_table(spark, "managed_pairs", KEY_VALUE_SCHEMA, str(tmp_path / "new"))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], max_change_sets=3
        )

    def test_upsert_replaces_all_matching_rows_before_and_after_compaction(
        self, spark, table
    ):
        assert table.read().isEmpty()
        expected = []
        for version_number, keys in enumerate(
            [["a", "a", None], ["b"], ["a"], [None, "c"], [], ["c"], [None]]
        ):
            rows = [(key, version_number) for key in keys]
            table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows), version_number)
            expected = [row for row in expected if row[0] not in keys] + rows
            assert_rows_equal(table.read(), expected)
        assert [(version.number, version.level) for version in table.versions()] == [
            (2, 1),
            (5, 1),
            (6, 0),
        ]
        assert len(table.superseded_folders()) == 6

    def test_compaction_rewrites_only_rows_from_merged_versions(self, spark, tmp_path):
        table = VersionedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            part="length(key)",
            max_change_sets=2,
        )
        table.replace(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("bb", 0), (None, 0)]), 0
        )
        for version_number in range(1, 5):
            table.upsert(
                make_df(spark, KEY_VALUE_SCHEMA, [("bb", version_number)]),
                version_number,
            )

        _, compacted = table.versions()
        assert (
            compacted.level,
            [path.name for path in Path(compacted.folder).glob("part=*")],
        ) == (2, ["part=2"])
        assert_rows_equal(table.read(), [("a", 0), ("bb", 4), (None, 0)])
        matched_df = table.look_up(
            make_df(spark, KEY_VALUE_SCHEMA, [("bb", None), (None, None)])
        )
        assert_rows_equal(matched_df, [("bb", 4), (None, 0)])
        assert not any("part=1" in file_path for file_path in matched_df.inputFiles())

    def test_upserts_are_aggregated_exactly_once_before_and_after_compaction(
        self, spark, tmp_path
    ):
        table = VersionedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            "length(key)",
            2,
            fold={"value": F.sum},
        )
        expected = Counter()
        for version_number, keys in enumerate(
            [["a", "a", None], ["bb"], [], [None, "a"], ["a"]]
        ):
            for _ in range(2):
                table.upsert(
                    make_df(spark, KEY_VALUE_SCHEMA, [(key, 1) for key in keys]),
                    version_number,
                )
            expected.update(keys)
            assert_rows_equal(table.read(), list(expected.items()))
        assert [version.level for version in table.versions()] == [2, 0]
        assert_rows_equal(table.read([1]), [("a", 4)])

    def test_upsert_skips_existing_version(self, spark, table):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), 0)
        assert_rows_equal(table.read(), [("a", 1)])
