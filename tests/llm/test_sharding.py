import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlens.llm.shard_files import (
    Shards,
    folder_as_shards,
    read_shards,
    sorted_rows_as_shards,
)
from sessionlens.llm.sharding import plan_flows, reshard
from sessionlens.plans.reuse import release, tracking_tables
from tests.llm.corpus import make_documents_df, make_df, with_conflicting_columns

SHARDED_SCHEMA = {
    "doc_id": "int64",
    "text": "string",
    "shard": "int32",
    "slot": "int64",
}


def group_by_shard(df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50), max_size=8),
    st.lists(st.integers(0, 50), min_size=1, max_size=8),
)
def test_plan_flows_minimizes_total_and_cross_zone_bytes_moved(sizes, capacities):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)

    flows = plan_flows(dict(enumerate(sizes)), capacities, lambda shard: shard % 3)

    def sum_flows(predicate) -> int:
        return sum(num_bytes for edge, num_bytes in flows.items() if predicate(*edge))

    assert [
        sum_flows(lambda source, _: source == shard) for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum_flows(lambda _, target: target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    assert sum_flows(lambda source, target: source != target) == sum(sizes) - sum(
        map(min, sizes, capacities)
    )
    excess_bytes = sum(
        max(sum(sizes[zone::3]) - sum(capacities[zone::3]), 0) for zone in range(3)
    )
    assert sum_flows(lambda source, target: source % 3 != target % 3) == excess_bytes


def test_plan_flows_raises_on_insufficient_capacity():
    with pytest.raises(ValueError, match="must hold 10 bytes"):
        plan_flows({0: 10}, [4, 5])


def test_reshard_rewrites_only_changed_shards(spark, tmp_path):
    input_dir = tmp_path / "old 100%"
    input_dir.mkdir()
    for shard, row_count in enumerate([10, 14, 6, 3]):
        rows = [
            {"doc_id": 100 * shard + slot, "text": "x" * 84, "slot": "other"}
            for slot in range(row_count)
        ]
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"[{shard}].parquet")

    result = reshard(
        folder_as_shards(spark, str(input_dir)),
        [1000, 1000, 1300],
        str(tmp_path / "new"),
    )

    assert (result.moved_bytes, result.rewritten) == (700, [1, 2])
    assert sorted(path.name for path in tmp_path.glob("new/shards/shard=*")) == [
        "shard=1",
        "shard=2",
    ]
    assert {
        shard: [row.doc_id for row in rows]
        for shard, rows in group_by_shard(result.rows).items()
    } == {
        0: [*range(10)],
        1: [*range(100, 110)],
        2: [*range(110, 114), *range(200, 206), *range(300, 303)],
    }
    rerun_result = reshard(
        read_shards(spark.newSession(), str(tmp_path / "new")),
        [1000, 1000, 1300],
        str(tmp_path / "same"),
    )
    assert rerun_result.rewritten == [] and group_by_shard(
        rerun_result.rows
    ) == group_by_shard(result.rows)


def test_reshard_assigns_rows_by_midpoint_byte_offset(spark, tmp_path):
    rng = random.Random(1)
    positions = [
        (shard, slot) for shard in range(6) for slot in range(rng.randint(1, 90))
    ]
    rows = [
        (doc_id, "x" * rng.randint(0, 60), *position)
        for doc_id, position in enumerate(positions)
    ]
    sizes = {
        shard: sum(len(row[1]) + 16 for row in rows if row[2] == shard)
        for shard in range(6)
    }
    capacities = [sum(sizes.values()) // divisor for divisor in (9, 2, 30, 2)]
    # Map each byte of each source shard to its target shard. Bytes that do not move come first.
    byte_targets = defaultdict(list)
    expected = defaultdict(list)
    for (source, target), num_bytes in sorted(
        plan_flows(sizes, capacities).items(),
        key=lambda flow: (len(set(flow[0])), flow),
    ):
        byte_targets[source] += [target] * num_bytes
    for doc_id, text, shard, _ in rows:
        expected[byte_targets[shard][(len(text) + 16) // 2]].append(doc_id)
        del byte_targets[shard][: len(text) + 16]

    result = reshard(
        Shards(make_df(spark, SHARDED_SCHEMA, rows), {}),
        capacities,
        str(tmp_path / "new"),
    )

    assert {
        shard: [row.doc_id for row in rows]
        for shard, rows in group_by_shard(result.rows).items()
    } == expected


def test_reshard_writes_unchanged_shards_stored_only_in_scratch_tables(spark, tmp_path):
    balanced_df = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "'same' AS text")
    with tracking_tables() as scratch_tables:
        assert (
            reshard(
                sorted_rows_as_shards(balanced_df, 4), 4, str(tmp_path / "new")
            ).moved_bytes
            == 0
        )
    release(*scratch_tables)

    reloaded_df = read_shards(spark.newSession(), str(tmp_path / "new")).rows
    assert sorted(reloaded_df.collect()) == [
        (i, "same", i, i // 100, i % 100) for i in range(400)
    ]
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))


def test_reshard_balances_files_and_preserves_edge_case_rows(spark, tmp_path):
    rng = random.Random(4)
    rows = [(doc_id, "é" * rng.randint(0, 100)) for doc_id in range(1500)]
    rows += [(None, None), (None, ""), *[(7, "same")] * 700]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "origin", "target", "rows"
    )
    with_conflicting_columns(corpus_df, "shard", "slot").repartition(3).write.parquet(
        str(tmp_path / "old")
    )

    result = reshard(
        folder_as_shards(spark, str(tmp_path / "old")), 7, str(tmp_path / "new")
    )

    shards = group_by_shard(result.rows)
    sizes = [
        sum(len((row.text or "").encode()) + 16 for row in shards[shard])
        for shard in range(7)
    ]
    assert max(sizes) - min(sizes) <= 2 * 216
    assert result.rows.columns == [*corpus_df.columns, "shard", "slot"]
    assert Counter(row[:-2] for rows in shards.values() for row in rows) == Counter(
        map(tuple, corpus_df.collect())
    )


def test_filtered_rows_get_contiguous_slots_and_long_text_is_not_split(spark, tmp_path):
    rows = [(doc_id, "x" * (2_000_000 if doc_id == 4 else 1)) for doc_id in range(10)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "old"))
    filtered_df = spark.read.parquet(str(tmp_path / "old")).filter("doc_id % 2 = 0")

    shards = group_by_shard(
        reshard(sorted_rows_as_shards(filtered_df, 4), 4, str(tmp_path / "new")).rows
    )

    assert sorted(row[:2] for rows in shards.values() for row in rows) == rows[::2]


def test_empty_input_produces_no_shards(spark, tmp_path):
    result = reshard(
        sorted_rows_as_shards(make_documents_df(spark, []), 4), 4, str(tmp_path / "new")
    )
    assert (result.rows.collect(), result.transfers) == ([], [])
