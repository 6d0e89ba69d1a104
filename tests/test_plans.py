from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, spark_partition_id

from sessionlens.plans.bloom import BloomFilter
from sessionlens.plans.iteration import NotConvergedError, iterate_until_converged
from sessionlens.plans.ordered import (
    number_in_blocks,
    number_rows,
    with_running_aggregate,
    top_per_group,
)
from sessionlens.plans.pairs import count_co_occurrences
from sessionlens.plans.reuse import materialize
from sessionlens.sources.folders import get_shared_root
from tests.comparing import assert_rows_equal
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def series(spark):
    rng = Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), time, rng.choice([None, *range(9)]))
        for time in range(-60, 200)
    ]
    return make_df(spark, {"key": "string", "time": "bigint", "value": "bigint"}, rows)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_running_aggregate_matches_window_function(series, combine, inclusive):
    window_args = {"keys": ["key"], "order": ["time"], "block": floor(col("time") / 7)}
    actual = with_running_aggregate(
        series, "total", combine, col("value"), inclusive=inclusive, **window_args
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    assert_rows_equal(
        actual, series.withColumn("total", combine("value").over(running_window))
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_row_number(series, keys):
    df = series.drop("time")
    order = [desc("value"), "key"]
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    assert_rows_equal(number_rows(df, order, keys), df.withColumn("position", position))


@pytest.mark.parametrize("rows_per_task", [0, 100, 1000])
def test_number_in_blocks_matches_row_number_for_any_split_threshold(
    series, rows_per_task
):
    position = row_number().over(Window.partitionBy("key").orderBy("time"))
    numbered = number_in_blocks(
        series, ["time"], ["key"], floor(col("time") / 7), rows_per_task
    )
    assert_rows_equal(numbered, series.withColumn("position", position))


def test_number_rows_spreads_identical_rows_across_partitions(spark):
    duplicates = spark.range(8000).selectExpr("'hot' AS key", "1 AS value")
    numbered = (
        number_rows(duplicates, ["value"], ["key"])
        .select("position", spark_partition_id())
        .collect()
    )
    assert sorted(position for position, _ in numbered) == list(range(1, 8001))
    assert max(Counter(partition_id for _, partition_id in numbered).values()) < 4000


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_per_group_is_exact_with_and_without_sharding(series, settings, threshold):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    order = [desc("value"), "time"]
    expected = series.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_rows_equal(
        top_per_group(series, ["key"], order, 5),
        [row for row in expected.collect() if row.position <= 5],
    )


@pytest.mark.parametrize("tile_size", [3, 256])
def test_co_occurrence_is_exact_for_any_tile_size(spark, tile_size):
    rng = Random(0)
    groups = [
        (sorted(rng.sample(range(-5, 40), size)), rng.randint(1, 3))
        for size in [1, 2, 2, 3, 4, 9, 45] * 2
    ]
    expected = Counter()
    for items, weight in groups:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    rows = [
        (group, item, weight)
        for group, (items, weight) in enumerate(groups)
        for item in items
    ]
    members = make_df(spark, dict.fromkeys(["group", "item", "weight"], "bigint"), rows)
    assert_rows_equal(
        count_co_occurrences(members, tile_size),
        [(*pair, count) for pair, count in expected.items()],
    )


@pytest.mark.parametrize(("max_blocks", "most_others"), [(1 << 19, 300), (1, 99_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most_others
):
    df = spark.range(100_000)
    bloom = BloomFilter(spark.range(0, 100_000, 100), ["id"], 1000, max_blocks)
    matched_ids = {row.id for row in bloom.probably_in(df).collect()}
    assert (
        matched_ids >= set(range(0, 100_000, 100))
        and len(matched_ids) <= 1000 + most_others
    )
    assert {row.id for row in bloom.surely_not_in(df).collect()} == set(
        range(100_000)
    ) - matched_ids
    with pytest.raises(TypeError):
        bloom.probably_in(df.selectExpr("CAST(id AS int) AS id"))


def test_iteration_converges_or_raises_at_max_steps(spark):
    def halve(state):
        return state.selectExpr("id DIV 2 AS id", "id > 0 AS changed")

    assert_rows_equal(iterate_until_converged(spark.range(3, 5), halve), [(0,), (0,)])
    with pytest.raises(NotConvergedError):
        iterate_until_converged(spark.range(3, 5), halve, max_steps=2)


def test_iteration_cleans_up_intermediate_tables(spark):
    scratch_root = Path(get_shared_root(spark).removeprefix("file:"), "sessionlens")
    table_counts = []

    def decrement(state):
        table_counts.append(len(list(scratch_root.glob("scratch-*"))))
        return materialize(state).selectExpr("id - 1 AS id", "id > 1 AS changed")

    assert_rows_equal(iterate_until_converged(spark.range(5, 6), decrement), [(0,)])
    assert [count - table_counts[0] for count in table_counts] == [0, 1, 1, 1, 1]
