"""Mix sources into a single training order with time-varying mixture weights.

Training runs from time 0 to time 1. Each source has a piecewise linear weight schedule, defined by (time, weight)
knots. The total area under the schedule determines how many words the source contributes, and the area up to a given
time determines how many are consumed by then. Each source's documents are shuffled with a fixed seed. Inverting the
cumulative demand at a document's word offset in that order gives its position, the time at which it is read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from sessionlens.llm.columns import let, prefix_sums, shuffle_partitions, word_count
from sessionlens.plans.reuse import materialize

Knots = Sequence[tuple[float, float]]

_TRAINING_ORDER = ("position", "source", "offset")
# Approximate number of output range partitions that each section of a shuffled source maps to.
_RANGES_PER_SECTION = 16


@dataclass(frozen=True)
class Budget:
    """Sampling budget: ``volume`` times the corpus word count, using each document at most ``max_epochs`` times."""

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "The volume must not be negative, and max_epochs must be at least 1."
            )


def schedule(knots: Knots) -> Column:
    """Build a schedule table's ``knots`` value from (time, weight) pairs. Equal times define a step change."""
    times = [time for time, _ in knots]
    if (
        len(knots) < 2
        or times != sorted(times)
        or times[0] < 0
        or times[-1] > 1
        or min(w for _, w in knots) < 0
    ):
        raise ValueError(
            "A schedule needs two or more knots, times that rise within 0 to 1, and no negative weight."
        )
    return array(
        *(
            struct(lit(float(t)).alias("time"), lit(float(w)).alias("weight"))
            for t, w in knots
        )
    )


def round_robin_schedules(
    documents: DataFrame, templates: Sequence[Knots]
) -> DataFrame:
    """Build a schedule table by assigning ``templates`` round-robin to the sources in code point order, nulls last."""
    template_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(templates)
    return (
        documents.select("source")
        .distinct()
        .withColumn("knots", array(*map(schedule, templates))[template_index])
    )


def mix(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return the documents in training order with all columns, once per position from ``assign_positions``.

    The samples are first range-partitioned without their text. Each partition covers a contiguous run of shuffle keys
    (``lot``) from each source, so the text is shuffled only once, directly to its target partitions. Its position is
    then recomputed from the run's starting offset.
    """
    num_partitions = shuffle_partitions(documents)
    section_key = _queue_partition_key(1 + num_partitions // _RANGES_PER_SECTION).alias(
        "section"
    )
    positioned, demand = _place(documents, schedules, budget)
    positioned = materialize(
        positioned.withColumn(
            "lot_offset", F.min("offset").over(Window.partitionBy("stretch", "lot"))
        )
    )
    bounds = (
        expr(f"{agg}({name}) AS {agg}_{name}")
        for name in ("lot", "offset")
        for agg in ("min", "max")
    )
    runs = materialize(
        _explode_positions(positioned)
        .repartitionByRange(num_partitions, *_TRAINING_ORDER)
        .withColumn("range", spark_partition_id())
        .groupBy(section_key, "epoch", "range")
        .agg(
            struct(
                "epoch", "range", F.min("lot_offset").alias("words_before"), *bounds
            ).alias("run")
        )
        .groupBy("section")
        .agg(collect_list("run").alias("runs"))
    )

    # Duplicate rows share a shuffle key. If they span a partition boundary, each partition receives all of them
    # and filters to its own offset range.
    extra_columns = [
        struct("*").alias("row"),
        monotonically_increasing_id().alias("tie"),
    ]
    run_window = Window.partitionBy("range", "section", "epoch").orderBy(
        "lot", "doc_id", "tie"
    )
    matching_runs = F.filter(
        "runs", lambda run: col("lot").between(run["min_lot"], run["max_lot"])
    )
    return (
        _with_size_and_shuffle_key(documents, budget, extra_columns)
        .withColumn("section", section_key)
        .join(runs, "section")
        .join(demand, expr("source <=> demanded"))
        .select("*", inline(matching_runs))
        .repartitionById(num_partitions, "range")
        .withColumn(
            "offset", col("words_before") + F.sum("size").over(run_window) - col("size")
        )
        .filter("size > 0 AND offset BETWEEN min_offset AND max_offset")
        .withColumn("position", _time_at_word_offset(_midpoint_offset(col("epoch"))))
        .sortWithinPartitions(*_TRAINING_ORDER)
        .select("row.*")
    )


def assign_positions(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Compute each row's ``size`` in words, its ``offset`` in its shuffled source and its training ``positions``.

    ``schedules`` holds the ``knots`` for each ``source`` and is deduplicated by source, keeping the knots that sort
    first. The result also includes ``doc_id``, ``source``, ``source_size`` and the source's ``target``. All other
    input columns are dropped.

    Documents are never split, so a source misses its target by at most half a document. Null or blank texts and
    sources without a schedule are never sampled. A null source is treated as a regular source, and rows with null
    or duplicate ids are treated as separate documents. Empty input returns an empty result. The result does not
    depend on the partitioning.
    """
    positioned, _ = _place(documents, schedules, budget)
    return positioned.drop("stretch", "lot")


def in_training_order(positioned: DataFrame) -> DataFrame:
    """Return one row per sample, with its ``epoch`` and ``position``, range-partitioned and sorted by position.

    Ties are broken by source (nulls first), then by offset within the source.
    """
    return _explode_positions(positioned).orderBy(*_TRAINING_ORDER)


def source_demand(
    source_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's ``target`` word count, its schedule segments (``pieces``) and the ``area`` under them.

    The budget is allocated in proportion to area by water-filling: whatever a source cannot supply within
    ``max_epochs`` is redistributed to the others, also by area. Sources are exhausted in order of supply per area, so
    the final level (words per unit of area) is the maximum that any prefix of exhausted sources leaves for the rest.
    The unpartitioned windows process only one row per source.
    """
    deduplicated_schedules = schedules.groupBy("source").agg(
        F.min("knots").alias("knots")
    )
    segments = deduplicated_schedules.select(
        col("source").alias("scheduled"), _linear_segments(col("knots")).alias("pieces")
    )
    sources = source_sizes.join(
        segments, expr("source <=> scheduled"), "left"
    ).selectExpr(
        "source",
        "source_size",
        "pieces",
        "coalesce(array_max(pieces.area_after), 0D) AS area",
        f"CAST(source_size * {budget.max_epochs} AS double) AS supply",
    )
    supply_per_area = try_divide("supply", "area")
    exhausted_supply = F.sum("supply").over(
        Window.orderBy(supply_per_area.asc_nulls_last(), "source")
    ) - col("supply")
    remaining_area = F.sum("area").over(
        Window.orderBy(supply_per_area.desc_nulls_first(), desc("source"))
    )
    global_window = Window.partitionBy()
    level = try_divide(
        budget.volume * F.sum("source_size").over(global_window) - exhausted_supply,
        remaining_area,
    )
    target = least(
        "supply", col("area") * coalesce(F.max("level").over(global_window), lit(0.0))
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target"), "area", "pieces"
    )


def _with_size_and_shuffle_key(
    documents: DataFrame, budget: Budget, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    shuffle_key = shiftrightunsigned(xxhash64(lit(budget.seed), "doc_id", "text"), 1)
    return documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        shuffle_key.alias("lot"),
        *extra_columns,
    )


def _queue_partition_key(parts: int) -> Column:
    return expr(f"struct(source, lot div {(2**63 - 1) // parts} AS number)")


def _place(
    documents: DataFrame, schedules: DataFrame, budget: Budget
) -> tuple[DataFrame, DataFrame]:
    """Return the ``assign_positions`` rows and the demand per source.

    The rows also include their shuffle key (``lot``) and partition key (``stretch``).
    """
    # Split each source into partitions that are summed separately, so a large source is never sorted in one task.
    partition_key = _queue_partition_key(2 * shuffle_partitions(documents))
    keyed_documents = materialize(
        _with_size_and_shuffle_key(documents, budget)
    ).withColumn("stretch", partition_key)

    partition_totals = materialize(
        keyed_documents.groupBy("stretch").agg(F.sum("size").alias("words"))
    )
    source_sizes = partition_totals.groupBy(col("stretch.source").alias("source")).agg(
        F.sum("words").alias("source_size")
    )
    demand = materialize(
        source_demand(source_sizes, schedules, budget).withColumnRenamed(
            "source", "demanded"
        )
    )
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    words_before = F.sum("words").over(source_window) - col("words")
    partition_offsets = materialize(
        partition_totals.select("stretch", words_before.alias("words_before"))
    )

    partition_window = (
        Window.partitionBy("stretch")
        .orderBy("lot", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints = transform(
        sequence(lit(0), lit(budget.max_epochs - 1)), _midpoint_offset
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positioned = (
        keyed_documents.join(partition_offsets, "stretch")
        .withColumn(
            "offset",
            col("words_before") + F.sum("size").over(partition_window) - col("size"),
        )
        .join(demand, expr("source <=> demanded"))
        .withColumn("positions", transform(sampled_midpoints, _time_at_word_offset))
        .drop("words_before", "demanded", "area", "pieces")
    )
    return positioned, demand


def _explode_positions(positioned: DataFrame) -> DataFrame:
    return positioned.select(
        "*", posexplode("positions").alias("epoch", "position")
    ).drop("positions")


def _midpoint_offset(epoch: Column) -> Column:
    """Return the source's cumulative word count at the document's midpoint in the given epoch."""
    return epoch * col("source_size") + col("offset") + col("size") / 2


def _time_at_word_offset(words: Column) -> Column:
    return _time_at_area(words / col("target") * col("area"))


def _linear_segments(knots: Column) -> Column:
    """Return the linear segments between the knots, with the cumulative area before and after each."""

    def trapezoid_area(index: Column) -> Column:
        left, right = knots[index], knots[index + 1]
        return (right["time"] - left["time"]) * (left["weight"] + right["weight"]) / 2

    def build_segment(area_after: Column, index: Column) -> Column:
        left, right = knots[index], knots[index + 1]
        return struct(
            left["time"].alias("start"),
            left["weight"].alias("weight"),
            try_divide(
                right["weight"] - left["weight"], right["time"] - left["time"]
            ).alias("slope"),
            (area_after - trapezoid_area(index)).alias("area_before"),
            area_after.alias("area_after"),
        )

    areas = transform(
        F.slice(knots, 2, size(knots)), lambda _, index: trapezoid_area(index)
    )
    return F.filter(
        transform(prefix_sums(areas, "double"), build_segment),
        lambda segment: segment["area_after"] > segment["area_before"],
    )


def _time_at_area(area: Column) -> Column:
    """Solve a quadratic for the time at which the cumulative area under the ``pieces`` schedule reaches ``area``."""

    def solve(segment: Column) -> Column:
        remaining_area = area - segment["area_before"]
        weight = segment["weight"]
        weight_at_time = sqrt(
            greatest(weight * weight + 2 * segment["slope"] * remaining_area, lit(0.0))
        )
        return segment["start"] + 2 * remaining_area / (weight + weight_at_time)

    return let(
        element_at(
            F.filter("pieces", lambda segment: segment["area_before"] < area), -1
        ),
        solve,
    )
