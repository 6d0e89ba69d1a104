"""The search, click, order and payment funnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from sessionlens.functions.times import HOUR, day_of, period_index
from sessionlens.operators.actions import (
    is_click,
    is_order,
    is_payment,
    is_search,
    filter_valid_time,
)

STAGES = {
    "searched": is_search,
    "clicked": is_click,
    "ordered": is_order,
    "paid": is_payment,
}


def compute_daily_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that complete each stage in order, by start date. Stages may occur in the same second."""
    stage_counts = (
        count_if(col("stages") > index).alias(name) for index, name in enumerate(STAGES)
    )
    return (
        count_completed_stages(actions)
        .groupBy(day_of(col("start")).alias("start_date"))
        .agg(count("*").alias("sessions"), *stage_counts)
    )


def count_completed_stages(actions: DataFrame) -> DataFrame:
    """Return each session's ``start`` time in seconds and its number of completed ``stages``.

    To avoid sorting a whole session, each hour is reduced to a transition table that maps the stages completed
    before that hour (0 to 4) to the stages completed after it. Applying the tables in order gives the result.
    """
    num_stages = len(STAGES)

    def advance_stage(completed: Column, event: Column) -> Column:
        return when(pmod(event, num_stages) == completed, completed + 1).otherwise(
            completed
        )

    # Encode each event as a single integer that sorts by second, then by stage.
    encoded_event = when(col("happened"), col("second") * num_stages + col("stage"))
    stage_flags = array(*(predicate() for predicate in STAGES.values()))
    hourly_events = (
        filter_valid_time(actions, "session_id")
        .select(
            "session_id", "second", posexplode(stage_flags).alias("stage", "happened")
        )
        .filter("happened OR stage = 0")
        .groupBy("session_id", period_index(col("second"), HOUR))
        .agg(
            F.min("second").alias("start"),
            sort_array(collect_set(encoded_event)).alias("events"),
        )
    )
    outcomes = transform(
        lit(list(range(num_stages + 1))),
        lambda state: aggregate("events", state, advance_stage),
    )
    sorted_outcomes = sort_array(
        collect_list(struct("start", outcomes.alias("outcomes")))
    )
    return hourly_events.groupBy("session_id").agg(
        F.min("start").alias("start"),
        aggregate(
            sorted_outcomes, lit(0), lambda state, hour: hour["outcomes"][state]
        ).alias("stages"),
    )
