"""Looking at physical plans."""

from pyspark.sql import DataFrame


def get_final_plan(rows: DataFrame) -> str:
    """The physical plan as it was finally executed."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(rows: DataFrame) -> int:
    """The rows that all shuffles of the final plan have written."""

    def below(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        own = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return own + sum(
            below(node.children().apply(place))
            for place in range(node.children().size())
        )

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan().executedPlan())
