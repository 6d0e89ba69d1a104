"""Per-account anomaly scoring for ledger transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
)

from sessionlens.operators.ledger import ACCOUNT_KEY
from sessionlens.plans.reuse import materialize_measured

# Weight of the ledger-wide prior in pseudo-observations per account. Stabilizes accounts with little history.
PRIOR_WEIGHT = 5.0
# Floor on the log-scale standard deviation, so that an account with zero variance still has finite scores.
MIN_STDDEV = 0.1

_TIME_BUCKET_HOURS = 3
_TIME_BUCKET_COLUMNS = [f"watch_{index}" for index in range(24 // _TIME_BUCKET_HOURS)]
_MEASURES = ("amount", "volume", "pause")


def score_entries(entries: DataFrame) -> DataFrame:
    """Add three component scores to each entry, their sum as ``score``, and the name of the largest as ``reason``.

    ``amount_score`` covers the transaction amount, ``hour_score`` its time of day, and ``rhythm_score`` whether its
    day had unusually high volume or followed an unusually long gap. Each is a log-likelihood ratio: 0 is the most
    typical, and each additional unit is ``e`` times less likely. Account baselines are leave-one-out, so an outlier
    cannot mask itself by inflating the variance.
    """
    profile, global_stats = materialize_measured(
        _build_daily_profile(entries),
        **{name: F.sum(name) for name in _statistic_columns()},
    )
    global_stats = {name: total or 0 for name, total in global_stats.items()}

    def z_score(measure: str, value: Column) -> Column:
        return _z_score(measure, value, global_stats)

    def positive_z_score(measure: str) -> Column:
        return greatest(z_score(measure, col(f"{measure}_sum")), lit(0.0))

    scores = {
        "amount": z_score("amount", _log_amount()) ** 2 / 2,
        "hour": _hour_rarity_score(global_stats),
        "rhythm": (positive_z_score("volume") ** 2 + positive_z_score("pause") ** 2)
        / 2,
    }
    scored_entries = entries.join(profile, [*ACCOUNT_KEY, "txn_date"]).select(
        *entries.columns,
        *(value.alias(f"{name}_score") for name, value in scores.items()),
    )
    reasons = [
        struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in scores
    ]
    return scored_entries.withColumns(
        {
            "score": sum(col(f"{name}_score") for name in scores),
            "reason": greatest(*reasons)["name"],
        }
    )


def _statistic_columns() -> list[str]:
    return [
        *(
            f"{measure}_{moment}"
            for measure in _MEASURES
            for moment in ("count", "sum", "squares")
        ),
        *_TIME_BUCKET_COLUMNS,
    ]


def _build_daily_profile(entries: DataFrame) -> DataFrame:
    """Aggregate additive statistics per account and active day, with account totals in the ``account_*`` columns.

    Including the day in the join key reduces skew from large accounts, and the windows process only daily rows.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    daily_stats = entries.groupBy(*ACCOUNT_KEY, "txn_date").agg(
        count("*").alias("amount_count"),
        F.sum(_log_amount()).alias("amount_sum"),
        F.sum(_log_amount() ** 2).alias("amount_squares"),
        *(
            count_if(_time_bucket() == index).alias(name)
            for index, name in enumerate(_TIME_BUCKET_COLUMNS)
        ),
    )
    daily_measures = {
        "volume": log("amount_count"),
        "pause": log(
            datediff(
                "txn_date", lag("txn_date").over(account_window.orderBy("txn_date"))
            )
        ),
    }
    for measure, value in daily_measures.items():
        moments = {
            "count": value.isNotNull().cast("long"),
            "sum": value,
            "squares": value**2,
        }
        daily_stats = daily_stats.withColumns(
            {f"{measure}_{name}": moment for name, moment in moments.items()}
        )
    return daily_stats.withColumns(
        {
            f"account_{name}": F.sum(name).over(account_window)
            for name in _statistic_columns()
        }
    )


def _z_score(measure: str, value: Column, global_stats: dict[str, float]) -> Column:
    """Return the z-score against the account's leave-one-out statistics, smoothed with the ledger-wide prior."""
    prior_scale = PRIOR_WEIGHT / max(global_stats[f"{measure}_count"], 1)
    total_weight = col(f"account_{measure}_count") - 1 + PRIOR_WEIGHT
    mean = (
        col(f"account_{measure}_sum")
        - value
        + prior_scale * global_stats[f"{measure}_sum"]
    ) / total_weight
    mean_square = (
        col(f"account_{measure}_squares")
        - value**2
        + prior_scale * global_stats[f"{measure}_squares"]
    ) / total_weight
    return (value - mean) / sqrt(greatest(mean_square - mean**2, lit(MIN_STDDEV**2)))


def _hour_rarity_score(global_stats: dict[str, float]) -> Column:
    """Return the log ratio of smoothed counts between the account's busiest time bucket and the transaction's."""
    total = global_stats["amount_count"] + len(_TIME_BUCKET_COLUMNS)
    smoothed_counts = [
        col(f"account_{name}")
        - (_time_bucket() == index).cast("int")
        + PRIOR_WEIGHT * (global_stats[name] + 1) / total
        for index, name in enumerate(_TIME_BUCKET_COLUMNS)
    ]
    return log(greatest(*smoothed_counts) / array(*smoothed_counts)[_time_bucket()])


def _log_amount() -> Column:
    return log1p(F.abs("jyje"))


def _time_bucket() -> Column:
    """Return the time-of-day bucket of an ``HHmmss`` number. Hours above 23 are clamped to the last bucket."""
    return least(
        (col("txn_time") / (_TIME_BUCKET_HOURS * 10_000)).cast("int"),
        lit(len(_TIME_BUCKET_COLUMNS) - 1),
    )
