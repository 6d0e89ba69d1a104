"""Payment propensity scoring for sessions."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    when,
)

from sessionlens.models.holdout import is_held_out
from sessionlens.operators.actions import (
    action_second,
    filter_not_null,
    is_click,
    is_payment,
    is_search,
)
from sessionlens.plans.reuse import materialize_measured

_USER_FEATURE_COLUMNS = ["sex", "professional", "city"]
_NUM_HASH_FEATURES = 256


def score_sessions(actions: DataFrame, users: DataFrame, model_path: str) -> DataFrame:
    """Return ``held_out``, ``paid`` and the payment probability ``score`` for every session with a search or click.

    A logistic regression is fitted on the training sessions, saved to ``model_path`` and reloaded for scoring. If the
    training set does not contain both classes, no model is fitted and every session gets the Laplace-smoothed
    training payment rate.
    """
    is_training = ~col("held_out")
    sessions, counts = materialize_measured(
        _summarize_browsing(actions).join(
            users.select("user_id", "age", *_USER_FEATURE_COLUMNS), "user_id", "left"
        ),
        examples=count_if(is_training),
        payments=count_if(is_training & col("paid")),
    )
    if 0 < counts["payments"] < counts["examples"]:
        sessions = _with_features(sessions).withColumn(
            "label", col("paid").cast("double")
        )
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
            sessions.filter(is_training)
        )
        model.write().overwrite().save(model_path)
        sessions = LogisticRegressionModel.load(model_path).transform(sessions)
        score = vector_to_array("probability")[1]
    else:
        score = lit((counts["payments"] + 1) / (counts["examples"] + 2))
    return sessions.select("session_id", "held_out", "paid", score.alias("score"))


def _summarize_browsing(actions: DataFrame) -> DataFrame:
    """Aggregate the payment label and the search and click features for each session.

    ``user_id`` is also taken only from search and click rows, since signing in at checkout would leak the label.
    """

    def when_browsing(value: Column) -> Column:
        return when(is_search() | is_click(), value)

    return (
        filter_not_null(actions, "session_id")
        .withColumn("second", when_browsing(action_second()))
        .groupBy("session_id")
        .agg(
            bool_or(is_payment()).alias("paid"),
            F.min(when_browsing(col("user_id"))).alias("user_id"),
            count_if(is_search()).alias("searches"),
            count_if(is_click()).alias("clicks"),
            count_distinct(when_browsing(col("click_product_id"))).alias("products"),
            (F.max("second") - F.min("second")).alias("seconds"),
        )
        .filter("searches + clicks > 0")
        .withColumn("held_out", is_held_out())
    )


def _with_features(sessions: DataFrame) -> DataFrame:
    valid_age = when(col("age").between(5, 110), col("age"))
    numeric_features = {
        "log_searches": log1p("searches"),
        "log_clicks": log1p("clicks"),
        "log_products": log1p("products"),
        "log_seconds": log1p("seconds"),
        "never_clicked": col("clicks") == 0,
        "plausible_age": valid_age,
        "age_unknown": valid_age.isNull(),
    }
    imputed_df = sessions.withColumns(
        {
            name: coalesce(value.cast("double"), lit(0.0))
            for name, value in numeric_features.items()
        }
    )
    hashed_df = FeatureHasher(
        inputCols=_USER_FEATURE_COLUMNS,
        outputCol="traits",
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(imputed_df)
    return VectorAssembler(
        inputCols=[*numeric_features, "traits"], outputCol="features"
    ).transform(hashed_df)
