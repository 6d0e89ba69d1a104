"""Behavioural segmentation of sessions."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, lit, log1p

from sessionlens.operators import sessions
from sessionlens.operators.actions import is_click, is_search
from sessionlens.plans.parallel import in_parallel
from sessionlens.plans.reuse import materialize, materialize_counted

MEASURES = ("step_length", "visit_length", "search_count", "click_count")


def cluster_sessions(
    actions: DataFrame, num_clusters: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each session that has a valid timestamp, with its ``MEASURES`` and its k-means ``cluster``.

    Distances are computed on log-transformed measures. Many sessions have identical features, so the model is fitted
    on distinct points weighted by count. Of ``num_runs`` seeded runs, the one with the lowest training cost is used.
    """
    count_exprs = count_if(is_search()).alias("search_count"), count_if(
        is_click()
    ).alias("click_count")
    session_measures = materialize(
        sessions.summarize(actions, *count_exprs)
        .filter("visit_length IS NOT NULL")
        .select("session_id", *MEASURES)
    )
    weighted_points, num_points = materialize_counted(
        session_measures.groupBy(*MEASURES).count()
    )
    if num_points < 2:
        return session_measures.withColumn("cluster", lit(0))

    def fit(run_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster",
            seed=run_seed,
            maxIter=60,
            tol=0.01,
        )
        return kmeans.fit(_with_features(weighted_points))

    models = in_parallel(actions.sparkSession, fit, range(seed, seed + num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(session_measures)).drop("features")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*map(log1p, MEASURES))))
