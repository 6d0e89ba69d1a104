"""Queries for scores, segments and recommendations from machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models import anomalies, behaviour, keywords, payment, recommendations
from sessionlens.models.holdout import is_held_out
from sessionlens.operators.ledger import get_valid_entries
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table


def session_payment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each browsing session ends in a payment."""
    actions = read_table(spark, data_dir, "user_visit_action")
    users = read_table(spark, data_dir, "user_info")
    return payment.score_sessions(
        actions,
        users,
        f"{output_dir or new_shared_path(spark, 'models')}/payment_model",
    )


def session_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into five behaviour segments by depth, duration, searches and clicks."""
    return behaviour.cluster_sessions(read_table(spark, data_dir, "user_visit_action"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, excluding holdout sessions from training."""
    return recommendations.recommend(
        read_table(spark, data_dir, "user_visit_action").filter(~is_held_out())
    )


def keyword_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category for each search keyword, including spellings not seen in training."""
    return keywords.predict_categories(read_table(spark, data_dir, "user_visit_action"))


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid ledger entry by how anomalous its amount, hour and transaction cadence are for its account."""
    return anomalies.score_entries(
        get_valid_entries(read_table(spark, data_dir, "ledger_entry"))
    )
