"""Queries that train a model on the corpus and apply it."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.jobs import articles as article_jobs
from feedsift.learning import expansions, topics
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.queries.examples import TRAINING_END
from feedsift.sources.tables import read_table


def predict_starred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on articles before March 2025 and predict the probability that each later article is starred."""
    model_dir = new_scratch_path(spark, "star-model")
    article_jobs.train_star_model(spark, data_dir, model_dir, before=TRAINING_END)
    return article_jobs.score_articles(
        spark, data_dir, model_dir, new_scratch_path(spark, "stars"), since=TRAINING_END
    )


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search documents into eight topics for browsing across feeds."""
    return topics.topic_clusters(
        read_table(spark, data_dir, "search_docs", spread=True)
    )


def learned_search_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each term's five most contextually similar terms for query expansion."""
    return expansions.search_expansions(
        read_table(spark, data_dir, "search_docs", spread=True)
    )
