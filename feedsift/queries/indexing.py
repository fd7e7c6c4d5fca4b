"""Queries for the full-text index and its vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from feedsift.jobs import maintenance
from feedsift.operators import integrity, vocabulary
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.search.index import term_counts
from feedsift.sources.tables import read_table


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_docs", spread=True)


def _format_positions(postings: DataFrame) -> DataFrame:
    return postings.withColumn(
        "positions", array_join(col("positions").cast("array<string>"), ",")
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every field of each search document."""
    return vocabulary.build_token_table(_read_docs(spark, data_dir))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the positional index of the corpus, then read it back."""
    return _format_positions(
        maintenance.build_index(spark, data_dir, new_scratch_path(spark, "index"))
    )


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, merge in the search document change log and return the updated postings."""
    index_dir = new_scratch_path(spark, "index")
    maintenance.build_index(spark, data_dir, index_dir)
    return _format_positions(maintenance.update_index(spark, data_dir, index_dir))


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and occurrence count."""
    return term_counts(_read_docs(spark, data_dir))


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five completions by document frequency for each prefix of two to four characters."""
    return vocabulary.prefix_completions(term_dictionary(spark, data_dir))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction at edit distance 1 for each out-of-vocabulary query term."""
    requests = read_table(spark, data_dir, "search_requests")
    return vocabulary.spelling_suggestions(requests, term_dictionary(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams with approximate counts."""
    return vocabulary.approx_frequent_phrases(_read_docs(spark, data_dir))


def audit_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between articles and search documents that cause missing or stale matches."""
    articles = read_table(spark, data_dir, "articles")
    return integrity.audit_search_links(
        articles, read_table(spark, data_dir, "search_docs")
    )


def index_missing_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill search documents for unindexed articles and return the new documents."""
    return maintenance.index_missing_articles(
        spark, data_dir, new_scratch_path(spark, "repaired")
    )
