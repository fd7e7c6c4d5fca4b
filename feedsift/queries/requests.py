"""Queries that batch-process or analyze request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from feedsift.jobs import articles as article_jobs
from feedsift.jobs import maintenance
from feedsift.jobs import requests as request_jobs
from feedsift.operators import answers, changes, request_logs
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.search import batch, replay
from feedsift.search.corpus import Corpus
from feedsift.sources.store import Store
from feedsift.sources.tables import read_table


def search_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all structured searches, write the ranked hits and read them back."""
    return request_jobs.search_many(
        spark, data_dir, data_dir, new_scratch_path(spark, "hits")
    )


def search_many_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked hits for each structured search, using a newly built index."""
    index_dir = new_scratch_path(spark, "index")
    maintenance.build_index(spark, data_dir, index_dir)
    return batch.search_many(
        read_table(spark, data_dir, "search_requests"),
        Corpus.open(spark, data_dir, index_dir),
    )


def hits_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structured search's applied limit and space-separated article IDs in rank order."""
    requests = batch.structured_requests(read_table(spark, data_dir, "search_requests"))
    results = batch.with_hits(requests, Corpus.open(spark, data_dir))
    return results.select(
        "request_id", "applied_limit", array_join("hits", " ").alias("article_ids")
    )


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and returned articles for each structured search."""
    return batch.result_counts(
        read_table(spark, data_dir, "search_requests"), Corpus.open(spark, data_dir)
    )


def failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return structured searches with zero results and the cause of each."""
    return batch.failed_searches(
        read_table(spark, data_dir, "search_requests"), Corpus.open(spark, data_dir)
    )


def search_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a text response for each structured search."""
    return request_jobs.search_digests(
        spark, data_dir, data_dir, new_scratch_path(spark, "digests")
    ).drop("records")


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hits, the feed list and statistics to JSON Lines in the common result schema and read them back."""
    return request_jobs.export_results(
        spark, data_dir, data_dir, new_scratch_path(spark, "records")
    )


def request_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw search query into its mode, feed, status and keywords."""
    return request_logs.request_facets(
        read_table(spark, data_dir, "raw_requests")
    ).drop("query_text", "result_limit")


def answer_raw_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each raw search query that uses only terms, phrases, AND, OR and NOT."""
    output_dir = new_scratch_path(spark, "answers")
    results = request_jobs.answer_typed_searches(
        spark, data_dir, output_dir, request_dir=data_dir, basic=True
    )
    return results.drop("message")


def answer_full_syntax_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each raw search query using the full syntax, or an error message if it is malformed."""
    return request_jobs.answer_typed_searches(
        spark, data_dir, new_scratch_path(spark, "answers"), request_dir=data_dir
    )


def search_updated_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the articles and stored index, then return the hits for each raw keyword query."""
    scratch_dir = new_scratch_path(spark, "updated")
    corpus_dir = f"{scratch_dir}/corpus"
    index_dir = f"{scratch_dir}/index"
    article_jobs.apply_article_changes(spark, data_dir, data_dir, corpus_dir)
    maintenance.build_index(spark, data_dir, index_dir)
    maintenance.update_index(spark, data_dir, index_dir)

    raw_requests = read_table(spark, data_dir, "raw_requests")
    keyword_requests = (
        request_logs.with_facets(raw_requests)
        .filter(col("search_mode") == "search")
        .select(raw_requests.columns)
    )
    results = answers.answer_typed_searches(
        keyword_requests, Corpus.open(spark, corpus_dir, index_dir)
    )
    return (
        Store(spark, f"{scratch_dir}/answers")
        .publish("answers", results)
        .drop("message")
    )


def replay_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each structured search as of its request time, using the change logs for point-in-time results."""
    articles = read_table(spark, data_dir, "articles").drop(
        "author", "url", "summary", "html_zlib"
    )
    docs = read_table(spark, data_dir, "search_docs")
    return replay.replay_searches(
        read_table(spark, data_dir, "search_requests"),
        changes.versions(
            articles, read_table(spark, data_dir, "article_changes"), "article_id"
        ),
        changes.versions(
            docs, read_table(spark, data_dir, "search_doc_changes"), "search_id"
        ),
    )


def answer_overview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result records for each raw feed-list or statistics request."""
    requests = read_table(spark, data_dir, "raw_requests")
    return answers.answer_overview_requests(
        requests, read_table(spark, data_dir, "articles")
    )


def popular_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent raw keyword queries."""
    return request_logs.popular_searches(read_table(spark, data_dir, "raw_requests"))


def unknown_feed_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed filters in raw queries that match no feed and suggest a likely correction."""
    requests = read_table(spark, data_dir, "raw_requests")
    return request_logs.unknown_feed_filters(
        requests, read_table(spark, data_dir, "articles")
    )


def route_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw JSON line and extract the arguments of search and fetch requests."""
    return request_jobs.route_request_lines(
        spark, data_dir, new_scratch_path(spark, "routed")
    )


def search_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged search to its subsequent fetches to measure click-through."""
    return request_logs.search_follow_ups(read_table(spark, data_dir, "request_lines"))
