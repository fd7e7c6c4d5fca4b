"""Batch jobs that process a table of requests. If ``index_dir`` is set, keyword lookups use the stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsift.errors import InvalidRequestError
from feedsift.jobs.searches import create_request_df
from feedsift.operators import answers, request_logs
from feedsift.plans.checkpoints import materialize
from feedsift.search import batch
from feedsift.search.corpus import Corpus
from feedsift.sources.store import Store
from feedsift.sources.tables import TABLES, read_table


def search_many(
    spark: SparkSession,
    request_dir: str,
    corpus_dir: str,
    output_dir: str,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the ranked articles for each structured search request to ``hits``."""
    requests_df = read_table(spark, request_dir, "search_requests")
    hits_df = batch.search_many(requests_df, Corpus.open(spark, corpus_dir, index_dir))
    return Store(spark, output_dir).publish("hits", hits_df)


def search_digests(
    spark: SparkSession,
    request_dir: str,
    corpus_dir: str,
    output_dir: str,
    index_dir: str | None = None,
) -> DataFrame:
    """Write a text response and the result records for each structured search request to ``digests``."""
    requests_df = read_table(spark, request_dir, "search_requests")
    digests_df = answers.search_digests(
        requests_df, Corpus.open(spark, corpus_dir, index_dir)
    )
    return Store(spark, output_dir).publish("digests", digests_df)


def export_results(
    spark: SparkSession,
    request_dir: str,
    corpus_dir: str,
    output_dir: str,
    index_dir: str | None = None,
) -> DataFrame:
    """Export all search hits, the feed list and the corpus statistics to ``records`` as JSON Lines."""
    requests_df = read_table(spark, request_dir, "search_requests")
    records_df = answers.result_records(
        requests_df, Corpus.open(spark, corpus_dir, index_dir)
    )
    return Store(spark, output_dir).publish("records", records_df, "json")


def answer_typed_searches(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str,
    request_dir: str | None = None,
    query_text: str | None = None,
    limit: int | None = None,
    basic: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Write ``answers`` for the raw search queries in ``request_dir``, or for one ``query_text`` and its ``limit``."""
    if (request_dir is None) == (query_text is None):
        raise InvalidRequestError("Give either a request folder or one typed search")
    requests_df = (
        read_table(spark, request_dir, "raw_requests")
        if request_dir
        else create_request_df(spark, query_text, limit)
    )
    answers_df = answers.answer_typed_searches(
        requests_df, Corpus.open(spark, corpus_dir, index_dir), basic=basic
    )
    return Store(spark, output_dir).publish("answers", answers_df)


def route_request_lines(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Route raw JSON lines to ``raw_requests``, ``fetch_requests`` or ``rejected_lines``, and return their routes."""
    routed_df = materialize(
        request_logs.with_routes(
            read_table(spark, input_dir, "request_lines").distinct()
        )
    )
    requests_df = routed_df.withColumnRenamed("line_id", "request_id")
    with Store(spark, output_dir).commit() as commit:
        for route, table in [("search", "raw_requests"), ("fetch", "fetch_requests")]:
            commit.replace(
                table, requests_df.filter(col("route") == route).select(*TABLES[table])
            )
        commit.replace("rejected_lines", request_logs.rejected_lines(routed_df))
    return routed_df.select(
        "line_id", "route", "query_text", "result_limit", "requested_id"
    )
