"""Jobs that handle a single request. If ``index_dir`` is set, keyword lookups use the stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from feedsift.functions import display
from feedsift.functions.directives import OVERVIEW_MODES
from feedsift.operators import listings, overview
from feedsift.operators.listings import DEFAULT_LIMIT, validate_limit
from feedsift.operators.request_logs import with_facets
from feedsift.search.conditions import Condition
from feedsift.search.corpus import Corpus
from feedsift.search.syntax import parse_keywords


def search(
    spark: SparkSession,
    input_dir: str,
    keywords: str | Condition,
    status: str | None = None,
    feed: str | None = None,
    limit: int = DEFAULT_LIMIT,
    index_dir: str | None = None,
) -> DataFrame:
    """List the newest articles that match a keyword query or a condition, each with a highlighted snippet."""
    condition = parse_keywords(keywords) if isinstance(keywords, str) else keywords
    corpus = Corpus.open(spark, input_dir, index_dir)
    results_df = corpus.with_snippets(
        corpus.search(condition, status, feed, limit), condition
    )
    return (
        listings.listing(results_df).orderBy("result_rank").limit(validate_limit(limit))
    )


def recently_read(
    spark: SparkSession,
    input_dir: str,
    status: str | None = None,
    feed: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """List the articles most recently marked as read."""
    recent_df = Corpus.open(spark, input_dir).recently_read(status, feed, limit)
    return listings.listing(recent_df, with_read_date=True)


def top_feeds(
    spark: SparkSession, input_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """List the largest feeds with their article and unread counts."""
    return overview.get_top_feeds_from_totals(
        Corpus.open(spark, input_dir).feed_totals(), limit
    )


def corpus_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total, read, unread and starred article counts and the number of distinct feeds."""
    return overview.with_stats_record(
        overview.sum_feed_totals(Corpus.open(spark, input_dir).feed_totals())
    )


def create_request_df(
    spark: SparkSession, query_text: str, limit: int | None
) -> DataFrame:
    """Create a single-row raw request DataFrame from a query string."""
    return spark.range(1, 2, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(query_text).alias("query_text"),
        lit(validate_limit(limit)).alias("result_limit"),
    )


def ask(
    spark: SparkSession,
    input_dir: str,
    query_text: str,
    limit: int = DEFAULT_LIMIT,
    index_dir: str | None = None,
) -> DataFrame:
    """Run a raw client query, including any directives, and return one row with ``answer`` text and ``records``."""
    request_df = with_facets(create_request_df(spark, query_text, limit))
    facets = request_df.first()
    corpus = Corpus.open(spark, input_dir, index_dir)
    if facets.search_mode in OVERVIEW_MODES:
        return overview.answer_overview_requests(
            request_df, corpus.feed_totals()
        ).select("answer", "records")
    if facets.search_mode == "recent":
        results_df = corpus.recently_read(facets.status, facets.feed, limit)
    else:
        results_df = corpus.search(
            parse_keywords(facets.keywords), facets.status, facets.feed, limit
        )
    hit = struct(
        "result_rank",
        display.article_entry().alias("entry"),
        display.article_record().alias("record"),
    )
    hits = sort_array(collect_list(hit))
    answer = display.article_report(hits["entry"], lit(query_text))
    return results_df.select(answer.alias("answer"), hits["record"].alias("records"))
