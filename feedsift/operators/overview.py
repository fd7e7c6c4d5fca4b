"""Compute the feed list and corpus statistics as counts, result records and text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from feedsift.functions import display
from feedsift.functions.arrays import expand_struct
from feedsift.operators import filters
from feedsift.operators.listings import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_limit,
    clamp_limit,
)
from feedsift.plans.ranking import top

TOTALS = ("total_articles", "read_articles", "unread_articles", "starred_articles")


def feed_totals(articles: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``TOTALS`` of non-archived articles, grouped by ``keys`` and ``feed_name``.

    Both overviews derive from these totals, so a corpus that maintains them can serve either without scanning articles.
    """
    is_live = filters.is_live()
    predicates = [
        is_live,
        *[
            is_live & filters.has_status(status)
            for status in ("read", "unread", "starred")
        ],
    ]
    counts = [
        count_if(predicate).alias(name) for name, predicate in zip(TOTALS, predicates)
    ]
    return articles.groupBy(*keys, "feed_name").agg(*counts)


def feed_counts(articles: DataFrame) -> DataFrame:
    """Count total and unread articles per named feed, excluding archived articles."""
    return (
        filters.with_named_feed(filters.live(articles))
        .groupBy("feed_name")
        .agg(
            count("*").alias("article_count"),
            count_if(filters.has_status("unread")).alias("unread_count"),
        )
    )


def get_top_feeds(articles: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the top feeds by article count, with a 1-based ``feed_rank``."""
    return get_top_feeds_from_totals(feed_totals(filters.live(articles)), limit)


def get_top_feeds_from_totals(
    totals: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Derive the :func:`get_top_feeds` result from precomputed :func:`feed_totals`."""
    return top(
        _select_feed_counts(totals),
        [desc("article_count"), "feed_name"],
        validate_limit(limit),
        "feed_rank",
    )


def statistics(articles: DataFrame, *keys: str) -> DataFrame:
    """Compute the five corpus counts over non-archived articles, optionally grouped by ``keys``.

    The empty feed name counts as a feed here, although the feed list excludes it.
    """
    return sum_feed_totals(feed_totals(articles, *keys), *keys)


def sum_feed_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate precomputed :func:`feed_totals` into :func:`statistics`."""
    return totals.groupBy(*keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in TOTALS],
        count(when(col("total_articles") > 0, col("feed_name"))).alias("total_feeds"),
    )


def compute_corpus_stats(articles: DataFrame) -> DataFrame:
    """Return a single row of :func:`statistics` with the result record fields appended."""
    return with_stats_record(statistics(filters.live(articles)))


def with_stats_record(stats: DataFrame) -> DataFrame:
    """Add the result record fields to the output of :func:`statistics`."""
    return stats.select("*", expand_struct(display.stats_record()))


def overview_reports(articles: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return two text reports, one per row: the numbered feed list and the statistics."""
    return _build_overviews(feed_totals(filters.live(articles)), limit).select(
        col("search_mode").alias("report"),
        _format_report(lit("type:feeds")).alias("report_text"),
    )


def answer_overview_requests(facets: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the feed-list and statistics requests in ``facets`` with their ``records`` and formatted ``answer``.

    Both overviews are computed once from :func:`feed_totals` at the maximum limit, then broadcast as two rows.
    """
    joined = facets.join(broadcast(_build_overviews(totals, MAX_LIMIT)), "search_mode")
    limited = joined.withColumn(
        "hits", F.slice("hits", 1, clamp_limit(col("result_limit")))
    )
    answer = _format_report(col("query_text"))
    return limited.select(
        *facets.columns, col("hits.record").alias("records"), answer.alias("answer")
    )


def _select_feed_counts(totals: DataFrame) -> DataFrame:
    named_feeds = filters.with_named_feed(totals).filter(col("total_articles") > 0)
    return named_feeds.selectExpr(
        "feed_name",
        "total_articles as article_count",
        "unread_articles as unread_count",
    )


def _build_overviews(totals: DataFrame, limit: int) -> DataFrame:
    """Build one row per overview mode, with an ordered ``hits`` array of ``struct<entry, record>``."""

    def build_hit(entry: Column, record: Column) -> Column:
        return struct(entry.alias("entry"), record.alias("record")).alias("hit")

    ranked = sort_array(
        collect_list(
            struct("feed_rank", build_hit(display.feed_entry(), display.feed_record()))
        )
    )
    top_feeds = get_top_feeds_from_totals(totals, limit)
    feeds = top_feeds.select(
        lit("feeds").alias("search_mode"), ranked["hit"].alias("hits")
    )
    stats = array(build_hit(display.stats_report(), display.stats_record()))
    return feeds.union(sum_feed_totals(totals).select(lit("stats"), stats))


def _format_report(label: Column) -> Column:
    entries = col("hits.entry")
    is_feed_list = col("search_mode") == "feeds"
    return when(is_feed_list, display.feed_report(entries, label)).otherwise(
        get(entries, 0)
    )
