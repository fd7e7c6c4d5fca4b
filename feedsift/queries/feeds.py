"""Queries for feed statistics, corpus statistics and reading activity."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.functions import display
from feedsift.functions.arrays import expand_struct
from feedsift.jobs import searches as search_jobs
from feedsift.operators import overview, reading
from feedsift.sources.tables import read_table


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unread articles per feed."""
    return overview.feed_counts(read_table(spark, data_dir, "articles"))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's counts in the common result schema."""
    return feed_counts(spark, data_dir).select(expand_struct(display.feed_record()))


def top_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 feeds by article count."""
    return search_jobs.top_feeds(spark, data_dir, limit=10)


def numbered_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top feeds as numbered lines, using the default limit."""
    return search_jobs.top_feeds(spark, data_dir).select(
        "feed_rank", display.feed_entry().alias("feed_line")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five corpus counts, both as separate columns and as a result record."""
    return search_jobs.corpus_stats(spark, data_dir)


def distinct_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct feeds."""
    return corpus_stats(spark, data_dir).select("total_feeds")


def stats_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus counts in the common result schema."""
    return corpus_stats(spark, data_dir).drop(*display.STATS_COLUMNS)


def overview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the feed list and corpus counts as text reports."""
    return overview.overview_reports(read_table(spark, data_dir, "articles"))


def feed_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read, star and time-to-read metrics per feed to identify subscriptions worth keeping."""
    return reading.feed_reading_profile(read_table(spark, data_dir, "articles"))


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of new and read articles, along with the running unread backlog."""
    return reading.backlog_by_day(read_table(spark, data_dir, "articles"))


def approx_read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the publication-to-read delay per feed."""
    return reading.approx_read_delays(read_table(spark, data_dir, "articles"))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of feeds, authors and URLs, per month and overall."""
    return reading.approx_distinct_sources(read_table(spark, data_dir, "articles"))
