"""Queries that load, filter and list articles."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.functions import display
from feedsift.functions.arrays import expand_struct
from feedsift.jobs import articles as article_jobs
from feedsift.jobs import searches as search_jobs
from feedsift.operators import filters, listings
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.queries.examples import LARGEST_FEED
from feedsift.sources.tables import read_table

_IDENTITY = ("article_id", "title", "feed_name", "author", "url")


def scan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all articles into the typed table and read them back."""
    stored_df = article_jobs.load_articles(
        spark, data_dir, new_scratch_path(spark, "articles")
    )
    typed_cols = ("published_at", "read_at", "is_read", "is_starred", "is_archived")
    return stored_df.select(
        *_IDENTITY, *typed_cols, "summary", display.html_size(), "search_id"
    )


def apply_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored articles after applying the reader app's inserts, updates and deletes."""
    stored_df = article_jobs.apply_article_changes(
        spark, data_dir, data_dir, new_scratch_path(spark, "articles")
    )
    state_cols = (
        "published_epoch",
        "read_epoch",
        "read_flag",
        "starred_flag",
        "archived_flag",
    )
    return stored_df.select(
        *_IDENTITY,
        *state_cols,
        "summary",
        display.html_size(),
        "search_id",
        "last_change_id"
    )


def live_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that are not archived."""
    return filters.live(read_table(spark, data_dir, "articles")).select(*_IDENTITY)


def starred_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starred articles, including archived ones."""
    return filters.with_status(
        read_table(spark, data_dir, "articles"), "starred"
    ).select(*_IDENTITY)


def unread_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unread articles, including archived ones."""
    return filters.with_status(
        read_table(spark, data_dir, "articles"), "unread"
    ).select(*_IDENTITY)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles marked as read, including archived ones."""
    return filters.with_status(read_table(spark, data_dir, "articles"), "read").select(
        *_IDENTITY
    )


def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles from the largest feed, including archived ones."""
    return filters.in_feed(
        read_table(spark, data_dir, "articles"), LARGEST_FEED
    ).select(*_IDENTITY)


def articles_with_read_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read articles that have a read timestamp, including archived ones."""
    return filters.in_history(read_table(spark, data_dir, "articles")).select(
        *_IDENTITY
    )


def articles_with_named_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with a non-empty feed name, including archived ones."""
    return filters.with_named_feed(read_table(spark, data_dir, "articles")).select(
        *_IDENTITY
    )


def article_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles formatted for a listing."""
    return listings.listing(
        read_table(spark, data_dir, "articles"), with_read_date=True
    )


def stored_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's metadata, full summary and blob size, preserving nulls."""
    return listings.select_details(read_table(spark, data_dir, "articles"))


def article_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's metadata, full summary and blob size, filling nulls with defaults."""
    return listings.with_defaults(stored_details(spark, data_dir))


def metadata_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's title, feed, author and URL, filling nulls with defaults."""
    return article_details(spark, data_dir).select(*_IDENTITY)


def formatted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publication and read timestamps as UTC strings."""
    return stored_details(spark, data_dir).select(
        "article_id", "published", "read_date"
    )


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's read and starred status labels."""
    return stored_details(spark, data_dir).select("article_id", "status", "starred")


def html_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's compressed HTML size in bytes."""
    return stored_details(spark, data_dir).select("article_id", "html_size")


def content_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's listing preview and the shorter teaser used in human-readable responses."""
    articles = read_table(spark, data_dir, "articles")
    return articles.select(
        "article_id",
        display.preview().alias("content_preview"),
        display.teaser().alias("teaser"),
    )


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles in the common result record schema."""
    return read_table(spark, data_dir, "articles").select(
        expand_struct(display.article_record())
    )


def status_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full listings of starred, read and unread articles."""
    return listings.build_status_listings(read_table(spark, data_dir, "articles"))


def recently_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently read articles."""
    return search_jobs.recently_read(spark, data_dir)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading history, ranked by read time with the most recent first."""
    return listings.get_reading_history(read_table(spark, data_dir, "articles"))
