"""Queries over database snapshots from multiple readers."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.functions import display
from feedsift.jobs import readers as reader_jobs
from feedsift.operators import readers
from feedsift.operators.listings import with_typed_columns
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.queries.examples import CYCLING
from feedsift.sources.tables import read_table

_FLAGS = ("is_read", "is_starred", "is_archived")


def ingest_reader_dbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from all readable database files into a table and read it back."""
    ingested = reader_jobs.ingest_reader_dbs(
        spark, data_dir, new_scratch_path(spark, "readers")
    )
    identity_columns = (
        "db_id",
        "reader_id",
        "article_id",
        "title",
        "feed_name",
        "author",
        "url",
    )
    date_columns = (
        display.published().alias("published"),
        display.read_date().alias("read_date"),
    )
    return with_typed_columns(ingested).select(
        *identity_columns,
        *date_columns,
        *_FLAGS,
        "summary",
        display.html_size(),
        "search_id"
    )


def reader_db_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each database file is readable and, if so, its statistics."""
    return readers.compute_file_statistics(
        read_table(spark, data_dir, "reader_dbs", spread=True)
    )


def search_reader_dbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest articles about cycling per database file."""
    return readers.search_files(
        read_table(spark, data_dir, "reader_dbs", spread=True), CYCLING
    )


def merge_reader_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots, keeping the latest record for each reader and article."""
    merged = reader_jobs.merge_reader_snapshots(
        spark, data_dir, new_scratch_path(spark, "snapshots")
    )
    identity_columns = ("reader_id", "article_id", "db_id", "title", "feed_name")
    return with_typed_columns(merged).select(
        *identity_columns, *_FLAGS, "file_count", "is_current"
    )


def diff_reader_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles inserted, updated or deleted in each reader snapshot, with the changed columns."""
    changes = reader_jobs.diff_reader_snapshots(
        spark, data_dir, new_scratch_path(spark, "changes")
    )
    return changes.select(
        "db_id", "reader_id", "taken_at", "article_id", "change_kind", "changed_columns"
    )
