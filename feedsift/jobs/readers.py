"""Jobs that ingest feed readers' SQLite databases."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedsift.errors import FeedsiftError
from feedsift.operators import readers
from feedsift.operators.changes import reset_table
from feedsift.sources.databases import pack_databases, read_databases
from feedsift.sources.files import require_path
from feedsift.sources.reader_files import FILE_METADATA_COLUMNS, ReaderTables, unpack
from feedsift.sources.store import Store
from feedsift.sources.tables import read_table


def gather_databases(
    spark: SparkSession, path: str, output_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Load the database files in a directory or glob into a ``reader_dbs`` table and return their metadata."""
    files_df = pack_databases(spark, [require_path(spark, path)], staging_dir)
    return Store(spark, output_dir).publish("reader_dbs", files_df).drop("db_file")


def import_database(
    spark: SparkSession,
    db_file: str,
    output_dir: str,
    search_columns: Mapping[str, str] | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Import one database of any size into a corpus directory readable by all other jobs, and return its report."""
    tables = read_databases(
        spark, [require_path(spark, db_file)], search_columns, staging_dir
    )
    reports = tables.files.take(2)
    if len(reports) != 1 or reports[0].outcome != "ok":
        reason = reports[0].problem if len(reports) == 1 else "it is not one file"
        raise FeedsiftError(f"Cannot import {db_file}: {reason}")
    with Store(spark, output_dir).commit() as commit:
        reset_table(
            commit, "articles", tables.articles.drop(*FILE_METADATA_COLUMNS, "path")
        )
        reset_table(
            commit,
            "search_docs",
            tables.search_docs.drop(*FILE_METADATA_COLUMNS, "path"),
        )
    return tables.files


def ingest_reader_dbs(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``reader_articles`` and ``reader_search_docs`` with file metadata, plus a ``reader_files`` report."""
    return _write_tables(
        Store(spark, output_dir),
        unpack(read_table(spark, input_dir, "reader_dbs", spread=True)),
    )


def ingest_databases(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    search_columns: Mapping[str, str] | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Ingest databases like ``ingest_reader_dbs``, but by file path, even while the reader app has them open.

    ``search_columns`` specifies the search table's column names for ``title``, ``author``, ``feed_name`` and
    ``body``. Files that are missing, unreadable or incompatible with this mapping are reported in ``reader_files``.
    Files that are not on a shared mount are first copied to ``staging_dir``, which must be on a shared mount.
    """
    return _write_tables(
        Store(spark, output_dir),
        read_databases(spark, paths, search_columns, staging_dir),
    )


def diff_reader_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the articles inserted, updated or deleted between consecutive database snapshots to ``reader_changes``."""
    changes_df = readers.diff_snapshots(
        read_table(spark, input_dir, "reader_dbs", spread=True)
    )
    return Store(spark, output_dir).publish("reader_changes", changes_df)


def merge_reader_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge reader database snapshots into ``reader_articles``, keeping each article's latest known state."""
    store = Store(spark, output_dir)
    readers.merge_snapshots(
        store, read_table(spark, input_dir, "reader_dbs", spread=True)
    )
    return readers.read_merged_articles(store)


def _write_tables(store: Store, tables: ReaderTables) -> DataFrame:
    with store.commit() as commit:
        commit.replace("reader_files", tables.files)
        commit.replace("reader_search_docs", tables.search_docs)
        return commit.replace("reader_articles", tables.articles)
