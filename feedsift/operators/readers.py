"""Batch operations over many readers' database files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, max_by, struct, when

from feedsift.functions.arrays import labels_where
from feedsift.functions.display import STATS_COLUMNS
from feedsift.operators import filters
from feedsift.operators.listings import DEFAULT_LIMIT, validate_limit, newest_first
from feedsift.operators.overview import statistics
from feedsift.plans.ranking import number_rows, top_per_group
from feedsift.search.conditions import Condition
from feedsift.search.text import ScannedText
from feedsift.sources.reader_files import (
    ARTICLE_COLUMN_MAPPING,
    FILE_METADATA_COLUMNS,
    read_file_rows,
    unpack,
)
from feedsift.sources.store import Store

_SNAPSHOT_KEY = ["reader_id", "article_id"]


def compute_file_statistics(reader_dbs: DataFrame) -> DataFrame:
    """Return each file's read ``outcome`` and, if it is readable, its corpus statistics."""
    rows = read_file_rows(
        reader_dbs, ["feed_name", "read_flag", "starred_flag", "archived_flag"], []
    )
    file_stats = statistics(
        rows.fillna({"outcome": "ok"}), "db_id", "reader_id", "outcome"
    )
    return file_stats.withColumns(
        {name: when(col("outcome") == "ok", col(name)) for name in STATS_COLUMNS}
    )


def search_files(
    reader_dbs: DataFrame, condition: Condition, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the newest matching articles in each file, ranked from 1 per file."""
    limit = validate_limit(limit)
    tables = unpack(
        reader_dbs,
        ["article_id", "title", "published_epoch", "archived_flag", "search_id"],
    )
    join_keys = ["db_id", "search_id"]
    matching_docs = ScannedText(tables.search_docs, join_keys).matching(condition)
    matching_articles = filters.live(tables.articles).join(
        matching_docs, join_keys, "left_semi"
    )
    ranked = top_per_group(
        matching_articles, ["db_id"], newest_first(), limit, "result_rank"
    )
    return ranked.select("db_id", "result_rank", "article_id", "title")


def merge_snapshots(store: Store, reader_dbs: DataFrame) -> None:
    """Upsert articles from files not yet loaded, keeping the latest version per reader and article.

    Files may be loaded in any order. An unreadable file is retried the next time it appears in the input.
    """
    is_first_load = "loaded_files" not in store.tables()
    if not is_first_load:
        reader_dbs = reader_dbs.join(store.read("loaded_files"), "db_id", "left_anti")
    tables = unpack(reader_dbs, doc_columns=[])
    versions = tables.articles.withColumn("file_count", lit(1))
    if not is_first_load:
        versions = versions.unionByName(
            store.read("reader_articles").join(versions, _SNAPSHOT_KEY, "left_semi")
        )

    row = struct(*versions.drop(*_SNAPSHOT_KEY, "file_count").columns)
    latest = versions.groupBy(*_SNAPSHOT_KEY).agg(
        max_by(row, struct("taken_at", "db_id")).alias("row"),
        F.sum("file_count").alias("file_count"),
    )
    with store.commit() as commit:
        commit.upsert(
            "reader_articles",
            latest.select(*_SNAPSHOT_KEY, "row.*", "file_count"),
            _SNAPSHOT_KEY,
        )
        commit.append("loaded_files", tables.files.filter(col("outcome") == "ok"))


def read_merged_articles(store: Store) -> DataFrame:
    """Read the merged articles, with ``is_current`` flagging those present in the reader's latest snapshot."""
    articles, files = store.read_together("reader_articles", "loaded_files")
    latest_files = files.groupBy("reader_id").agg(
        F.max(struct("taken_at", "db_id"))["db_id"].alias("db_id")
    )
    flagged = articles.join(
        latest_files.select("db_id", lit(True).alias("is_current")), "db_id", "left"
    )
    return flagged.fillna({"is_current": False})


def diff_snapshots(reader_dbs: DataFrame) -> DataFrame:
    """Diff each readable snapshot against the same reader's previous one, or an empty one if it is the first.

    Each row has the newer file's metadata, the ``change_kind`` and, except for deletes, the article's new
    values. For updates, ``changed_columns`` lists the columns that differ, using the reader app's names.
    Row ids are local to a file, so they are excluded from the comparison.
    """
    tables = unpack(reader_dbs, doc_columns=[])
    readable_files = tables.files.filter("outcome = 'ok'").select(
        *FILE_METADATA_COLUMNS
    )
    files = number_rows(readable_files, ["reader_id", "taken_at", "db_id"], "copy").rows
    compare_cols = {
        column: name
        for column, name in ARTICLE_COLUMN_MAPPING.items()
        if column not in ("article_id", "search_id")
    }
    articles = tables.articles.join(files.select("db_id", "copy"), "db_id")
    current = articles.select(
        *_SNAPSHOT_KEY, "copy", struct(*compare_cols, "search_id").alias("new")
    )
    previous = articles.select(
        *_SNAPSHOT_KEY,
        (col("copy") + 1).alias("copy"),
        struct(*compare_cols).alias("old")
    )

    old, new = col("old"), col("new")
    changed_cols = labels_where(
        {
            name: ~old[column].eqNullSafe(new[column])
            for column, name in compare_cols.items()
        }
    )
    diff = current.join(previous, [*_SNAPSHOT_KEY, "copy"], "full").withColumns(
        {
            "change_kind": when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update"),
            "changed_columns": when(
                old.isNotNull() & new.isNotNull(), array_join(changed_cols, ",")
            ),
        }
    )
    changes = diff.filter(~col("changed_columns").eqNullSafe("")).join(
        files, ["reader_id", "copy"]
    )
    return changes.select(
        *FILE_METADATA_COLUMNS, "article_id", "change_kind", "changed_columns", "new.*"
    )
