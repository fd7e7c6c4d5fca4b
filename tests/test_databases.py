"""Tests for reading databases that are too large for one task. All databases and any corruption are synthetic."""

import os
import random
import sqlite3
from collections import Counter
from contextlib import closing
from itertools import pairwise
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from feedsift.errors import FeedsiftError
from feedsift.jobs.readers import import_database
from feedsift.jobs.searches import search
from feedsift.sources import databases, reader_files
from feedsift.sources.databases import read_databases
from tests import odd_rows
from tests.support import assert_same_rows, column

ROW_IDS = [
    -(2**63),
    -5,
    *range(1, 400),
    *range(10**6, 10**9, 4 * 10**6),
    *range(2**40, 2**40 + 300),
    2**63 - 1,
]


def write_database(path, row_ids=ROW_IDS):
    """Write a database with a real FTS5 table, inserting one article and one search row per ID."""
    path.write_bytes(
        odd_rows.build_database(
            [], None, "CREATE VIRTUAL TABLE search_articles USING fts5(a, b, c, d)"
        )
    )
    with closing(sqlite3.connect(path)) as connection, connection:
        for row_id in row_ids:
            connection.execute(
                "INSERT INTO articles(rowid, uniqueID, archived, CompressedHtmlBlob, search_articles_rowid) "
                "VALUES (:id, 'a' || :id, 0, :blob, :id)",
                {"id": row_id, "blob": make_html_blob(row_id)},
            )
            connection.execute(
                "INSERT INTO search_articles(rowid, d) VALUES (?, ?)",
                [row_id, f"w{row_id} " * 60],
            )
    return path


def make_html_blob(row_id):
    return odd_rows.compress_html(
        f"<p>{random.Random(row_id).randbytes(700).hex()}</p>"
    )


def collect_file_outcomes(tables):
    return {
        unquote(row.path).rpartition("/")[2]: row.outcome
        for row in tables.files.collect()
    }


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1), st.integers(1, 150), st.integers(1, 99)
        ),
        max_size=5,
    )
)
def test_row_id_ranges_cover_each_row_once_with_bounded_size(id_sequences):
    row_ids = {
        min(start + step * i, 2**63 - 1)
        for start, count, step in id_sequences
        for i in range(count)
    }
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE rows(text)")
        connection.executemany(
            "INSERT INTO rows(rowid, text) VALUES (?, 'ten bytes.')", zip(row_ids)
        )
        table = reader_files.SourceTable("rows", "row", {"body": "text"})
        ranges = list(databases._row_id_ranges(connection, table, 400))
    assert all(last + 1 == start for (_, last), (start, _) in pairwise(ranges))
    sizes = [
        sum(start <= row_id <= last for row_id in row_ids) for start, last in ranges
    ]
    assert (
        sum(sizes) == len(row_ids)
        and max(sizes, default=0) <= 40
        and len(ranges) <= len(row_ids) / 20 + 6
    )


def test_splits_file_across_tasks_without_losing_rows(spark, tmp_path):
    tables = read_databases(
        spark, [str(write_database(tmp_path / "one.db"))], task_bytes=70_000
    )
    assert (
        collect_file_outcomes(tables) == {"one.db": "ok"}
        and tables.articles.select("db_id").distinct().count() == 1
    )
    assert_same_rows(
        tables.articles.select("search_id", "html_zlib"),
        [(row_id, make_html_blob(row_id)) for row_id in ROW_IDS],
    )
    assert sorted(column(tables.search_docs, "search_id")) == ROW_IDS
    for df in (tables.articles, tables.search_docs):
        rows_per_task = Counter(
            column(df.select(spark_partition_id().alias("task")), "task")
        )
        assert len(rows_per_task) > 5 and max(rows_per_task.values()) < len(ROW_IDS) / 3
    assert os.listdir(tmp_path) == ["one.db"]


def test_skips_file_with_corrupt_page_without_affecting_other_files(spark, tmp_path):
    write_database(tmp_path / "sound.db", [1, 2])
    (tmp_path / "only a log.db-wal").write_bytes(b"left behind")
    with write_database(tmp_path / "damaged.db").open("r+b") as file:
        file.seek(200 * 4096)
        file.write(b"\xff" * 8 * 4096)
        # A file this large skips the upfront check, so the tasks that read its intact ranges succeed.
        file.truncate(databases.CHECKED_BYTES + 4096)
    tables = read_databases(spark, [str(tmp_path)], task_bytes=200_000)
    assert collect_file_outcomes(tables) == {
        "sound.db": "ok",
        "damaged.db": "unreadable",
        "only a log.db": "missing",
    }
    assert (
        tables.files.count() == 3
        and tables.articles.count() == tables.search_docs.count() == 2
    )
    with pytest.raises(FeedsiftError, match="damaged.db: .*malformed"):
        import_database(spark, str(tmp_path / "damaged.db"), str(tmp_path / "corpus"))


def test_reports_concurrent_commit_during_partitioned_read(spark, tmp_path):
    path = write_database(tmp_path / "busy.db")
    schema = StructType.fromDDL(databases.ReaderDatabases({}).schema())
    reader = databases._Reader(schema, [("busy", str(path))], None, 200_000, 1)

    def collect_errors(partition):
        return {
            error
            for batch in reader.read(partition)
            for error in batch["problem"].to_pylist()
        } - {None}

    with closing(sqlite3.connect(path, autocommit=True)) as writer:
        writer.executescript(
            "PRAGMA journal_mode = WAL; UPDATE articles SET read = 0 WHERE rowid = 1"
        )
        first_partition, second_partition = reader.partitions()[1:3]
        assert not collect_errors(first_partition)
        writer.execute("UPDATE articles SET read = 1 WHERE rowid = 1")
        assert collect_errors(second_partition) == {
            "the database changed while it was read"
        }


def test_stages_remote_file_on_mounted_storage(spark, tmp_path, monkeypatch):
    (tmp_path / "remote").mkdir()
    write_database(tmp_path / "remote" / "far.db", [1, 2, 3])
    original_mounted_path = databases._mounted_path
    monkeypatch.setattr(
        databases,
        "_mounted_path",
        lambda uri: None if "/remote" in uri else original_mounted_path(uri),
    )
    paths = [f"{tmp_path}/remote", f"{tmp_path}/remote/gone.db"]
    tables = read_databases(spark, paths)
    assert (
        collect_file_outcomes(tables) == {"far.db": "ok", "gone.db": "missing"}
        and tables.articles.count() == 3
    )
    assert (
        "mounted"
        in read_databases(spark, paths, staging_dir=f"{tmp_path}/remote")
        .files.first()
        .problem
    )


def test_empty_directory_returns_empty_tables(spark, tmp_path):
    assert [table.count() for table in read_databases(spark, [str(tmp_path)])] == [
        0,
        0,
        0,
    ]
