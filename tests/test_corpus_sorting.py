"""Tests that corpus sorts scale their task count with text and blob volume, keeping task size bounded."""

import sqlite3
from contextlib import closing

from feedsift.jobs.readers import import_database
from feedsift.plans import shuffles
from feedsift.sources.reader_files import (
    ARTICLE_COLUMN_MAPPING,
    SEARCH_DOC_COLUMN_MAPPING,
)
from feedsift.sources.tables import read_table
from tests.odd_rows import article
from tests.support import small_layouts
from tests.test_index_sorting import max_rows_sorted_per_task


def test_import_database_bounds_rows_sorted_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 1_000)
    rows = [
        article(n, html_zlib=bytes(8_000), body="bike " * 1_600) for n in range(200)
    ]
    with closing(sqlite3.connect(tmp_path / "reader.db")) as connection:
        for table, column_mapping in {
            "articles": ARTICLE_COLUMN_MAPPING,
            "search_articles": SEARCH_DOC_COLUMN_MAPPING,
        }.items():
            columns, placeholders = ", ".join(column_mapping.values()), ", ".join(
                "?" * len(column_mapping)
            )
            connection.execute(
                f"CREATE TABLE {table}({columns.removeprefix('rowid, ')})"
            )
            values = [list(map(row.get, column_mapping)) for row in rows]
            connection.executemany(
                f"INSERT INTO {table}({columns}) VALUES ({placeholders})", values
            )
        connection.commit()
    with small_layouts():
        import_database(spark, f"{tmp_path}/reader.db", f"{tmp_path}/corpus")
    for table in ("articles", "search_docs"):
        assert read_table(spark, f"{tmp_path}/corpus", table).count() == len(rows)
        assert max_rows_sorted_per_task(tmp_path / "corpus", table) < 15
