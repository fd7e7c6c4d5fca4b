"""Tests for ingesting and querying readers' SQLite database files."""

import sqlite3
from collections import Counter
from contextlib import closing

import pytest

from feedsift import Store, cli
from feedsift.errors import FeedsiftError
from feedsift.jobs import readers as reader_jobs
from feedsift.jobs.searches import search
from feedsift.queries import readers
from feedsift.sources.databases import read_databases
from tests import brute_force, odd_rows
from tests.support import assert_same_rows, column, write_tables


def get_readable_files(data):
    """Yield each readable database file with its articles and search documents, oldest first."""
    for file in sorted(
        data.rows("reader_dbs"), key=lambda row: (row["taken_at"], row["db_id"])
    ):
        if tables := brute_force.read_database(file["db_file"]):
            yield file, *tables


def parse_status_flags(article: dict) -> list[bool | None]:
    return [
        {0: False, 1: True}.get(article[name])
        for name in ("read_flag", "starred_flag", "archived_flag")
    ]


def test_ingest_reader_dbs(spark, data):
    expected = [
        (
            file["db_id"],
            file["reader_id"],
            *[
                row[name]
                for name in ("article_id", "title", "feed_name", "author", "url")
            ],
            brute_force.format_utc(row["published_epoch"]),
            brute_force.format_utc(row["read_epoch"]),
            *parse_status_flags(row),
            row["summary"],
            len(row["html_zlib"] or b""),
            row["search_id"],
        )
        for file, articles, _ in get_readable_files(data)
        for row in articles
    ]
    assert_same_rows(readers.ingest_reader_dbs(spark, data.path), expected)


def test_ingest_preserves_blobs_and_search_docs_and_reports_file_outcomes(
    spark, odd, tmp_path
):
    ingested = reader_jobs.ingest_reader_dbs(spark, odd.path, str(tmp_path))
    store = Store(spark, str(tmp_path))
    files = list(get_readable_files(odd))
    assert_same_rows(
        ingested.select("db_id", "article_id", "html_zlib"),
        [
            (file["db_id"], row["article_id"], row["html_zlib"])
            for file, articles, _ in files
            for row in articles
        ],
    )
    assert_same_rows(
        store.read("reader_search_docs").drop("reader_id", "taken_at"),
        [
            (file["db_id"], search_id, *texts)
            for file, _, docs in files
            for search_id, texts in docs.items()
        ],
    )
    failures = (
        store.read("reader_files")
        .filter("outcome != 'ok' and problem is not null")
        .select("db_id", "outcome")
    )
    assert_same_rows(
        failures,
        [(6, "missing"), *[(db_id, "unreadable") for db_id in (4, 5, 7, 8, 9)]],
    )


def test_reader_db_stats(spark, data):
    expected = {
        file["db_id"]: (
            file["reader_id"],
            "missing" if file["db_file"] is None else "unreadable",
            *[None] * 5,
        )
        for file in data.rows("reader_dbs")
    }
    for file, articles, _ in get_readable_files(data):
        unarchived = [row for row in articles if row["archived_flag"] == 0]
        flag_filters = [("read_flag", 1), ("read_flag", 0), ("starred_flag", 1)]
        counts = [
            sum(row[flag] == value for row in unarchived)
            for flag, value in flag_filters
        ]
        feeds = {row["feed_name"] for row in unarchived} - {None}
        expected[file["db_id"]] = (
            file["reader_id"],
            "ok",
            len(unarchived),
            *counts,
            len(feeds),
        )
    assert_same_rows(
        readers.reader_db_stats(spark, data.path),
        [(db_id, *row) for db_id, row in expected.items()],
    )


def test_search_reader_dbs(spark, data):
    expected = []
    for file, articles, docs in get_readable_files(data):
        tokens = {
            key: {token for text in texts for token in brute_force.tokens(text)}
            for key, texts in docs.items()
        }
        matching_ids = {
            key for key in docs if tokens[key] & {"bicycle", "bike", "cycling"}
        }
        hits = [
            row
            for row in articles
            if row["archived_flag"] == 0 and row["search_id"] in matching_ids
        ]
        latest_hits = brute_force.sort_latest_first(hits, "published_epoch")[:20]
        expected += [
            (file["db_id"], rank, row["article_id"], row["title"])
            for rank, row in enumerate(latest_hits, 1)
        ]
    assert_same_rows(readers.search_reader_dbs(spark, data.path), expected)


def test_merge_reader_snapshots(spark, data):
    latest = {}
    snapshot_counts = Counter()
    last_db_id = {}
    for file, articles, _ in get_readable_files(data):
        last_db_id[file["reader_id"]] = file["db_id"]
        for row in articles:
            key = (file["reader_id"], row["article_id"])
            latest[key] = (
                file["db_id"],
                row["title"],
                row["feed_name"],
                *parse_status_flags(row),
            )
            snapshot_counts[key] += 1
    expected = [
        (*key, *state, snapshot_counts[key], state[0] == last_db_id[key[0]])
        for key, state in latest.items()
    ]
    assert_same_rows(readers.merge_reader_snapshots(spark, data.path), expected)


def test_diff_reader_snapshots(spark, data):
    columns = "title feedName author articleURL publishedDate mark_read_date read starred archived unrSummary".split()
    columns += ["CompressedHtmlBlob"]
    expected, prev = [], {}
    for file, articles, _ in get_readable_files(data):
        old, new = prev.get(file["reader_id"], {}), {
            row["article_id"]: list(row.values())[1:-1] for row in articles
        }
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change_kind = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                changed_columns = [
                    name
                    for name, a, b in zip(columns, old.get(key, []), new.get(key, []))
                    if a != b
                ]
                expected.append(
                    (
                        file["db_id"],
                        file["reader_id"],
                        key,
                        change_kind,
                        ",".join(changed_columns) or None,
                    )
                )
        prev[file["reader_id"]] = new
    assert_same_rows(
        readers.diff_reader_snapshots(spark, data.path).drop("taken_at"), expected
    )


@pytest.fixture
def open_database(tmp_path):
    """Yield the path of a database mid-transaction: one article in the main file, nine in the WAL, more uncommitted."""
    path = tmp_path / "my files" / "reader.db"
    path.parent.mkdir()
    path.write_bytes(odd_rows.build_database([odd_rows.article(1)], None))
    with closing(sqlite3.connect(path, autocommit=True)) as writer:
        writer.executescript(
            """PRAGMA journal_mode = WAL; PRAGMA cache_size = 1;
            CREATE VIRTUAL TABLE search_articles USING fts5(headline, "by line", source, story)"""
        )
        for number in range(2, 60):
            if number == 11:
                writer.execute("BEGIN")
            writer.execute(
                "INSERT INTO search_articles(rowid, headline, story) VALUES (?, 'top', 'bike')",
                [number],
            )
            writer.execute(
                "INSERT INTO articles(uniqueID, unrSummary) VALUES (?, ?)",
                [f"e{number:02}", "x" * 9000],
            )
        yield path


def test_import_reads_exactly_committed_rows_from_open_database(
    spark, open_database, tmp_path
):
    files = [open_database, open_database.with_name("reader.db-wal")]
    original_bytes = [file.read_bytes() for file in files]
    assert (
        reader_jobs.import_database(spark, str(open_database), str(tmp_path / "corpus"))
        .first()
        .problem
        is None
    )
    articles, docs = Store(spark, str(tmp_path / "corpus")).read_together(
        "articles", "search_docs"
    )
    assert sorted(column(articles, "article_id")) == [
        f"e{number:02}" for number in range(1, 11)
    ]
    assert_same_rows(
        docs, [(number, "top", None, None, "bike") for number in range(2, 11)]
    )
    assert [file.read_bytes() for file in files] == original_bytes


def test_corrupt_wal_recovery_matches_sqlite(spark, open_database, tmp_path):
    db_bytes = open_database.read_bytes()
    wal = open_database.with_name("reader.db-wal").read_bytes()
    # Deliberately corrupt each WAL copy by truncating it or flipping one bit.
    corrupt_wals = [wal[:length] for length in (0, 20, 5_000, 90_000)]
    corrupt_wals += [
        wal[:offset] + bytes([wal[offset] ^ 1]) + wal[offset + 1 :]
        for offset in (9, 17, 150_000)
    ]
    paths = [tmp_path / f"{number}.db" for number in range(1 + len(corrupt_wals))]
    for path, wal_copy in zip(paths, [wal, *corrupt_wals]):
        path.write_bytes(db_bytes)
        path.with_suffix(".db-wal").write_bytes(wal_copy)
    original_bytes = {file: file.read_bytes() for file in tmp_path.glob("*.db*")}
    loaded = (
        read_databases(spark, [f"{tmp_path}/*.db"])
        .articles.select("path", "article_id")
        .collect()
    )
    assert {
        file: file.read_bytes() for file in tmp_path.glob("*.db*")
    } == original_bytes
    recovered = []
    for path in paths:
        with closing(sqlite3.connect(path)) as connection:
            recovered += connection.execute(
                "SELECT ?, uniqueID FROM articles", [f"file:{path}"]
            )
    assert_same_rows(loaded, recovered)
    assert len(set(Counter(path for path, _ in recovered).values())) > 2


def test_ingest_reports_every_database_and_isolates_failures(
    spark, open_database, tmp_path
):
    open_database.with_name("empty.db").touch()
    open_database.with_name("usual.db").write_bytes(
        odd_rows.build_database([odd_rows.article(1)], [])
    )
    paths = [str(open_database.parent), str(tmp_path / "absent.db")]
    column_mapping = '{"title": "story", "author": "by line", "feed_name": "source", "body": "headline"}'
    assert (
        cli.main(
            [
                "ingest-databases",
                *paths,
                str(tmp_path / "out"),
                "--search-columns",
                column_mapping,
            ]
        )
        == 0
    )
    store = Store(spark, str(tmp_path / "out"))
    files, articles, docs = store.read_together(
        "reader_files", "reader_articles", "reader_search_docs"
    )
    assert {
        row.path.rpartition("/")[2]: (row.outcome, (row.problem or "")[-24:])
        for row in files.collect()
    } == {
        "reader.db": ("ok", ""),
        "usual.db": ("ok", "y line, source, headline"),
        "empty.db": ("unreadable", "not a SQLite file"),
        "absent.db": ("missing", "no file"),
    }
    assert articles.count() == 11 and column(docs, "title") == ["bike"] * 9


def test_snapshot_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    for batch_id, files in enumerate(
        [odd_rows.READER_DBS[1::2], odd_rows.READER_DBS[::2], odd_rows.READER_DBS]
    ):
        batch = write_tables(tmp_path / f"part{batch_id}", reader_dbs=files)
        merged = reader_jobs.merge_reader_snapshots(
            spark, batch.path, str(tmp_path / "stepwise")
        )
    assert_same_rows(
        merged,
        reader_jobs.merge_reader_snapshots(spark, odd.path, str(tmp_path / "at_once")),
    )


def test_wal_mode_database_with_fts5_table_imports_as_corpus(spark, tmp_path):
    path = tmp_path / "files" / "reader.db"
    path.parent.mkdir()
    path.write_bytes(
        odd_rows.build_database(
            [odd_rows.article(1, title=5, published_epoch="soon")], None
        )
    )
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript("""PRAGMA journal_mode = WAL;
            CREATE VIRTUAL TABLE search_articles USING fts5(title, author, feedName, content);
            INSERT INTO search_articles VALUES ('t', 'a', 'f', 'A gravel bike')""")
    original_bytes = path.read_bytes()
    reader_jobs.import_database(spark, str(path), str(tmp_path / "corpus"))
    hits = search(spark, str(tmp_path / "corpus"), "bike").select(
        "title", "published", "matched_text"
    )
    assert_same_rows(hits, [("5", None, "A gravel [bike]")])

    reader_jobs.gather_databases(spark, str(path.parent), str(tmp_path / "gathered"))
    assert column(
        readers.reader_db_stats(spark, str(tmp_path / "gathered")), "total_articles"
    ) == [1]
    assert path.read_bytes() == original_bytes


def test_importing_non_sqlite_file_raises_clear_error(spark, tmp_path):
    (tmp_path / "notes.db").write_text("just some notes")
    with pytest.raises(FeedsiftError, match="not a SQLite file"):
        reader_jobs.import_database(
            spark, str(tmp_path / "notes.db"), str(tmp_path / "corpus")
        )
