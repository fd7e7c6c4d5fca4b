"""Table definitions for readers' SQLite databases, and parsing of database snapshots stored in a binary column.

Each task deserializes its snapshots into read-only, in-memory databases, so parallelism scales with
the number of snapshots. Standalone database files are read by :mod:`feedsift.sources.databases`.
"""

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift.errors import InvalidRequestError
from feedsift.plans.checkpoints import materialize
from feedsift.sources.tables import ARTICLE_COLUMNS, SEARCH_DOC_COLUMNS, SEARCH_FIELDS

# Output column names mapped to the source columns in the reader app's two tables.
ARTICLE_COLUMN_MAPPING = {
    "article_id": "uniqueID",
    "title": "title",
    "feed_name": "feedName",
    "author": "author",
    "url": "articleURL",
    "published_epoch": "publishedDate",
    "read_epoch": "mark_read_date",
    "read_flag": "read",
    "starred_flag": "starred",
    "archived_flag": "archived",
    "summary": "unrSummary",
    "html_zlib": "CompressedHtmlBlob",
    "search_id": "search_articles_rowid",
}
SEARCH_DOC_COLUMN_MAPPING = {
    "search_id": "rowid",
    "title": "title",
    "author": "author",
    "feed_name": "feedName",
    "body": "content",
}

# SQLite columns are dynamically typed, so every value is cast to its declared type.
_CAST_TEMPLATES = {
    "string": "CAST({0} AS TEXT)",
    "binary": "CAST({0} AS BLOB)",
    "double": "CASE WHEN {0} = CAST({0} AS REAL) OR typeof({0}) = 'integer' THEN CAST({0} AS REAL) END",
    "bigint": "CASE WHEN {0} = CAST({0} AS INTEGER) THEN CAST({0} AS INTEGER) END",
    "int": "CASE WHEN {0} = CAST({0} AS INTEGER) AND {0} >> 31 IN (0, -1) THEN CAST({0} AS INTEGER) END",
}

ROW_COLUMNS = ARTICLE_COLUMNS | SEARCH_DOC_COLUMNS
FILE_METADATA_COLUMNS = ("db_id", "reader_id", "taken_at")

_SIGNATURE = b"SQLite format 3\0"
_PAGE_SIZE_BYTES = slice(16, 18)
_JOURNAL_MODE_BYTES = slice(18, 20)
_ROWS_PER_BATCH = 2_000


class ReaderTables(NamedTuple):
    """The result of reading a set of databases: a status row per file, and the rows of the readable files."""

    files: DataFrame
    articles: DataFrame
    search_docs: DataFrame


class SourceTable(NamedTuple):
    """A SQLite table and the ``kind`` of its rows. ``names`` maps output columns to source columns."""

    name: str
    kind: str
    names: dict[str, str]

    def query(self) -> str:
        """Build the SQL that selects the mapped columns, cast to their declared types."""
        projection = ", ".join(
            _CAST_TEMPLATES[ROW_COLUMNS[column]].format(name)
            for column, name in self.names.items()
        )
        return f"SELECT {projection} FROM {self.name}"


def check_mapping(search_columns: Mapping[str, str] | None) -> None:
    """Raise if the search column mapping contains unknown search fields."""
    unknown_fields = set(search_columns or ()) - set(SEARCH_FIELDS)
    if unknown_fields:
        raise InvalidRequestError(
            f"Unknown search fields {sorted(unknown_fields)}; choose from {SEARCH_FIELDS}"
        )


def check_header(header: bytes, file_size: int) -> None:
    """Raise unless the header has the SQLite signature and the file size is a multiple of the page size."""
    if not header.startswith(_SIGNATURE):
        raise sqlite3.DatabaseError("not a SQLite file")
    page_size = int.from_bytes(header[_PAGE_SIZE_BYTES])
    if file_size % (page_size if page_size > 1 else 65_536):
        raise sqlite3.DatabaseError("the file ends in the middle of a page")


def harden_connection(connection: sqlite3.Connection) -> None:
    """Configure a connection for reading an untrusted database."""
    connection.text_factory = lambda raw: raw.decode(errors="replace")
    connection.executescript("PRAGMA trusted_schema = OFF; PRAGMA query_only = ON")


def check_integrity(connection: sqlite3.Connection) -> None:
    """Run a full integrity check, and raise if the database is corrupt."""
    (result,) = connection.execute("PRAGMA integrity_check(1)").fetchone()
    if result != "ok":
        raise sqlite3.DatabaseError(result)


def discover_source_tables(
    connection: sqlite3.Connection, mapping: Mapping[str, str] | None
) -> tuple[list[SourceTable], str | None]:
    """Return the articles table and, if usable, the search table, along with any search table error message."""
    cursor = connection.execute(
        "SELECT lower(name) FROM sqlite_master WHERE type = 'table'"
    )
    table_names = {name for (name,) in cursor}
    articles = SourceTable("articles", "article", ARTICLE_COLUMN_MAPPING)
    if "articles" not in table_names:
        raise sqlite3.DatabaseError("no articles table")
    connection.execute(f"{articles.query()} LIMIT 0")
    if "search_articles" not in table_names:
        return [articles], "no search table"
    try:
        return [
            articles,
            SourceTable(
                "search_articles",
                "search_doc",
                _resolve_search_columns(connection, mapping),
            ),
        ], None
    except sqlite3.Error as error:
        return [articles], str(error)


def _load(connection: sqlite3.Connection, db_file: bytes) -> None:
    """Deserialize a database into ``connection``, and raise if it is invalid or corrupt."""
    check_header(db_file, len(db_file))
    db_bytes = bytearray(db_file)
    # A WAL-mode database can only be opened in memory after its header is switched to rollback journal mode.
    db_bytes[_JOURNAL_MODE_BYTES] = b"\1\1"
    connection.deserialize(db_bytes)
    harden_connection(connection)
    check_integrity(connection)


def _select_rows(
    connection: sqlite3.Connection, table: SourceTable, columns: Sequence[str]
) -> list[dict]:
    if not columns:
        return []
    projected_table = table._replace(
        names={column: table.names[column] for column in columns}
    )
    return [
        dict(zip(columns, row), kind=table.kind)
        for row in connection.execute(projected_table.query())
    ]


def _resolve_search_columns(
    connection: sqlite3.Connection, mapping: Mapping[str, str] | None
) -> dict[str, str]:
    """Resolve search fields to source columns by explicit mapping, then by the app's default names, then by position."""
    source_columns = [
        name.lower()
        for _, name, *_ in connection.execute("PRAGMA table_info(search_articles)")
    ]
    expected = {
        field: SEARCH_DOC_COLUMN_MAPPING[field] for field in SEARCH_FIELDS
    } | dict(mapping or {})
    missing = [name for name in expected.values() if name.lower() not in source_columns]
    if missing and (mapping or len(source_columns) != len(SEARCH_FIELDS)):
        raise sqlite3.DatabaseError(
            f"the search table has {', '.join(source_columns)}, but not {', '.join(missing)}"
        )
    unmatched = (
        name for name in source_columns if name not in map(str.lower, expected.values())
    )
    resolved = {
        field: next(unmatched) if name in missing else name
        for field, name in expected.items()
    }
    return SEARCH_DOC_COLUMN_MAPPING | {
        field: f"`{name.replace('`', '``')}`" for field, name in resolved.items()
    }


def _read_file(
    db_file: bytes | None,
    article_columns: Sequence[str],
    doc_columns: Sequence[str],
    mapping: Mapping[str, str] | None,
) -> list[dict]:
    """Return a file's status row, followed by its data rows if it is readable."""
    status_row = {"kind": "file", "outcome": "ok", "problem": None}
    if db_file is None:
        return [status_row | {"outcome": "missing", "problem": "no file"}]
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            _load(connection, db_file)
            (articles, *search_tables), status_row["problem"] = discover_source_tables(
                connection, mapping
            )
            rows = _select_rows(connection, articles, article_columns)
        except (sqlite3.Error, UnicodeDecodeError) as error:
            return [status_row | {"outcome": "unreadable", "problem": str(error)}]
        try:
            for table in search_tables:
                rows += _select_rows(connection, table, doc_columns)
        except sqlite3.Error as error:
            status_row["problem"] = str(error)
    return [status_row, *rows]


def read_file_rows(
    reader_dbs: DataFrame,
    article_columns: Sequence[str] = tuple(ARTICLE_COLUMN_MAPPING),
    doc_columns: Sequence[str] = tuple(SEARCH_DOC_COLUMN_MAPPING),
    search_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Open each file once and return its rows, with the file's metadata and a ``kind`` column.

    Every file produces one ``file`` row with an ``outcome`` of ``ok``, ``missing`` or ``unreadable`` and
    the ``problem``, if any. A readable file also produces ``article`` and ``search_doc`` rows, for which
    only the requested columns are read. ``search_columns`` maps search fields to source column names;
    a file whose schema does not match it produces its articles and a ``problem``.
    """
    check_mapping(search_columns)
    metadata_columns = reader_dbs.drop("db_file").columns
    columns_ddl = "".join(
        f", {name} {ROW_COLUMNS[name]}"
        for name in dict.fromkeys([*article_columns, *doc_columns])
    )
    row_schema = StructType.fromDDL(
        f"kind string, outcome string, problem string{columns_ddl}"
    )
    arrow_schema = to_arrow_schema(row_schema).append(pa.field("file", pa.int32()))

    def attach_file_metadata(
        file_batch: pa.RecordBatch, rows: list[dict]
    ) -> pa.RecordBatch:
        *columns, file_indices = pa.RecordBatch.from_pylist(rows, arrow_schema).columns
        metadata = file_batch.select(metadata_columns).take(file_indices)
        return pa.record_batch(
            [*metadata.columns, *columns], names=[*metadata_columns, *row_schema.names]
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            buffered_rows = []
            for file_index, db_file in enumerate(file_batch["db_file"]):
                for row in _read_file(
                    db_file.as_py(), article_columns, doc_columns, search_columns
                ):
                    buffered_rows.append(row | {"file": file_index})
                    if len(buffered_rows) == _ROWS_PER_BATCH:
                        yield attach_file_metadata(file_batch, buffered_rows)
                        buffered_rows = []
            if buffered_rows:
                yield attach_file_metadata(file_batch, buffered_rows)

    schema = StructType([*reader_dbs.drop("db_file").schema, *row_schema])
    return reader_dbs.mapInArrow(read_files, schema)


def unpack(
    reader_dbs: DataFrame,
    article_columns: Sequence[str] = tuple(ARTICLE_COLUMN_MAPPING),
    doc_columns: Sequence[str] = tuple(SEARCH_DOC_COLUMN_MAPPING),
    search_columns: Mapping[str, str] | None = None,
) -> ReaderTables:
    """Split the output of :func:`read_file_rows` into three tables.

    Rowids are only unique within a file, so include ``db_id`` in the join key.
    """
    df = materialize(
        read_file_rows(reader_dbs, article_columns, doc_columns, search_columns)
    )
    return split_by_kind(
        df, reader_dbs.drop("db_file").columns, article_columns, doc_columns
    )


def split_by_kind(
    df: DataFrame,
    metadata_columns: Sequence[str],
    article_columns: Sequence[str] = tuple(ARTICLE_COLUMN_MAPPING),
    doc_columns: Sequence[str] = tuple(SEARCH_DOC_COLUMN_MAPPING),
) -> ReaderTables:
    """Split ``df`` by ``kind`` into three tables, each with ``metadata_columns`` and the columns for that kind."""

    def select_kind(kind: str, columns: Sequence[str]) -> DataFrame:
        return df.where(col("kind") == kind).select(*metadata_columns, *columns)

    return ReaderTables(
        select_kind("file", ["outcome", "problem"]),
        select_kind("article", article_columns),
        select_kind("search_doc", doc_columns),
    )
