"""Spark data source that reads readers' SQLite databases in place.

Each file is opened read-only by SQLite, together with its write-ahead log (WAL). Large files are
partitioned by rowid range, and each task reads its range in batches of a few megabytes, so neither
file size nor file count is limited by the memory of a single machine.

SQLite needs a local file system path that is valid on every node, i.e. a shared mount. Files in
other storage are staged to one first.
"""

import json
import os
import sqlite3
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    octet_length,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift.plans.checkpoints import materialize_with_metrics, new_scratch_path
from feedsift.plans.joins import broadcast_if_small
from feedsift.sources import reader_files
from feedsift.sources.files import Folder, path_exists
from feedsift.sources.reader_files import ROW_COLUMNS, ReaderTables, SourceTable

# Target bytes per task. Reduced, down to SMALLEST_TASK_BYTES, when it would leave cores idle.
TASK_BYTES = 64 << 20
SMALLEST_TASK_BYTES = 64 << 10
# Files up to this size get a full integrity check. In larger files, corruption surfaces only when a task hits it.
CHECKED_BYTES = 256 << 20
# Maximum size of a database that is serialized into a single binary value.
PACKED_BYTES = 1 << 30

_LOG, _JOURNAL = "-wal", "-journal"
_HELPERS = (_LOG, _JOURNAL, "-shm")
_MOUNTED_SCHEMES = ("", "file")
_ROWS_PER_TASK = 100_000
_PROBED_ROWS = 32
_BATCH_BYTES = 8 << 20
_ALL_IDS = (-(2**63), 2**63 - 1)
_READ_ERRORS = (sqlite3.Error, UnicodeDecodeError, OSError)


class _DatabaseFile(NamedTuple):
    """A database's ``uri``, with either its mounted ``path`` or a ``problem`` explaining why it has none."""

    uri: str
    path: str | None
    problem: str | None = None


class _FileState(NamedTuple):
    """File metadata for change detection. Times are in nanoseconds; the WAL header changes when the WAL is reused."""

    size: int
    modified: int
    log_header: bytes
    log_size: int
    log_modified: int


@dataclass
class _DatabasePartition(InputPartition):
    """One task's input: a rowid range of a table, or the file's status row plus, if unsplit, all of its rows."""

    file: _DatabaseFile
    split_at: _FileState | None = None
    table: SourceTable | None = None
    row_ids: tuple[int, int] = _ALL_IDS


class ReaderDatabases(DataSource):
    """The ``reader_databases`` format. :func:`read_databases` sets its options and splits its output into tables.

    Each row has its file's ``path`` and a ``kind``, as in :func:`feedsift.sources.reader_files.read_file_rows`.
    On a read error, a task emits a ``file`` row with the error message, so a bad file does not fail the job.
    """

    @classmethod
    def name(cls) -> str:
        return "reader_databases"

    def schema(self) -> str:
        columns_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in ROW_COLUMNS.items()
        )
        return f"taken_at timestamp, path string, kind string, outcome string, problem string, {columns_ddl}"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, **json.loads(self.options["settings"]))


class _Reader(DataSourceReader):
    def __init__(
        self,
        schema: StructType,
        files: list,
        search_columns: dict | None,
        task_bytes: int,
        cores: int,
    ):
        self._schema = to_arrow_schema(schema)
        self._files = [_DatabaseFile(*file) for file in files]
        self._search_columns = search_columns
        self._task_bytes = task_bytes
        self._cores = cores

    def partitions(self) -> list[_DatabasePartition]:
        sizes = [
            (
                _get_file_size(file.path) + _get_file_size(file.path + _LOG)
                if file.path
                else 0
            )
            for file in self._files
        ]
        task_bytes = min(
            self._task_bytes, max(sum(sizes) // self._cores, SMALLEST_TASK_BYTES)
        )
        splits = [
            self._split(file, task_bytes) if size > task_bytes else []
            for file, size in zip(self._files, sizes)
        ]
        return [
            split
            for file, file_splits in zip(self._files, splits)
            for split in file_splits or [_DatabasePartition(file)]
        ]

    def read(self, partition: _DatabasePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        uri, path, problem = partition.file
        metadata, outcome = {"path": uri}, "unreadable"
        try:
            if path:
                initial_state = partition.split_at or _get_file_state(path)
                metadata["taken_at"] = (
                    max(initial_state.modified, initial_state.log_modified) // 1_000
                )
                problem = yield from self._rows(partition, initial_state, metadata)
                _check_unchanged(
                    path, initial_state, ignore_appended=not partition.split_at
                )
                outcome = "ok"
        except FileNotFoundError:
            outcome, problem = "missing", "no file"
        except _READ_ERRORS as error:
            problem = str(error)
        if outcome != "ok" or not partition.table:
            status_row = metadata | {
                "kind": "file",
                "outcome": outcome,
                "problem": problem,
            }
            yield pa.RecordBatch.from_pylist([status_row], self._schema)

    def _split(self, file: _DatabaseFile, task_bytes: int) -> list[_DatabasePartition]:
        """Split a large file into partitions. On error, leave it unsplit so that its task reports the failure."""
        try:
            state = _get_file_state(file.path)
            with _open_read_only(file.path) as connection:
                tables, _ = reader_files.discover_source_tables(
                    connection, self._search_columns
                )
                ranges = [
                    (table, ids)
                    for table in tables
                    for ids in _row_id_ranges(connection, table, task_bytes)
                ]
        except _READ_ERRORS:
            return []
        return [
            _DatabasePartition(file, state),
            *[_DatabasePartition(file, state, *table_range) for table_range in ranges],
        ]

    def _rows(
        self, partition: _DatabasePartition, state: _FileState, metadata: dict
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's record batches, and return the reason the search table is unavailable, if any."""
        with _open_read_only(partition.file.path) as connection:
            if partition.table:
                query = f"{partition.table.query()} WHERE rowid BETWEEN ? AND ?"
                return (
                    yield from self._batches(
                        connection.execute(query, partition.row_ids),
                        partition.table,
                        metadata,
                    )
                )
            if state.size <= CHECKED_BYTES:
                reader_files.check_integrity(connection)
            tables, problem = reader_files.discover_source_tables(
                connection, self._search_columns
            )
            for table in [] if partition.split_at else tables:
                yield from self._batches(
                    connection.execute(table.query()), table, metadata
                )
            return problem

    def _batches(
        self, cursor: sqlite3.Cursor, table: SourceTable, metadata: dict
    ) -> Iterator[pa.RecordBatch]:
        while rows := _fetch_batch(cursor):
            constants = (
                dict.fromkeys(self._schema.names) | metadata | {"kind": table.kind}
            )
            columns = {name: [value] * len(rows) for name, value in constants.items()}
            yield pa.RecordBatch.from_pydict(
                columns | dict(zip(table.names, zip(*rows))), self._schema
            )


def read_databases(
    spark: SparkSession,
    paths: Sequence[str],
    search_columns: Mapping[str, str] | None = None,
    staging_dir: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> ReaderTables:
    """Return a status row for each database at ``paths``, and all committed rows of those that were read in full.

    Each path is a file, a directory or a glob; a path that matches nothing is reported as ``missing``.
    Every row includes its file's ``db_id, reader_id, taken_at, path``. Files in the same directory are
    treated as snapshots of one reader, timestamped by the last modification of the file or its WAL.

    No locks are taken and nothing is written next to a database. If the app rewrites a database during
    the read, or commits to one that is split across tasks, it is reported as ``unreadable`` rather than
    loaded in an inconsistent state. Files that are not on a mount are copied to ``staging_dir``, which
    defaults to the shared checkpoint directory.
    """
    reader_files.check_mapping(search_columns)
    settings = {
        "files": _resolve_database_files(spark, paths, staging_dir),
        "search_columns": search_columns and dict(search_columns),
        "task_bytes": task_bytes,
        "cores": spark.sparkContext.defaultParallelism,
    }
    spark.dataSource.register(ReaderDatabases)
    source_df = _with_file_ids(
        spark.read.load(format=ReaderDatabases.name(), settings=json.dumps(settings))
    )
    has_failed = col("outcome") != "ok"
    df, (failed_bytes,) = materialize_with_metrics(
        source_df, F.sum(when(has_failed, octet_length("path") + 64))
    )

    files_df, *tables = reader_files.split_by_kind(
        df, [*reader_files.FILE_METADATA_COLUMNS, "path"]
    )
    if failed_bytes:
        failed_paths_df = broadcast_if_small(
            files_df.where(has_failed).select("path"), failed_bytes
        )
        tables = [
            table.join(failed_paths_df, "path", "left_anti").select(table.columns)
            for table in tables
        ]
        worst_status = max_by(struct(*files_df.columns), struct(has_failed, "problem"))
        files_df = (
            files_df.groupBy("path")
            .agg(worst_status.alias("report"))
            .select("report.*")
        )
    return ReaderTables(files_df, *tables)


def pack_databases(
    spark: SparkSession, paths: Sequence[str], staging_dir: str | None = None
) -> DataFrame:
    """Serialize the databases at ``paths``, including committed WAL data, as ``reader_dbs`` rows with their ``path``.

    ``db_file`` is empty for a database that cannot be opened or is larger than ``PACKED_BYTES``.
    """

    def serialize_database(uri: str, path: str | None, problem: str | None) -> dict:
        row = {"path": uri, "db_file": b""}
        try:
            if path:
                state = _get_file_state(path)
                row["taken_at"] = max(state.modified, state.log_modified) // 1_000
                with _open_read_only(path) as connection:
                    db_bytes = (
                        connection.serialize()
                        if state.size + state.log_size <= PACKED_BYTES
                        else b""
                    )
                _check_unchanged(path, state, ignore_appended=True)
                row["db_file"] = db_bytes
        except _READ_ERRORS as error:
            row["db_file"] = None if isinstance(error, FileNotFoundError) else b""
        return row

    files = _resolve_database_files(spark, paths, staging_dir)
    return _with_file_ids(
        _map_files(
            spark,
            files,
            serialize_database,
            "taken_at timestamp, path string, db_file binary",
        )
    )


def _with_file_ids(df: DataFrame) -> DataFrame:
    parent_dir = regexp_replace("path", "[^/]*$", "")
    return df.select(
        xxhash64("path", "taken_at").alias("db_id"),
        xxhash64(parent_dir).alias("reader_id"),
        "*",
    )


def _map_files(
    spark: SparkSession,
    files: Sequence[_DatabaseFile],
    work: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each file on the executors, producing one row per file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([work(**file)], arrow_schema)

    files_df = spark.createDataFrame(
        list(map(tuple, files)), "uri string, path string, problem string"
    )
    return files_df.mapInArrow(process_batches, schema)


def _resolve_database_files(
    spark: SparkSession, paths: Sequence[str], staging_dir: str | None
) -> list[_DatabaseFile]:
    """Resolve each database at ``paths`` to a path that SQLite can open, staging remote files as needed."""
    existing_paths = [path for path in paths if path_exists(spark, path)]
    listed_uris = (
        spark.read.load(existing_paths, format="binaryFile").inputFiles()
        if existing_paths
        else []
    )
    missing_uris = [
        quote(Folder(spark, path).uri(), safe=":/")
        for path in set(paths) - set(existing_paths)
    ]
    uris = {
        uri.rpartition("-")[0] if uri.endswith(_HELPERS) else uri
        for uri in [*listed_uris, *missing_uris]
    }
    files = [
        _DatabaseFile(uri.replace("file:///", "file:/", 1), _mounted_path(uri))
        for uri in sorted(uris)
    ]
    remote_files = [file for file in files if not file.path]
    if not remote_files:
        return files
    target_dir = _mounted_path(
        quote(
            Folder(spark, staging_dir or new_scratch_path(spark, "staged")).uri(),
            safe=":/",
        )
    )

    def stage_file(uri: str, **_) -> dict:
        try:
            return {"uri": uri, "path": _copy_to_staging(uri, target_dir)}
        except (OSError, pa.ArrowException) as error:
            return {"uri": uri, "problem": str(error)}

    staged_rows = _map_files(
        spark, remote_files, stage_file, "uri string, path string, problem string"
    ).collect()
    return [file for file in files if file.path] + [
        _DatabaseFile(*row) for row in staged_rows
    ]


def _mounted_path(uri: str) -> str | None:
    parsed_uri = urlparse(uri)
    return unquote(parsed_uri.path) if parsed_uri.scheme in _MOUNTED_SCHEMES else None


def _copy_to_staging(uri: str, staging_dir: str | None) -> str:
    """Stream a database and its logs to a mounted directory. If the source is missing, the returned path won't exist."""
    if not staging_dir:
        raise OSError(
            "SQLite can only open files on a mount; give a mounted staging folder"
        )
    source_fs, source_path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    os.makedirs(staging_dir, exist_ok=True)
    staged_path = f"{staging_dir}/{uuid.uuid4().hex}.db"
    for suffix in ("", _LOG, _JOURNAL):
        if source_fs.get_file_info(source_path + suffix).is_file:
            fs.copy_files(
                source_path + suffix, staged_path + suffix, source_filesystem=source_fs
            )
    return staged_path


def _get_file_size(path: str) -> int:
    return os.path.getsize(path) if os.path.exists(path) else 0


def _get_file_state(path: str) -> _FileState:
    db_stat = os.stat(path)
    try:
        with open(path + _LOG, "rb") as wal:
            wal_stat = os.fstat(wal.fileno())
            return _FileState(
                db_stat.st_size,
                db_stat.st_mtime_ns,
                wal.read(32),
                wal_stat.st_size,
                wal_stat.st_mtime_ns,
            )
    except FileNotFoundError:
        return _FileState(db_stat.st_size, db_stat.st_mtime_ns, b"", 0, 0)


def _check_unchanged(path: str, before: _FileState, *, ignore_appended: bool) -> None:
    """Raise if the database has changed since ``before``.

    ``ignore_appended`` is only safe for single-connection reads: a connection never sees WAL appends
    made after it was opened, but a later connection would.
    """
    current_state = _get_file_state(path)
    if ignore_appended:
        current_state = current_state._replace(
            log_size=before.log_size, log_modified=before.log_modified
        )
    if current_state != before:
        raise sqlite3.OperationalError("the database changed while it was read")


@contextmanager
def _open_read_only(path: str) -> Iterator[sqlite3.Connection]:
    """Open a connection that modifies neither the database file nor its directory.

    In exclusive locking mode with file locks disabled, SQLite keeps the WAL index in process memory.
    """
    with open(path, "rb") as file:
        reader_files.check_header(file.read(100), os.fstat(file.fileno()).st_size)
    is_in_use = os.path.exists(path + _LOG) or os.path.exists(path + _JOURNAL)
    uri = f"{Path(path).as_uri()}?mode=ro&{'vfs=unix-none' if is_in_use else 'immutable=1'}"
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        connection.setconfig(sqlite3.SQLITE_DBCONFIG_NO_CKPT_ON_CLOSE)
        connection.execute("PRAGMA locking_mode = EXCLUSIVE")
        reader_files.harden_connection(connection)
        yield connection


def _row_id_ranges(
    connection: sqlite3.Connection, table: SourceTable, task_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield rowid ranges that cover a table, each about ``task_bytes`` in size as estimated from its first rows.

    For dense rowids, the upper bound is computed from the target row count, so only a few pages are read.
    For sparse rowids, it is found with an ``OFFSET`` scan. Either way, no range exceeds the target row count.
    """
    row_size_sql = " + ".join(
        f"coalesce(length({name}), 0)" for name in table.names.values()
    )
    scan_sql = f"FROM {table.name} WHERE rowid >= ? ORDER BY rowid LIMIT"
    start, max_row_id = _ALL_IDS
    while sample := connection.execute(
        f"SELECT rowid, {row_size_sql} {scan_sql} {_PROBED_ROWS}", [start]
    ).fetchall():
        ids, sizes = zip(*sample)
        row_count = min(task_bytes * len(ids) // (sum(sizes) + 1) + 1, _ROWS_PER_TASK)
        if ids[-1] - ids[0] < 2 * len(ids):
            end = min(ids[0] + row_count - 1, max_row_id)
        else:
            cursor = connection.execute(
                f"SELECT rowid {scan_sql} 1 OFFSET ?", [start, row_count - 1]
            )
            (end,) = cursor.fetchone() or [max_row_id]
        yield start, end
        if end == max_row_id:
            return
        start = end + 1


def _fetch_batch(cursor: sqlite3.Cursor) -> list[tuple]:
    rows, batch_bytes = [], 0
    while batch_bytes < _BATCH_BYTES and (row := cursor.fetchone()):
        rows.append(row)
        batch_bytes += sum(
            len(value) + 32 if isinstance(value, str | bytes) else 32 for value in row
        )
    return rows
