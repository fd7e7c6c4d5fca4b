"""Output directories with atomic multi-table commits.

Spark writes each run's rows as an ordinary dataset, ``<table>/commit=<n>/``. A small manifest in
``_commits/``, written last, lists the datasets that make up each table. An interrupted run
therefore leaves the previous tables readable, and a rerun never exposes duplicate rows. Nothing is
ever overwritten or deleted. A store supports one writer at a time and any number of readers.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import LongType, StructType

from feedsift.errors import MissingTableError
from feedsift.plans.checkpoints import releasing_shuffles, to_single_partition_if_small
from feedsift.plans.lookups import ScanFilter
from feedsift.sources.files import Folder
from feedsift.sources.layouts import (
    BucketLayout,
    Layout,
    RangeLayout,
    files_in_range,
    deserialize_layout,
)


@dataclass
class _TableMetadata:
    """A table's manifest entry. Each commit in ``upserts`` supersedes older rows whose keys it wrote to ``keys_in``."""

    schema: dict
    file_format: str
    commits: list[int] = field(default_factory=list)
    upserts: list[int] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    keys_in: str | None = None
    layout: Layout | None = None

    def __post_init__(self):
        if isinstance(self.layout, dict):
            self.layout = deserialize_layout(self.layout)


class StreamProgress(NamedTuple):
    """A stream's last committed batch id and its number of committed batches."""

    last_batch: int = -1
    batch_count: int = 0


@dataclass
class _Manifest:
    number: int = 0
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    progress: StreamProgress = StreamProgress()
    notes: dict = field(default_factory=dict)


def _commit_marker_path(number: int, stage: str) -> str:
    return f"_commits/{number:010}.{stage}"


def _dataset_path(path: str, name: str, number: int) -> str:
    return f"{path}/{name}/commit={number}"


class Snapshot:
    """A view of a store's tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, path: str, manifest: _Manifest):
        self.spark, self.path = spark, path
        self.number = manifest.number
        self.notes = manifest.notes
        self._tables = manifest.tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def columns(self, name: str) -> list[str]:
        """Return a table's column names."""
        return StructType.fromJson(self._table(name).schema).names

    def commits(self, name: str) -> list[int]:
        """Return the numbers of the commits that wrote a table's datasets."""
        return self._table(name).commits

    def read(self, name: str, only: ScanFilter | None = None) -> DataFrame:
        """Read a table, optionally filtered by ``only``. Files pruned by the table's layout are never listed."""
        return self.still_current(name, self.written(name, only))

    def written(self, name: str, only: ScanFilter | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``commit`` column and rows superseded by later upserts."""
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        layout = table.layout
        paths = [_dataset_path(self.path, name, number) for number in table.commits]
        if (
            only
            and isinstance(layout, RangeLayout)
            and list(layout.key[: len(only.columns)]) == list(only.columns)
        ):
            paths = [
                file
                for path in paths
                for file in files_in_range(self.spark, path, only.may_hold)
            ]
        if isinstance(layout, BucketLayout) and len(paths) == 1:
            df = layout.read(self.spark, paths[0], schema)
        else:
            df = self._load(name, paths, schema, table.file_format)
        return df.filter(only.condition) if only else df

    def still_current(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out rows superseded by a later commit. ``df`` must have the table's key columns and ``commit``."""
        table = self._table(name)
        if table.upserts:
            keys_df = self._replaced_keys(table, StructType.fromJson(table.schema))
            key_conditions = [df[column] == keys_df[column] for column in table.key]
            df = df.join(
                keys_df,
                [*key_conditions, df["commit"] < keys_df["commit"]],
                "left_anti",
            )
        return df.drop("commit")

    def history(self, name: str) -> DataFrame:
        """Return every row version since the table was last fully rewritten.

        A version is valid from commit ``since`` up to commit ``until``, which is null for current rows.
        """
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        paths = [_dataset_path(self.path, name, number) for number in table.commits]
        df = self._load(name, paths, schema, table.file_format).withColumnRenamed(
            "commit", "since"
        )
        if not table.upserts:
            return df.selectExpr("*", "bigint(null) as until")
        upserts_df = (
            self._replaced_keys(table, schema)
            .groupBy(*table.key)
            .agg(collect_set("commit").alias("ends"))
        )
        until_expr = "array_min(filter(ends, number -> number > since)) as until"
        return (
            df.join(upserts_df, table.key, "left")
            .selectExpr("*", until_expr)
            .drop("ends")
        )

    def _replaced_keys(self, table: _TableMetadata, schema: StructType) -> DataFrame:
        paths = [
            _dataset_path(self.path, table.keys_in, number) for number in table.upserts
        ]
        return self._load(
            table.keys_in,
            paths,
            StructType([schema[column] for column in table.key]),
            "parquet",
        )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise MissingTableError(name, self.path)
        return self._tables[name]

    def _load(
        self, name: str, paths: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        read_schema = StructType(list(schema)).add("commit", LongType())
        if not paths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        return self.spark.read.load(
            paths,
            format=file_format,
            schema=read_schema,
            basePath=f"{self.path}/{name}",
        )


class Store:
    """A directory of named tables. Every read sees the latest complete commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def tables(self) -> list[str]:
        """Return the names of the stored tables."""
        return sorted(self._manifest().tables)

    def progress(self) -> StreamProgress:
        """Return the stream progress recorded in the latest commit."""
        return self._manifest().progress

    def read(self, name: str, only: ScanFilter | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by ``only``. Later commits do not affect the result."""
        return self.snapshot().read(name, only)

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of the latest commit, or of an earlier one whose datasets still exist."""
        return Snapshot(self.spark, self.path, self._manifest(number))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same snapshot."""
        return list(map(self.snapshot().read, names))

    def folders(self, name: str) -> list[str]:
        """Return a table's dataset paths, for tools that read the files directly."""
        return [
            _dataset_path(self.path, name, number)
            for number in self.snapshot().commits(name)
        ]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced dataset paths of earlier commits, for removal by a storage retention policy."""
        manifest = self._manifest()
        referenced = set()
        for name, table in manifest.tables.items():
            referenced.update((name, number) for number in table.commits)
            referenced.update((table.keys_in, number) for number in table.upserts)
        datasets = [
            (name, int(entry.removeprefix("commit=")))
            for name in manifest.tables
            for entry in self._folder.names(name)
            if entry.startswith("commit=")
        ]
        return [
            _dataset_path(self.path, *part)
            for part in datasets
            if part not in referenced and part[1] < manifest.number
        ]

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator["Commit"]:
        """Open a commit whose writes become visible atomically when the block exits without an error.

        If given, ``batch_id`` is recorded in the same commit as the stream's last applied batch.
        """
        manifest = self._manifest()
        number = self._last_started() + 1
        self._folder.create_text(_commit_marker_path(number, "started"), "")
        yield Commit(self, number, manifest)
        if self._manifest().number != manifest.number:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; run this one again"
            )
        progress = (
            manifest.progress
            if batch_id is None
            else StreamProgress(batch_id, manifest.progress.batch_count + 1)
        )
        new_manifest = _Manifest(number, manifest.tables, progress, manifest.notes)
        self._folder.create_text(
            _commit_marker_path(number, "draft"), json.dumps(asdict(new_manifest))
        )
        self._folder.rename(
            _commit_marker_path(number, "draft"), _commit_marker_path(number, "json")
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace one table in its own commit and return it as read back from storage."""
        with self.commit() as commit:
            return commit.replace(name, df, file_format)

    def compact(self) -> None:
        """Compact each table with multiple datasets into a single dataset to avoid merging on read.

        Table layouts are preserved. If a table has no layout, each file is sorted by the first column.
        """
        with self.commit() as commit:
            for name, table in self._manifest().tables.items():
                if len(table.commits) > 1:
                    df = self.read(name)
                    output_df = (
                        df if table.layout else df.sortWithinPartitions(df.columns[0])
                    )
                    row_count = (
                        df.count() if isinstance(table.layout, RangeLayout) else None
                    )
                    commit.replace(
                        name, output_df, table.file_format, table.layout, row_count
                    )

    def _last_started(self) -> int:
        """Find the last started commit. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_unused(number: int) -> bool:
            return not self._folder.holds(_commit_marker_path(number, "started"))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _manifest(self, as_of: int | None = None) -> _Manifest:
        candidate_paths = (
            _commit_marker_path(number, "json")
            for number in range(as_of or self._last_started(), 0, -1)
        )
        latest_path = next(filter(self._folder.holds, candidate_paths), None)
        if latest_path is None:
            return _Manifest()
        payload = json.loads(self._folder.read_text(latest_path))
        tables = {
            name: _TableMetadata(**table) for name, table in payload["tables"].items()
        }
        # Older manifests list every applied batch instead of storing progress.
        progress = payload.get("progress") or (
            max(payload["batches"], default=-1),
            len(payload["batches"]),
        )
        return _Manifest(
            payload["number"],
            tables,
            StreamProgress(*progress),
            payload.get("notes", {}),
        )


class Commit:
    """An open commit, with at most one write per table. Each write returns its rows as read back from storage.

    Different tables may be written from different threads. ``notes`` holds small JSON metadata
    values that are committed with the tables and carried over to later commits.
    """

    def __init__(self, store: Store, number: int, manifest: _Manifest):
        self.store = store
        self.number = number
        self.notes = manifest.notes
        self._tables = manifest.tables

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        layout: Layout | None = None,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``df``. Later appends and upserts use the same ``layout``."""
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), file_format, layout=layout
        )
        return self.append(name, df, expected_rows)

    def append(
        self, name: str, df: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed. An ``expected_rows`` estimate can save Spark stages."""
        table = self._tables.setdefault(
            name, _TableMetadata(df.schema.jsonValue(), "parquet")
        )
        path = _dataset_path(self.store.path, name, self.number)
        with releasing_shuffles(df.sparkSession):
            if table.layout:
                table.layout.write(df, path, expected_rows)
            else:
                df.write.save(path, table.file_format, ignoreNullFields=False)
        table.commits.append(self.number)
        return to_single_partition_if_small(
            self.store.spark.read.load(path, table.file_format, df.schema),
            expected_rows,
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        keys_table: str | None = None,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Upsert ``df`` on ``key_columns`` without rewriting the table.

        If ``keys_table`` is given, the keys this commit writes to that table determine which rows
        are superseded, so a key with no row in ``df`` is deleted.
        """
        if table := self._tables.get(name):
            table.key, table.keys_in = list(key_columns), keys_table or name
            table.upserts.append(self.number)
        return self.append(name, df, expected_rows)

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        self._tables.pop(name, None)
