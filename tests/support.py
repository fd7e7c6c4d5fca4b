"""Test helpers for writing small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedsift.search import horizons, index, shelves
from feedsift.sources.store import Commit
from feedsift.sources.tables import LAYOUTS, TABLES

_PHRASES_TYPE = pa.list_(pa.string())
_CLAUSES_TYPE = pa.list_(
    pa.struct([("all_of", _PHRASES_TYPE), ("none_of", _PHRASES_TYPE)])
)
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class DataSet:
    """A directory of input tables that can be read as Python rows or queried with DuckDB."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self.rows = cache(self._read)

    def _read(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def distinct(self, table: str) -> list[dict]:
        """Return a log table's rows, deduplicated by the ID in its first column."""
        return list(
            {next(iter(row.values())): row for row in self.rows(table)}.values()
        )

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLES:
                if Path(f"{self.path}/{table}.parquet").exists():
                    connection.read_parquet(f"{self.path}/{table}.parquet").create_view(
                        table
                    )
            return connection.sql(statement).to_arrow_table()


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with the schema of an input table. Missing columns are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES.get(data_type, _CLAUSES_TYPE))
            for name, data_type in TABLES[table].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> DataSet:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return DataSet(data_dir)


def at(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def as_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamp columns cast to epoch microseconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = [
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
            for column in result
        ]
        result = zip(*[column.to_pylist() for column in columns])
    return sorted(
        result,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that two results have the same rows in any order, comparing doubles within ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=1e-15
            )
        return left == right

    actual = as_tuples(actual)
    expected = as_tuples(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left!r:.1500} != {right!r:.1500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes Spark reads from files while ``action`` runs, including checkpoints and read-ahead."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


def metric_total(df: DataFrame, metric: str) -> int:
    """Execute a query and sum one metric across all operators in its physical plan."""
    df.collect()
    total = 0
    pending = [df._jdf.queryExecution().executedPlan()]
    while pending:
        node = pending.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            pending.append(node.plan())
        elif node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        pending += map(node.children().apply, range(node.children().size()))
    return total


def stored_files(store_dir: str | Path, table: str) -> list[Path]:
    return list(Path(store_dir, table).rglob("*.parquet"))


def stored_bytes(store_dir: str | Path, table: str = "") -> int:
    return sum(file.stat().st_size for file in stored_files(store_dir, table))


@contextmanager
def small_layouts(shrink: int = 256) -> Iterator[None]:
    """Scale down layouts so a few thousand articles span many files and several horizons, as millions would."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(horizons, "FIRST_HORIZON", 150)
        patch.setattr(horizons, "HORIZON_GROWTH", 8)
        for layouts in (LAYOUTS, index.LAYOUTS, shelves.LAYOUTS):
            for name, layout in layouts.items():
                patch.setitem(
                    layouts,
                    name,
                    replace(
                        layout, rows_per_file=max(layout.rows_per_file // shrink, 1_024)
                    ),
                )
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def fail_after_writing(monkeypatch, table: str) -> None:
    """Make commits fail once ``table`` has been written."""
    original_append = Commit.append

    def append_then_fail(commit, name, *args):
        result = original_append(commit, name, *args)
        if name == table:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(Commit, "append", append_then_fail)


def format_postings(postings_df: DataFrame) -> DataFrame:
    return postings_df.drop("block").withColumn(
        "positions", expr("array_join(cast(positions as array<string>), ',')")
    )
