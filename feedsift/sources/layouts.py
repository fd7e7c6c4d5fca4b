"""File layouts for stored tables that let lookups skip data and joins avoid a shuffle."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, struct
from pyspark.sql.types import StructType

from feedsift.plans.checkpoints import fits_single_partition
from feedsift.plans.shuffles import repartition_by_range
from feedsift.sources.files import Folder

_RANGE_INDEX_FILE = "_ranges.json"
_PAGES_PER_GROUP = 8
# A lookup probes a row group's Bloom filter once per key, so the rate must be low enough for thousands of keys.
_FALSE_POSITIVE_RATE = 1e-7


@dataclass(frozen=True)
class RangeLayout:
    """Layout sorted by ``key``, so that each file, row group and page covers a contiguous key range.

    A sidecar index records each file's key range, and Parquet statistics do the same within each
    file. ``spread_by`` adds secondary sort columns that split a hot key across files as needed. If
    ``bloom_values`` is set, each row group gets a Bloom filter on the first key column, sized for
    that many distinct values.
    """

    key: Sequence[str]
    rows_per_file: int
    rows_per_group: int
    spread_by: Sequence[str] = ()
    bloom_values: int = 0

    @property
    def rows_per_page(self) -> int:
        """The row limit for a Parquet page, the smallest unit that can be read independently."""
        return max(1, self.rows_per_group // _PAGES_PER_GROUP)

    def write(self, df: DataFrame, path: str, expected_rows: int | None = None) -> None:
        """Write a new dataset, skipping range partitioning and its sampling pass if ``expected_rows`` fit in one file."""
        sort_columns = [*self.key, *self.spread_by]
        if expected_rows is None or expected_rows > self.rows_per_file:
            partitioned_df = repartition_by_range(df, sort_columns, expected_rows)
        else:
            partitioned_df = (
                df.coalesce(1)
                if fits_single_partition(expected_rows)
                else df.repartition(1)
            )
        partitioned_df.sortWithinPartitions(*sort_columns).write.options(
            **self._options()
        ).parquet(path)

        folder = Folder(df.sparkSession, path)
        if folder.count("*.parquet") > 1:
            ranges_df = self._ranges_of(
                df.sparkSession.read.schema(df.schema).parquet(path)
            )
            folder.create_text(
                _RANGE_INDEX_FILE, json.dumps(sorted(ranges_df.collect()))
            )

    def _ranges_of(self, df: DataFrame) -> DataFrame:
        """Return each file's min and max key, found by row index because Spark would sort all rows to compare keys."""
        join_keys = ["file_name", "row_index"]
        key = struct(*self.key)
        keys_df = df.select(
            *[f"_metadata.{name}" for name in join_keys], *self.key
        ).dropna()
        bounds_df = keys_df.groupBy("file_name").agg(
            array(F.min("row_index"), F.max("row_index")).alias("ends")
        )
        boundary_keys_df = keys_df.join(
            broadcast(bounds_df.select("file_name", explode("ends")).toDF(*join_keys)),
            join_keys,
            "left_semi",
        )
        return boundary_keys_df.groupBy("file_name").agg(F.min(key), F.max(key))

    def _options(self) -> dict:
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.page.size.row.check.min": min(self.rows_per_page, 100),
            # Reading any page loads its row group's full dictionaries, and reading any row group loads all statistics.
            "parquet.dictionary.page.size": 16 << 10,
            "parquet.statistics.truncate.length": 32,
        }
        if self.bloom_values:
            options[f"parquet.bloom.filter.expected.ndv#{self.key[0]}"] = (
                self.bloom_values
            )
            options[f"parquet.bloom.filter.fpp#{self.key[0]}"] = _FALSE_POSITIVE_RATE
        return options


def files_in_range(
    spark: SparkSession, path: str, predicate: Callable[[list, list], bool]
) -> list[str]:
    """Return the files whose min and max keys satisfy ``predicate``, or the dataset path if it has no range index."""
    folder = Folder(spark, path)
    if not folder.holds(_RANGE_INDEX_FILE):
        return [path]
    return [
        f"{path}/{name}"
        for name, *bounds in json.loads(folder.read_text(_RANGE_INDEX_FILE))
        if predicate(*bounds)
    ]


@dataclass(frozen=True)
class BucketLayout:
    """Layout hash-bucketed by ``key`` into ``count`` sorted files. Tables that share it join without a shuffle."""

    key: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str, expected_rows: int | None = None) -> None:
        """Write a new dataset with one file per bucket."""
        writer = (
            df.repartition(self.count, *self.key)
            .write.bucketBy(self.count, *self.key)
            .sortBy(*self.key)
        )
        writer.saveAsTable(
            _table_name(path), "parquet", path=Folder(df.sparkSession, path).uri()
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Register and read the dataset as an external table, since Spark only gets bucket metadata from a catalog."""
        key = ", ".join(self.key)
        location = json.dumps(Folder(spark, path).uri(), ensure_ascii=False)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_table_name(path)} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {location}"""
        )
        return spark.table(_table_name(path))


Layout = RangeLayout | BucketLayout


def deserialize_layout(fields: dict) -> Layout:
    """Rebuild a layout from its serialized fields."""
    return (BucketLayout if "count" in fields else RangeLayout)(**fields)


def _table_name(path: str) -> str:
    return f"feedsift_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
