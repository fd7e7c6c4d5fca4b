"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.errors import MissingColumnError
from feedsift.plans.lookups import ScanFilter
from feedsift.sources.files import Folder
from feedsift.sources.layouts import RangeLayout
from feedsift.sources.store import Store

SEARCH_FIELDS = ("title", "author", "feed_name", "body")

ARTICLE_COLUMNS = {
    "article_id": "string",
    "title": "string",
    "feed_name": "string",
    "author": "string",
    "url": "string",
    "published_epoch": "double",
    "read_epoch": "double",
    "read_flag": "int",
    "starred_flag": "int",
    "archived_flag": "int",
    "summary": "string",
    "html_zlib": "binary",
    "search_id": "bigint",
}
SEARCH_DOC_COLUMNS = {"search_id": "bigint", **dict.fromkeys(SEARCH_FIELDS, "string")}

_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "change_kind": "string",
}
_REQUEST_COLUMNS = {"request_id": "bigint", "received_at": "timestamp"}

TABLES = {
    "articles": ARTICLE_COLUMNS,
    "search_docs": SEARCH_DOC_COLUMNS,
    "article_changes": {**_CHANGE_COLUMNS, **ARTICLE_COLUMNS},
    "search_doc_changes": {**_CHANGE_COLUMNS, **SEARCH_DOC_COLUMNS},
    "search_requests": {
        **_REQUEST_COLUMNS,
        "query_label": "string",
        "status_filter": "string",
        "feed_filter": "string",
        "result_limit": "int",
        "clauses": "array<struct<all_of: array<string>, none_of: array<string>>>",
    },
    "raw_requests": {**_REQUEST_COLUMNS, "query_text": "string", "result_limit": "int"},
    "fetch_requests": {**_REQUEST_COLUMNS, "requested_id": "string"},
    "request_lines": {
        "line_id": "bigint",
        "received_at": "timestamp",
        "session_id": "bigint",
        "payload": "string",
    },
    "reader_dbs": {
        "db_id": "bigint",
        "reader_id": "bigint",
        "taken_at": "timestamp",
        "db_file": "binary",
    },
}

# Storage layouts for the corpus tables. Row groups are small because a point lookup may read a whole group.
LAYOUTS = {
    "articles": RangeLayout(
        ["article_id"], rows_per_file=16_384, rows_per_group=128, bloom_values=128
    ),
    "search_docs": RangeLayout(
        ["search_id"], rows_per_file=32_768, rows_per_group=256, bloom_values=256
    ),
}


def get_table_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[name].items())


def get_table_glob(spark: SparkSession, folder: str, name: str) -> str:
    """Return a glob for a log table's files. A streaming source accepts a single file only as a glob."""
    if Folder(spark, folder).holds(f"{name}.parquet"):
        return f"{folder}/{{{name}.parquet}}"
    datasets = [path.rpartition("/")[-1] for path in Store(spark, folder).folders(name)]
    return f"{folder}/{name}/{{{','.join(datasets)}}}"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    only: ScanFilter | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read the declared columns of ``<folder>/<name>.parquet``, or of that table in a job's output.

    ``only`` filters the rows, skipping as much data as the table's layout allows.

    Set ``spread`` before expensive per-row work: a table with too few partitions to use the available
    cores is then repartitioned by its id. A large table is never shuffled for this.
    """
    columns = TABLES[name]
    if Folder(spark, folder).holds(f"{name}.parquet"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        num_partitions = df.rdd.getNumPartitions() if spread else None
        df = df.filter(only.condition) if only else df
    else:
        df = Store(spark, folder).read(name, only)
        num_partitions = None

    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Table '{name}' in {folder} lacks the columns {', '.join(missing)}"
        )
    df = df.selectExpr(
        *[f"cast({column} as {dtype}) as {column}" for column, dtype in columns.items()]
    )

    parallelism = spark.sparkContext.defaultParallelism
    if num_partitions is not None and 2 * num_partitions <= parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df
