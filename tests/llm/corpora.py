"""Small synthetic corpora and shared helpers for the tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedsift.llm.tables import TABLES
from feedsift.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "né\xa0là 🙂\N{EM SPACE}x\x1cy\x00z",
    "x" * 70_000,
    "\n\na\r\nb \n",
]

# Column names that collide with the operators' internal columns (ignoring case) or that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Result",
    "row",
    "cut",
    "repeats",
    "site",
    "leaked",
    "words",
    "size",
    "node",
    "start",
    "a.b",
    "c d",
)


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
