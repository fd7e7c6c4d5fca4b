"""Source tables for building training data."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.errors import MissingColumnError

TABLES = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id",),
    "embeddings": ("vec_id", "embedding", "label"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet`` and validate that the required ones are present."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    missing = [column for column in TABLES[name] if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Table '{name}' in {data_dir} lacks the columns {', '.join(missing)}"
        )
    return df
