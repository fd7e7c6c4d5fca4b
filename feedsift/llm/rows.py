"""Shared operator helpers for building document keys and adding result columns.

A document is identified by its ``doc_id`` and text. Rows that match on both are the same document
and get the same result; rows that share only an id are different documents. Null ids sort last.
Input columns pass through an operator, except that a result column replaces an input column of
the same name.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedsift.llm.arrays import release_memory, slices_by_size

MAX_ID = 2**63 - 1
KEY_TYPE = "struct<id: long, variant: int>"
# Size of one key in a broadcast table.
KEY_BYTES = 64


def document_key() -> Column:
    """Return a non-null ``struct<id, variant>`` key for identifying and sorting documents."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(non_null_id.alias("id"), F.hash("text").alias("variant"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_name = get_unused_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def make_batch_udf(batch_fn: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that returns a struct with the given ``schema``.

    ``batch_fn`` takes Arrow arrays, with the text column first, and returns one array per field.
    It receives a few megabytes of whole texts per call, regardless of the session's batch size.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slices_by_size(columns[0]):
            values = batch_fn(*[column[row_slice] for column in columns])
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        release_memory()
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()
