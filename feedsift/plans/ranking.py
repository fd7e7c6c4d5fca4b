"""Distributed ranking that avoids sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedsift.functions.arrays import constant
from feedsift.plans.checkpoints import fits_single_partition, materialize

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def top(df: DataFrame, order: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, with a 1-based ``rank_col`` as the first column."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group by ``order``, with a 1-based rank in ``rank_col``.

    Filtering on a literal bound lets Spark limit each group to ``limit`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def number_rows(df: DataFrame, order: Order, output_col: str) -> NumberedRows:
    """Assign consecutive 0-based row numbers by ``order`` in ``output_col``.

    The rows are globally sorted and checkpointed, and each partition is offset by the row count of
    the preceding ones. Only one summary row per partition is collected. End ``order`` with a unique
    column so that ties can be spread across partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "sort_partition": spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("sort_partition")
        .agg(F.min(output_col), F.count("*"))
        .collect()
    )
    starts = list(accumulate((count for _, _, count in partition_stats), initial=0))
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, starts)
    }
    dense_offsets = [
        offsets.get(partition) for partition in range(max(offsets, default=0) + 1)
    ]
    offset = constant(dense_offsets, "array<bigint>")[col("sort_partition")]
    return NumberedRows(
        sorted_df.withColumn(output_col, col(output_col) + offset).drop(
            "sort_partition"
        ),
        starts[-1],
    )


def with_row_number(
    df: DataFrame, order: Order, output_col: str, max_rows: int | None = None
) -> DataFrame:
    """Add row numbers as in :func:`number_rows`, using a single-partition sort if ``max_rows`` is known and small."""
    if not fits_single_partition(max_rows):
        return number_rows(df, order, output_col).rows
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .withColumn(output_col, monotonically_increasing_id())
    )


def running_max(df: DataFrame, order: Order, value_col: str) -> DataFrame:
    """Replace ``value_col`` with its running maximum by ``order``, or -1 before the first non-null value.

    Values must be null or non-negative integers. Each range partition is a separate window, and only
    its maximum is collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("sort_partition", spark_partition_id())
    )
    max_by_partition = dict(
        partitioned_df.dropna(subset=value_col)
        .groupBy("sort_partition")
        .max(value_col)
        .collect()
    )
    maxima = [
        max_by_partition.get(partition, -1)
        for partition in range(max(max_by_partition, default=0) + 1)
    ]
    prefix_maxima = constant(list(accumulate(maxima, max, initial=-1)), "array<bigint>")
    window = Window.partitionBy("sort_partition").orderBy(*order)
    cumulative_max = greatest(
        F.max(value_col).over(window),
        prefix_maxima[least("sort_partition", lit(len(maxima)))],
    )
    return partitioned_df.withColumn(value_col, cumulative_max).drop("sort_partition")
