"""Repartitioning for tables much larger than the input that ``spark.sql.shuffle.partitions`` was sized for.

If that setting is sufficient, or the row count is unknown, adaptive query execution can still coalesce partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

# A task can sort this many narrow rows in a few hundred megabytes. Affects performance only, never results.
ROWS_PER_TASK = 1_500_000

_NARROW_ROW_BYTES = 80


def to_narrow_row_count(count: int, size: int) -> int | None:
    """Convert ``count`` rows totalling ``size`` bytes to an equivalent narrow row count, or None if they fit one task."""
    narrow_row_count = count + size // _NARROW_ROW_BYTES
    return narrow_row_count if narrow_row_count > ROWS_PER_TASK else None


def estimate_narrow_row_count(df: DataFrame) -> int | None:
    """Measure the row count and string and binary column sizes in one pass, then apply :func:`to_narrow_row_count`."""
    sizes = [
        F.sum(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    count, *sizes = df.agg(F.count("*"), *sizes).first()
    return to_narrow_row_count(count, sum(size or 0 for size in sizes))


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], expected_rows: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into enough partitions for about ``expected_rows`` rows."""
    partition_count = _get_partition_count_override(df, expected_rows)
    return (
        df.repartition(partition_count, *keys)
        if partition_count
        else df.repartition(*keys)
    )


def repartition_by_range(
    df: DataFrame, order: Sequence[str], expected_rows: int | None
) -> DataFrame:
    """Range-partition ``df`` by ``order`` into enough partitions for about ``expected_rows`` rows."""
    partition_count = _get_partition_count_override(df, expected_rows)
    return (
        df.repartitionByRange(partition_count, *order)
        if partition_count
        else df.repartitionByRange(*order)
    )


def _get_partition_count_override(
    df: DataFrame, expected_rows: int | None
) -> int | None:
    partition_count = -(-(expected_rows or 0) // ROWS_PER_TASK)
    return (
        partition_count
        if partition_count
        > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )
