"""Join strategies for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SPLIT = 100_000
HOT_KEYS = 10_000
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(lookup_df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its measured size is at most ``BROADCAST_BYTES``."""
    return broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a narrow ``lookup_df`` that was just grouped or joined on its key, ahead of a skewed join.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
    so the lookup's existing partitioning must be discarded.
    """
    return lookup_df.hint("rebalance")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    row_count: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``skewed_df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    Unlike :func:`prepare_for_skew_join`, this shuffles ``lookup_df`` only once and detects skew by row
    count rather than bytes. It suits wide lookup rows that fan out to many narrow rows.

    Hot key detection is skipped if ``row_count`` is known and too small for any key to be hot.
    """
    if row_count is not None and row_count <= ROWS_PER_SPLIT:
        return skewed_df.join(lookup_df, key, how)
    salted_df, replicated_df = with_salt(skewed_df, lookup_df, key, spread_by)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_salt(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides as an extra join key. The salt is 0 for keys that are not hot.

    Up to ``HOT_KEYS`` of the most frequent keys are salted by the hash of ``spread_by``, and their
    ``lookup_df`` rows are replicated for each salt value. Any key beyond that limit holds less than
    ``1 / HOT_KEYS`` of the rows. ``skewed_df`` is read twice, so pass a scan or a checkpoint.
    """
    hot_keys = broadcast(
        skewed_df.groupBy(xxhash64(key).alias("hot_hash"))
        .agg(ceil(count("*") / ROWS_PER_SPLIT).alias("splits"))
        .filter(col("splits") > 1)
        .orderBy(desc("splits"), "hot_hash")
        .limit(HOT_KEYS)
    )
    is_hot_key = xxhash64(key) == col("hot_hash")
    salt_count = coalesce("splits", lit(1))
    salted_df = skewed_df.join(hot_keys, is_hot_key, "left").select(
        *skewed_df.columns, pmod(xxhash64(spread_by), salt_count).alias("salt")
    )
    replicated_df = lookup_df.join(hot_keys, is_hot_key, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), salt_count - 1)).alias("salt")
    )
    return salted_df, replicated_df
