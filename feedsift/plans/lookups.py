"""Key lookups with file pruning and predicate pushdown.

A small key set becomes a :class:`ScanFilter`, which prunes files by key range and is pushed down to
the Parquet scan. Larger key sets are applied as a broadcast or Bloom filter in the scan stage, which
still minimizes the rows shuffled. The thresholds here affect performance only, never results.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, batched
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    is_valid_utf8,
    octet_length,
    when,
)

from feedsift.plans import joins
from feedsift.plans.bloom import BloomFilter
from feedsift.plans.checkpoints import materialize_with_metrics

# Limits on the number of keys, and the bytes per key, collected to the driver for a scan filter.
MAX_PUSHDOWN_KEYS = 10_000
MAX_KEY_LENGTH = 1_024

# Parquet skips individual pages only for short IN lists; for longer ones it skips only whole row groups.
# Up to ``_MAX_EXACT_PREDICATES`` values or ranges are therefore pushed down individually.
_SHORT_LIST_SIZE = 10
_MAX_EXACT_PREDICATES = 100
# Per-key overhead in a broadcast table, excluding the key itself.
_ENTRY_BYTES = 64

Key = int | str


class KeyRanges:
    """Inclusive key ranges, which may overlap."""

    def __init__(self, ranges: Iterable[tuple[Key, Key]]):
        sorted_ranges = sorted(ranges)
        self._starts = [start for start, _ in sorted_ranges]
        self._furthest = list(accumulate((end for _, end in sorted_ranges), max))

    @classmethod
    def of_values(cls, values: Iterable[Key]) -> Self:
        """Create a single-point range for each value."""
        return cls((value, value) for value in values)

    def meets(self, min_key: Key, max_key: Key) -> bool:
        """Return whether any range overlaps ``[min_key, max_key]``."""
        candidate_count = bisect_right(self._starts, max_key)
        return candidate_count > 0 and self._furthest[candidate_count - 1] >= min_key


class ScanFilter(NamedTuple):
    """A SQL row filter (``condition``) paired with a file-pruning predicate (``may_hold``).

    If a table is range-partitioned by a key that starts with ``columns``, matching rows can only be
    in files whose minimum and maximum keys satisfy ``may_hold``.
    """

    columns: Sequence[str]
    condition: str
    may_hold: Callable[[list, list], bool]

    def __or__(self, other: Self) -> Self:
        """Combine two filters with OR. Both must use the same columns."""
        condition = any_of([self.condition, other.condition])
        return ScanFilter(
            self.columns,
            condition,
            lambda *bounds: self.may_hold(*bounds) or other.may_hold(*bounds),
        )

    def within(self, inner: Self) -> Self:
        """AND this filter with ``inner``, a filter on the next key column, to prune among the files of a hot value."""
        prefix_len = len(self.columns)

        def may_contain(min_key: list, max_key: list) -> bool:
            prefixes_differ = min_key[:prefix_len] != max_key[:prefix_len]
            return self.may_hold(min_key, max_key) and (
                prefixes_differ
                or inner.may_hold(min_key[prefix_len:], max_key[prefix_len:])
            )

        return ScanFilter(
            [*self.columns, *inner.columns],
            f"({self.condition}) and ({inner.condition})",
            may_contain,
        )


# Reads a table with an optional scan filter.
Reader = Callable[[ScanFilter | None], DataFrame]


def key_range_filter(column: str, ranges: KeyRanges, condition: str) -> ScanFilter:
    """Build a filter for a ``condition`` that can only be true when ``column`` falls within ``ranges``."""
    return ScanFilter(
        [column],
        condition,
        lambda min_key, max_key: ranges.meets(min_key[0], max_key[0]),
    )


def in_list_filter(column: str, values: Iterable[Key]) -> ScanFilter:
    """Build a filter for ``column IN (values)``."""
    values = sorted(set(values))
    batches = batched(
        values,
        _SHORT_LIST_SIZE if len(values) <= _MAX_EXACT_PREDICATES else len(values),
    )
    condition = any_of(
        [f"{column} in ({', '.join(map(literal, batch))})" for batch in batches]
    )
    return key_range_filter(column, KeyRanges.of_values(values), condition)


def value_runs_filter(column: str, values: Iterable[int]) -> ScanFilter:
    """Like :func:`in_list_filter`, but add range predicates so long lists skip their widest gaps without a Bloom filter."""
    values = sorted(set(values))
    exact_filter = in_list_filter(column, values)
    if len(values) <= _MAX_EXACT_PREDICATES:
        return exact_filter
    split_points = sorted(
        sorted(range(1, len(values)), key=lambda i: values[i - 1] - values[i])[
            :_MAX_EXACT_PREDICATES
        ]
    )
    ranges = [
        (values[start], values[stop - 1])
        for start, stop in zip([0, *split_points], [*split_points, len(values)])
    ]
    range_condition = any_of(
        [f"{column} >= {lower}L and {column} <= {upper}L" for lower, upper in ranges]
    )
    return exact_filter._replace(
        condition=f"({exact_filter.condition}) and ({range_condition})"
    )


def lower_bound_filter(column: str, lower_bound: int) -> ScanFilter:
    """Build a filter for ``column >= lower_bound``."""
    return ScanFilter(
        [column],
        f"{column} >= {literal(lower_bound)}",
        lambda _, max_key: max_key[0] >= lower_bound,
    )


def literal(value: Key) -> str:
    """Format a key as a SQL literal. Non-alphanumeric strings are hex-encoded to prevent SQL injection."""
    if isinstance(value, int):
        return f"{value}L"
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, pairwise so that the expression tree stays shallow."""
    while len(conditions) > 1:
        conditions = [
            " or ".join(f"({condition})" for condition in pair)
            for pair in batched(conditions, 2)
        ]
    return conditions[0] if conditions else "false"


def collect_distinct_if_small(df: DataFrame) -> list | None:
    """Collect a single column's distinct non-null values; return None if too many, or any is too long or invalid UTF-8."""
    text = df[0].cast("string")
    pushdown_key = when(
        (octet_length(text) <= MAX_KEY_LENGTH) & is_valid_utf8(text), df[0]
    )
    distinct_values = [
        value
        for (value,) in df.dropna()
        .select(pushdown_key)
        .distinct()
        .take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        distinct_values
        if len(distinct_values) <= MAX_PUSHDOWN_KEYS and None not in distinct_values
        else None
    )


def lookup(table: DataFrame | Reader, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match a key in the single-column ``keys_df``, which may be read twice."""
    (column,), values = keys_df.columns, collect_distinct_if_small(keys_df)
    scan_filter = None if values is None else in_list_filter(column, values)
    if not isinstance(table, DataFrame):
        table = table(scan_filter)
    elif scan_filter:
        table = table.filter(scan_filter.condition)
    return table if scan_filter else semi_join(table, keys_df)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like :func:`lookup`, but use a semi join that handles any number of keys and shuffles few unmatched rows.

    The keys are broadcast if they are small enough. Otherwise a broadcast Bloom filter pre-filters ``df``.
    """
    (column,) = keys_df.columns
    distinct_keys = (
        keys_df.select(col(column).cast(df.schema[column].dataType)).dropna().distinct()
    )
    size_bytes = F.sum(octet_length(col(column).cast("string")) + _ENTRY_BYTES)
    distinct_keys, (key_count, size_bytes) = materialize_with_metrics(
        distinct_keys, count("*"), size_bytes
    )
    if (size_bytes or 0) <= joins.BROADCAST_BYTES:
        return df.join(broadcast(distinct_keys), column, "left_semi").select(
            *df.columns
        )
    candidates = BloomFilter.of(distinct_keys, key_count).screen(df, column)
    return candidates.join(distinct_keys, column, "left_semi").select(*df.columns)
