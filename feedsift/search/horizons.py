"""Search over expanding lookback windows, stopping early once a search has enough hits.

Results are ordered by date, so older articles cannot affect a search that reaches its limit within
a window. Each window covers the articles since a cutoff day. Window sizes grow geometrically, so
scanning all of them costs little more than scanning only the largest.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit

from feedsift.functions.times import SECONDS_PER_DAY
from feedsift.plans.checkpoints import materialize, materialize_with_count

# Performance tuning only; neither setting affects results.
FIRST_HORIZON = 2_048
HORIZON_GROWTH = 16

UNDATED = 0
LAST_DAY = 2**16 - 1


class LookbackWindow(NamedTuple):
    """A window starting at ``day``, with its article ``count`` and its ``share`` of all articles."""

    day: int = UNDATED
    count: int = 0
    share: float = 1.0


def day_number(epoch_col: str) -> Column:
    """Convert a Unix timestamp to a day number clamped to ``[UNDATED, LAST_DAY]``. The mapping is monotonic."""
    clamped = least(
        greatest(col(epoch_col) / SECONDS_PER_DAY, lit(UNDATED)), lit(LAST_DAY)
    )
    return floor(clamped).alias("day")


def build_lookback_windows(df: DataFrame) -> list[LookbackWindow]:
    """Build expanding lookback windows from the ``day`` column. The last window covers all rows."""
    daily_counts = sorted(df.groupBy("day").count().collect(), reverse=True)
    total = sum(count for _, count in daily_counts)
    running_count = 0
    threshold = FIRST_HORIZON
    windows = []
    for day, count in daily_counts:
        running_count += count
        if threshold <= running_count <= total / 4:
            windows.append(LookbackWindow(day, running_count, running_count / total))
            threshold = running_count * HORIZON_GROWTH
    return [*windows, LookbackWindow(count=total)]


def search_with_expanding_lookback(
    searches: DataFrame,
    windows: Sequence[LookbackWindow],
    answer: Callable[[DataFrame, LookbackWindow], DataFrame | None],
) -> DataFrame:
    """Return ``search_key, hits`` per search from the first window with at least ``wanted`` hits, or else the last.

    ``answer`` returns the hits for the given searches in a window. It may return None to skip any window but the last.
    """
    results = []
    for window in windows[:-1]:
        if (hits := answer(searches, window)) is not None:
            completed = hits.join(
                searches.select("search_key", "wanted"), "search_key"
            ).filter("size(hits) >= wanted")
            results.append(materialize(completed.drop("wanted")))
            searches, pending_count = materialize_with_count(
                searches.join(results[-1], "search_key", "left_anti")
            )
            if not pending_count:
                return reduce(DataFrame.union, results)
    return reduce(DataFrame.union, results, answer(searches, windows[-1]))
