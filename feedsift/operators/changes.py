"""Merge change logs into stored tables.

A merge writes only the changed rows. Each table has a companion log that records the ordering of
applied changes, so late or duplicate changes are detected and ignored, even if their key has since
been deleted.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from feedsift.plans.checkpoints import to_single_partition_if_small
from feedsift.plans.lookups import Reader, lookup
from feedsift.plans.ranking import number_rows, running_max, top_per_group
from feedsift.plans.shuffles import estimate_narrow_row_count
from feedsift.sources.store import Commit
from feedsift.sources.tables import LAYOUTS

_MAX_VALID_TO = 2**63 - 1
_VERSIONS_PER_BLOCK = 32


class MergeResult(NamedTuple):
    """The result of a merge: the changed ``keys``, their count, and the ``added`` rows."""

    keys: DataFrame
    key_count: int
    added: DataFrame
    read_before: Reader

    def removed(self) -> DataFrame:
        """Look up the rows that the merge deleted or replaced, by key."""
        return lookup(self.read_before, self.keys)


def get_change_log_name(table: str) -> str:
    """Return the name of the table that logs the changes applied to ``table``."""
    return f"{table}_log"


def reset_table(commit: Commit, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a corpus table and drop its change log, so that merged changes can be reapplied."""
    commit.forget(get_change_log_name(table))
    return commit.replace(
        table, df, layout=LAYOUTS[table], expected_rows=estimate_narrow_row_count(df)
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest upsert or delete for each key by ``changed_at``, breaking ties by highest ``change_id``."""
    valid = changes.filter(col("change_kind").isin("upsert", "delete"))
    return top_per_group(
        valid, [key], [desc("changed_at"), desc("change_id")], 1, "recency"
    ).drop("recency")


def versions(base_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Build the SCD Type 2 history of ``base_df`` from a change log, with a unique ``version`` number per row.

    A version is valid from ``since`` to ``until`` (exclusive), in microseconds. Base rows are valid from
    the minimum timestamp. Among changes with the same timestamp, only the highest id takes effect.
    """
    events = changes.filter(col("change_kind").isin("upsert", "delete")).selectExpr(
        *base_df.columns,
        "unix_micros(changed_at) as since",
        "change_id",
        "change_kind = 'upsert' as is_present",
    )
    initial_state = base_df.select("*", lit(-_MAX_VALID_TO), lit(0), lit(True))
    # Self-join on row number instead of using a window, so that a skewed key is spread over many tasks.
    numbered = number_rows(
        events.union(initial_state), [key, "since", "change_id"], "version"
    ).rows
    next_versions = numbered.selectExpr(key, "version - 1 as version", "since as until")
    intervals = numbered.join(next_versions, [key, "version"], "left")
    intervals = intervals.withColumn("until", coalesce("until", lit(_MAX_VALID_TO)))
    return intervals.filter("is_present and since < until").select(
        *base_df.columns, "version", "since", "until"
    )


def get_stored_versions(history: DataFrame, key: str) -> DataFrame:
    """Build :func:`versions` output from a stored table's history, using commit numbers as timestamps."""
    intervals = history.withColumn("until", coalesce("until", lit(_MAX_VALID_TO)))
    return number_rows(intervals, [key, "since"], "version").rows


def join_versions(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join each ``left`` version to every ``right_version`` with the same ``key`` and an overlapping interval.

    Both inputs come from :func:`versions`, and ``right`` must be versioned by ``key``. ``since`` and ``until``
    are narrowed to the overlap. A single sort finds each version's first and last match, so a key with
    many versions on both sides costs O(n + m) rather than O(n * m).
    """
    right_starts = right.selectExpr(
        key, "since as moment", "-1L as version", "version as partner"
    )
    left_bounds = left.dropna(subset=key).selectExpr(
        key, "explode(array(since, until - 1))", "version", "null"
    )
    matches = running_max(
        right_starts.union(left_bounds), [key, "moment", "version"], "partner"
    ).filter("version >= 0")
    block = expr(f"partner div {_VERSIONS_PER_BLOCK}")
    block_ranges = matches.groupBy("version").agg(
        sequence(F.min(block), F.max(block)).alias("blocks")
    )
    right_intervals = right.selectExpr(
        key, "version as partner", "since as partner_since", "until as partner_until"
    )
    return (
        left.join(block_ranges, "version")
        .withColumn("block", explode("blocks"))
        .join(right_intervals.withColumn("block", block), [key, "block"])
        .withColumns(
            {
                "since": greatest("since", "partner_since"),
                "until": least("until", "partner_until"),
            }
        )
        .filter("since < until")
        .select(*left.columns, col("partner").alias("right_version"))
    )


def merge_changes(
    commit: Commit,
    table: str,
    key: str,
    changes: DataFrame,
    rewritten: DataFrame | None = None,
) -> MergeResult:
    """Merge into a stored table the changes that are newer than the last one applied for their key.

    Rows in ``rewritten`` are also upserted, unless a change applies to the same key. They are logged
    without a timestamp or change id, so they never cause a later change to be rejected as late.
    """
    snapshot = commit.store.snapshot()
    latest = get_latest_changes(
        changes.select(key, "changed_at", "change_id", "change_kind"), key
    )
    if get_change_log_name(table) in snapshot:
        order = struct("changed_at", "change_id")
        logged = snapshot.read(get_change_log_name(table)).select(
            col(key).alias("seen_key"), order.alias("seen")
        )
        latest = latest.join(
            logged, (col(key) == col("seen_key")) & (order <= col("seen")), "left_anti"
        )
    if rewritten is not None:
        latest = latest.unionByName(
            rewritten.select(key).join(latest, key, "left_anti"),
            allowMissingColumns=True,
        )
    observation = Observation()
    applied = commit.append(
        get_change_log_name(table),
        latest.observe(observation, count("*").alias("keys")),
    )
    key_count = observation.get["keys"]

    upserts = changes.filter(col("change_kind") == "upsert").join(
        applied, "change_id", "left_semi"
    )
    rows = upserts.dropDuplicates(["change_id"]).select(*snapshot.columns(table))
    if rewritten is not None:
        rows = rows.unionByName(
            rewritten.join(applied.filter(col("change_id").isNull()), key, "left_semi")
        )
    added = commit.upsert(table, rows, [key], get_change_log_name(table), key_count)
    return MergeResult(
        to_single_partition_if_small(applied.select(key), key_count),
        key_count,
        added,
        partial(snapshot.read, table),
    )


def negated(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Negate each measure in ``counts``, so that merging subtracts it from a total."""
    return counts.withColumns({name: -col(name) for name in measures})


def merge_counts(count_dfs: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` across count tables, grouping by the other columns and dropping all-zero rows."""
    combined = reduce(DataFrame.unionByName, count_dfs)
    totals = combined.groupBy(*combined.drop(*measures).columns).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals.filter(reduce(or_, [col(name) != 0 for name in measures]))
