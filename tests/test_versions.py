"""Tests for temporal joins of versioned tables on overlapping validity intervals."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from feedsift.operators.changes import join_versions, versions
from feedsift.plans.ranking import running_max
from tests.support import assert_same_rows, at


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Disable AQE partition coalescing so small tables still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "numbers",
    [[], [None] * 9, [None] * 30 + [4, None, 2] + [None] * 40 + [7, 0] + [None] * 50],
)
def test_running_max_carries_across_partitions(spark, numbers):
    df = spark.createDataFrame(list(enumerate(numbers)), "place long, number long")
    expected = accumulate((-1 if number is None else number for number in numbers), max)
    assert_same_rows(running_max(df, ["place"], "number"), enumerate(expected))


def test_join_versions_matches_nested_loop_join(spark):
    rng = random.Random(3)

    def make_random_versions(key_col, value_col):
        schema = f"{key_col} long, {value_col} long"
        change_kinds = ["upsert", "upsert", "delete"]
        values = [None, *range(9), *[4] * 9]
        changes = [
            (
                rng.choice(values[2:]),
                rng.choice(values),
                change_id,
                at(rng.randrange(300)),
                rng.choice(change_kinds),
            )
            for change_id in range(600)
        ]
        changes_df = spark.createDataFrame(
            changes * 2,
            f"{schema}, change_id long, changed_at timestamp, change_kind string",
        )
        return versions(
            spark.createDataFrame([(2, 0), (4, 1), (20, 4)], schema),
            changes_df,
            key_col,
        )

    left_df = make_random_versions("article", "text")
    right_df = make_random_versions("text", "body")
    right_rows = right_df.collect()
    expected = [
        (
            left.article,
            left.text,
            left.version,
            max(left.since, right.since),
            min(left.until, right.until),
            right.version,
        )
        for left in left_df.collect()
        for right in right_rows
        if left.text == right.text
        and left.since < right.until
        and right.since < left.until
    ]
    assert_same_rows(join_versions(left_df, right_df, "text"), expected)


def test_join_versions_avoids_cartesian_product_when_both_sides_are_skewed(spark):
    num_versions = 300_000
    right_df = spark.range(num_versions).selectExpr(
        "1 as key", "id as version", "2 * id as since", "2 * id + 2 as until"
    )
    left_df = right_df.withColumns(
        {"since": col("since") + 1, "until": col("until") + 1}
    )
    assert join_versions(left_df, right_df, "key").count() == 2 * num_versions - 1
