"""Tests for table storage: atomic commits, concurrent write detection and publishing query results."""

from pathlib import Path

import pytest

from feedsift import Store, read_table
from feedsift.errors import MissingTableError
from feedsift.jobs import reports
from feedsift.queries import feeds_sql
from tests.support import SimulatedCrash, assert_same_rows


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("numbers", spark.range(2))
    with pytest.raises(SimulatedCrash), store.commit() as commit:
        commit.replace("numbers", spark.range(5))
        commit.replace("others", spark.range(5))
        raise SimulatedCrash
    assert store.read("numbers").count() == 2
    with pytest.raises(MissingTableError):
        store.read("others")


def test_commit_detects_concurrent_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.commit() as pending_commit:
        pending_commit.replace("numbers", spark.range(5))
        store.publish("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_run_query_publishes_named_query_result(spark, odd, tmp_path):
    reports.run_query(spark, "feed_counts", odd.path, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read("feed_counts"), odd.sql(feeds_sql.FEED_COUNTS)
    )
