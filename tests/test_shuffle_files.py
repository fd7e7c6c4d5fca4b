"""Tests for shuffle file cleanup, so a multi-step job only needs disk space for one step's shuffles."""

import time
from pathlib import Path

from feedsift.plans.checkpoints import materialize, releasing_shuffles
from feedsift.sources.store import Store

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def assert_no_new_shuffle_files(spark, initial_files):
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files


def test_materialize_removes_shuffle_files(spark):
    initial_files = list_shuffle_files(spark)
    df = spark.range(1_000).repartition(3, "id")
    materialized_df = materialize(df)
    assert_no_new_shuffle_files(spark, initial_files)
    assert (
        len(materialized_df.collect()) == len(df.collect()) == 1_000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    )


def test_publish_removes_shuffle_files(spark, tmp_path):
    initial_files = list_shuffle_files(spark)
    published_df = Store(spark, str(tmp_path)).publish(
        "numbers", spark.range(1_000).repartition(3, "id")
    )
    assert_no_new_shuffle_files(spark, initial_files)
    assert (
        len(published_df.collect()) == 1_000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    )


def test_session_config_can_disable_shuffle_cleanup(spark):
    spark.conf.set(SHUFFLE_CLEANUP_KEY, False)
    try:
        with releasing_shuffles(spark):
            assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)
