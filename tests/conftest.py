"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import PandasCogroupedOps, SparkSession

from tests import odd_rows
from tests.support import DataSet, physical_plan, write_tables

# The tests run thousands of tiny stages, so planning and compilation cost more than processing the data.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 10_000,
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", 1000)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Vectored reads would bypass the file system's bytes-read statistics.
        .config("spark.hadoop.parquet.hadoop.vectored.io.enabled", False)
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return DataSet(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return DataSet(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_rows.TABLES}
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of every checkpointed DataFrame before it is executed."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan)
    return plans


@pytest.fixture
def cogrouped(monkeypatch):
    """Capture the result of every cogrouped ``applyInArrow`` call."""
    results = []
    original_apply = PandasCogroupedOps.applyInArrow

    def record_result(*args):
        results.append(original_apply(*args))
        return results[-1]

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", record_result)
    return results


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing, and lower the AQE skew threshold to 10 KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
