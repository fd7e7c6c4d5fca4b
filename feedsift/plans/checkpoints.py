"""Reliable checkpoints that let intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Up to this many rows, processing in a single task is faster than a shuffle.
ONE_TASK_ROWS = 1_000

_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out. It gets a new temporary
    folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="feedsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query planned in this block as soon as that query finishes.

    Otherwise the files remain until the JVM garbage-collects the plan, so a multi-step job would need
    disk space for all of them at once. An explicit session setting is left unchanged.
    """
    was_unset = spark.conf.get(_RELEASE_SETTING, None) is None
    if was_unset:
        spark.conf.set(_RELEASE_SETTING, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_RELEASE_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and cleaning up its shuffle files."""
    get_shared_folder(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        # A DataFrame captures the cleanup setting when it is created, so derive a new one here.
        return df.select("*").checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    checkpointed_df = materialize(df.observe(observation, *metrics))
    return checkpointed_df, list(observation.get.values())


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    checkpointed_df, (count,) = materialize_with_metrics(df, F.count("*"))
    return checkpointed_df, count


def fits_single_partition(row_count: int | None) -> bool:
    """Return whether ``row_count`` is known and small enough for a single task."""
    return row_count is not None and row_count <= ONE_TASK_ROWS


def to_single_partition_if_small(df: DataFrame, row_count: int | None) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so Spark can group and sort it without a shuffle."""
    return df.coalesce(1) if fits_single_partition(row_count) else df


def materialize_compact(df: DataFrame, rows_per_task: int) -> tuple[DataFrame, int]:
    """Like :func:`materialize_with_count`, but coalesce a result that may be much smaller than its input.

    The target is one partition per ``rows_per_task`` rows or the default parallelism, whichever is greater.
    """
    checkpointed_df, count = materialize_with_count(df)
    return (
        checkpointed_df.coalesce(
            max(df.sparkSession.sparkContext.defaultParallelism, count // rows_per_task)
        ),
        count,
    )
