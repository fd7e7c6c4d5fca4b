"""Streaming file ingestion with exactly-once batch processing.

A Structured Streaming query discovers new files, runs the transformations that need only single
rows or the state store, and stages each micro-batch in a file sink. Each staged batch is then applied
by an ordinary batch job, whose tables are committed atomically with the batch id. A batch can therefore
use ranking, multiple passes and the latest corpus snapshot, none of which a streaming plan
allows, and an interruption at any point neither loses nor duplicates data.

Each batch creates a few checkpoints. For a long-running stream, start the session with
``spark.cleaner.referenceTracking.cleanCheckpoints``, as the CLI does, so that Spark cleans them up.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_millis
from pyspark.sql.types import StructType

from feedsift.plans.checkpoints import is_local_mode
from feedsift.sources.files import Folder, require_path
from feedsift.sources.store import Commit, StreamProgress, Store
from feedsift.sources.tables import get_table_schema

ApplyBatch = Callable[[Commit, DataFrame], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Arrivals:
    """A streaming Parquet source: an input directory or glob, plus batch size and trigger settings.

    Without ``poll_seconds`` a job stops after processing all available files; with it, the job runs until stopped.
    """

    path: str
    files_per_batch: int | None = None
    poll_seconds: float | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the source as a streaming DataFrame with the declared schema of ``table_name``."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # With the default maxFileAge, Spark would skip a late file dated a week before the newest one.
        reader = spark.readStream.schema(get_table_schema(table_name)).options(
            maxFileAge="36500d", **options
        )
        return reader.parquet(require_path(spark, self.path))


def run_stream_to_store(
    store: Store, source: Arrivals, stream_df: DataFrame, apply_batch: ApplyBatch
) -> None:
    """Run ``stream_df``, calling ``apply_batch`` on each micro-batch within a commit to ``store``."""
    staging_path = f"{store.path}/stream/landed"
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
    timestamped_df = stream_df.withColumn(
        "landed_batch", unix_millis(current_timestamp())
    )
    poll_seconds = source.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    with _state_store_defaults(store.spark):
        query = timestamped_df.writeStream.trigger(**trigger).start(
            staging_path,
            "parquet",
            partitionBy="landed_batch",
            checkpointLocation=f"{store.path}/stream/checkpoint",
        )
    try:
        is_terminated, applied_offsets = False, []
        while not is_terminated:
            query.awaitTermination(poll_seconds)
            is_terminated = not query.isActive
            # While the query is active, scan the staged files only when its source offsets have advanced.
            offsets = query.lastProgress and [
                progress.endOffset for progress in query.lastProgress.sources
            ]
            if is_terminated or offsets != applied_offsets:
                _apply_staged_batches(
                    store, staging_path, timestamped_df.schema, apply_batch
                )
                applied_offsets = offsets
        query.awaitTermination()
    finally:
        query.stop()


def _apply_staged_batches(
    store: Store, staging_path: str, schema: StructType, apply_batch: ApplyBatch
) -> None:
    staged_df = store.spark.read.schema(schema).parquet(staging_path)
    progress = store.progress()
    is_new = col("landed_batch") > progress.last_batch
    pending_ids = sorted(
        batch_id
        for (batch_id,) in staged_df.filter(is_new)
        .select("landed_batch")
        .distinct()
        .collect()
    )
    _check_no_skipped_batches(Folder(store.spark, staging_path), progress)
    if not pending_ids and not progress.batch_count:
        # No data has arrived yet, so apply an empty batch to create the output tables with their schemas.
        with store.commit() as commit:
            apply_batch(commit, staged_df.filter(is_new).drop("landed_batch"))
    for batch_id in pending_ids:
        with store.commit(batch_id) as commit:
            apply_batch(
                commit,
                staged_df.filter(col("landed_batch") == batch_id).drop("landed_batch"),
            )


def _check_no_skipped_batches(staging_dir: Folder, progress: StreamProgress) -> None:
    """Raise if a new batch would be treated as applied. Batch ids are timestamps, so a clock rollback can cause this."""
    batch_ids = [
        int(name.partition("=")[2])
        for name in staging_dir.names()
        if name.startswith("landed_batch=")
    ]
    if (
        sum(batch_id <= progress.last_batch for batch_id in batch_ids)
        > progress.batch_count
    ):
        raise RuntimeError(
            f"A batch in {staging_dir.path} is dated before one that was applied; was the clock set back?"
        )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any config keys the session has not set.

    A row may be redelivered at any later time, so deduplication state never expires and belongs in
    RocksDB rather than on the heap. Local mode uses one state store per core instead of the default 200.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
