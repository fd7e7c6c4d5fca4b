"""Write a corpus as bit-packed token files and read it back.

A dataset is a directory of shard files in the :mod:`feedsift.llm.bit_packing` format and a Parquet
table, ``manifest``, that records their order. Each task attempt writes to unique file names and
the manifest is written last, so orphaned files from a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedsift.llm.arrays import to_binary_array, split_batches
from feedsift.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from feedsift.llm.rows import document_key
from feedsift.llm.tokenizing import Encoder
from feedsift.sources.files import Folder

MANIFEST = "manifest"
SHARD_TOKENS = 1 << 27
BLOCK_TEXT_BYTES = 4 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and write the token IDs in ascending ``doc_id`` order.

    Returns the manifest: ``file, first_token, n_tokens, n_documents``. A shard is closed after the
    block that brings it to at least ``shard_tokens`` tokens. ``folder`` must be accessible to all
    executors and must not already contain a dataset; ``tokenizer_file`` is read only on the driver.

    Null or empty text produces only the EOS token. Null document IDs sort last. Duplicate rows are
    kept and written consecutively. Empty input produces an empty manifest. Long texts are encoded
    whole and never split across shards. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).holds(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        max(eos_token_id, *Encoder(tokenizer_json).tokenizer.get_vocab().values()) + 1
    )
    folder_uri = _as_uri(folder)
    # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "text", BLOCK_TEXT_BYTES)
        blocks = (
            _encode_block(chunk, broadcast_state.value, eos_token_id)
            for chunk in chunks
        )
        return _write_shards(blocks, folder_uri, bit_width, shard_tokens)

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(document_key()).sortWithinPartitions(
        document_key()
    )
    shards_df = sorted_df.mapInArrow(
        write_partition, "file string, n_tokens long, n_documents long"
    )
    # This unpartitioned window processes only one row per shard. File names sort in document order.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df = shards_df.select(
        "file", first_token.alias("first_token"), "n_tokens", "n_documents"
    )
    manifest_df.write.parquet(f"{folder_uri}/{MANIFEST}")
    return spark.read.parquet(f"{folder_uri}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's token offset in the dataset. ``ids`` contains its token IDs as
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    folder_uri = _as_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                yield from _read_documents(ShardReader(file), shard["first_token"])

    manifest_df = spark.read.parquet(f"{folder_uri}/{MANIFEST}")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(folder: str, start: int, end: int) -> np.ndarray:
    """Read the token IDs at dataset offsets ``[start, end)`` without Spark, as a data loader would."""
    filesystem, root = _open_folder(_as_uri(folder))
    manifest = pq.read_table(f"{root}/{MANIFEST}", filesystem=filesystem).sort_by(
        "first_token"
    )
    chunks = [np.zeros(0, np.uint32)]
    for shard in manifest.to_pylist():
        local_start = max(start - shard["first_token"], 0)
        local_end = min(end - shard["first_token"], shard["n_tokens"])
        if local_start < local_end:
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                chunks.append(ShardReader(file).tokens(local_start, local_end))
    return np.concatenate(chunks)


def _as_uri(folder: str) -> str:
    return (
        folder.rstrip("/")
        if urlparse(folder).scheme
        else f"file://{Path(folder).absolute()}"
    )


def _open_folder(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the URI's filesystem and path. Spark treats URIs literally, but Arrow requires percent-encoding."""
    return FileSystem.from_uri(quote(folder_uri, safe=":/@"))


def _encode_block(
    batch: pa.RecordBatch, worker_state: dict, eos_token_id: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if "encoder" not in worker_state:
        # Each task has one core, so tokenizer parallelism would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state["encoder"] = Encoder(worker_state["definition"])
    token_ids, offsets = worker_state["encoder"].encode(batch["text"])
    return (
        batch["doc_id"],
        np.insert(token_ids, offsets[1:], eos_token_id),
        offsets[1:] + np.arange(1, len(offsets)),
    )


def _write_shards(
    blocks: Iterator[tuple], folder_uri: str, bit_width: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open_folder(folder_uri)
    for shard_index, first_block in enumerate(blocks):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:05d}-{uuid.uuid4().hex}.bin"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
            writer = ShardWriter(stream, bit_width)
            for block in chain([first_block], blocks):
                writer.add_block(*block)
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_tokens": [writer.n_tokens],
                "n_documents": [writer.n_documents],
            }
        )


def _read_documents(shard: ShardReader, first_token: int) -> Iterator[pa.RecordBatch]:
    for doc_start, doc_end in shard.blocks():
        offsets = shard.offsets[doc_start : doc_end + 1]
        token_ids = shard.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[doc_start:doc_end],
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids.view(np.uint8), 4 * (offsets - offsets[0])
                ).cast(pa.binary()),
            }
        )
