"""Digests of formatted conversations, used to verify that no turns or loss text were dropped or modified."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, length, lit, sha2, size, transform
from pyspark.sql.pandas.types import to_arrow_schema

from feedsift.llm.arrays import split_batches

_DIGEST_COLUMNS = {"transcript": "turns_sha256", "loss_text": "loss_sha256"}
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def digest_conversations(parsed: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each row of :func:`feedsift.llm.chat_template.parse_formatted`.

    They are null for rows that failed to parse.
    """
    return (
        _measure_conversations(parsed)
        .withColumns({name: sha2(name, 256) for name in _DIGEST_COLUMNS})
        .withColumnsRenamed(_DIGEST_COLUMNS)
    )


def digest_parts(parsed: DataFrame) -> DataFrame:
    """Compute counts and digests for conversations split into rows by ``part``, keeping the first part's ``layout``.

    SHA-256 must consume its input in order, so a conversation's parts are streamed through a single
    task, one batch at a time. Parts that failed to parse contribute nothing.
    """
    sorted_parts = (
        _measure_conversations(parsed, "part")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = digest_conversations(parsed).schema
    return sorted_parts.mapInArrow(
        partial(_aggregate_parts, schema=to_arrow_schema(schema)), schema
    )


def _measure_conversations(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        length("loss_text").cast("long").alias("loss_chars"),
        "loss_text",
        length("formatted").cast("long").alias("formatted_chars"),
        "layout",
        *extra_columns,
    )


def _aggregate_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "transcript")
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        summary = {"conv_id": conv_id} | dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            summary.setdefault("layout", part["layout"])
            for name in _COUNT_COLUMNS:
                summary[name] += part[name] or 0
            for name, digest in digests.items():
                digest.update((part[name] or "").encode())
        summary |= {
            _DIGEST_COLUMNS[name]: digest.hexdigest()
            for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist([summary], schema)
