"""Align the tokens produced by two tokenizers, A and B, for the same texts.

Distilling one model into another, or transferring token labels or embeddings between vocabularies,
requires knowing which tokens cover the same bytes. Both tokenizers receive the text with one leading
space. Two tokens are *linked* if their byte ranges overlap, and the token boundaries shared by both
tokenizers split the text into *groups*.

Alignments are many times larger than their texts and cheap to recompute, so they are never persisted
or shuffled. Only the counts per token ID pair are.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    shiftleft,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift.llm import lockstep
from feedsift.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    run_starts,
    segment_sums,
    split_batches,
)
from feedsift.llm.rows import KEY_BYTES, document_key
from feedsift.llm.token_bytes import TokenizerFile, Tokens
from feedsift.plans.checkpoints import materialize, materialize_with_count
from feedsift.plans.joins import broadcast_if_small

# Maximum number of ID pair counts to broadcast, at 17 bytes each. The remaining pairs are joined.
MAX_BROADCAST_PAIRS = 2_000_000
_BATCH_BYTES = 1 << 20

_SIZE_FIELDS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long"}
OUTPUTS = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "group_ends": "array<struct<a: int, b: int>>",
    "groups": "string",
}


class TokenizerPair(NamedTuple):
    """The two tokenizers to align. Each is a byte-level ``tokenizers`` definition or a SentencePiece model."""

    a: TokenizerFile
    b: TokenizerFile

    @classmethod
    def read(cls, path_a: str, path_b: str) -> Self:
        """Read both tokenizer files, which only need to exist on the driver."""
        return cls(TokenizerFile.read(path_a), TokenizerFile.read(path_b))


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Return each row's ``doc_id``, the counts ``n_a, n_b, n_groups, n_links`` and the requested ``outputs``.

    - ``ids_a`` and ``ids_b``: the token IDs. Special tokens are not added, and their strings are treated as plain text.
    - ``links``: the zero-based positions of each pair of overlapping tokens.
    - ``group_ends``: the cumulative A and B token counts at the end of each group.
    - ``groups``: the IDs by group, formatted as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or invalid UTF-8, or that does not round-trip exactly through both
    tokenizers, has no tokens: it yields zeros, empty lists and an empty string. Long texts are not
    truncated. Rows are aligned independently, so duplicates get identical results. Other columns
    are ignored, and empty input produces empty output.
    """
    return _align_documents(
        documents.select("doc_id", "text"),
        tokenizers,
        _get_output_fields(outputs),
        lambda _: {},
    )


def count_links(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each linked pair ``id_a, id_b`` with ``doc_count``, the number of rows in which it is linked.

    ``is_best`` flags the highest count per ``id_a``, including ties. Duplicate rows are counted separately.
    """

    def count_batch_pairs(batch: pa.RecordBatch, alignment: _Alignment) -> dict:
        pairs, _ = alignment.pairs
        return _unpack_pair_ids(pairs) | {
            "doc_count": np.bincount(alignment.held_pairs().code, minlength=len(pairs))
        }

    schema = StructType.fromDDL("id_a int, id_b int, doc_count long")
    partial_counts = _map_alignments(
        documents.select("text"), tokenizers, schema, count_batch_pairs
    )
    counts = partial_counts.groupBy("id_a", "id_b").agg(
        F.sum("doc_count").alias("doc_count")
    )
    # Each window partition has at most one row per ID in B's vocabulary.
    return counts.withColumn(
        "is_best",
        col("doc_count") == F.max("doc_count").over(Window.partitionBy("id_a")),
    )


def score_alignments(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    link_counts: DataFrame,
    outputs: Sequence[str] = (),
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    condense: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Align as in :func:`align_tokens`, and score each row's links using the frequencies from :func:`count_links`.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the sum of
    the links' counts. Pairs missing from ``link_counts`` count as 0. The ``outputs`` are several times
    larger than the texts, so callers can pass ``condense`` to reduce each to strings within the task.

    The most frequent pairs are broadcast. If there are more than ``max_broadcast_pairs``, the rest are
    joined. That join is not skewed, because all hot keys are in the broadcast lookup.
    """
    counts = materialize(link_counts.withColumn("level", floor(4 * log2("doc_count"))))
    cutoff_level = _find_cutoff_level(counts, max_broadcast_pairs)
    frequent_pairs = (
        counts if cutoff_level is None else counts.where(col("level") > cutoff_level)
    )
    pair_lookup = documents.sparkSession.sparkContext.broadcast(
        _build_pair_lookup(frequent_pairs)
    )

    def score_batch(alignment: _Alignment) -> dict:
        known_pairs, doc_counts, is_best = pair_lookup.value
        pairs, codes = alignment.pairs
        indices = np.searchsorted(known_pairs, pairs)
        indices[known_pairs[indices] != pairs] = -1
        condensed = (
            {name: condense(getattr(alignment, name)()) for name in outputs}
            if condense
            else {}
        )
        return condensed | {
            "n_best": segment_sums(is_best[indices][codes], alignment.link_offsets),
            "count_sum": segment_sums(
                doc_counts[indices][codes], alignment.link_offsets
            ),
        }

    fields = (
        _SIZE_FIELDS
        | {"n_best": "long", "count_sum": "long"}
        | _get_output_fields(outputs)
    )
    if condense:
        fields |= dict.fromkeys(outputs, "string")
    texts = documents.select("doc_id", "text")
    if cutoff_level is None:
        return _align_documents(texts, tokenizers, fields, score_batch)

    keyed_texts = texts.withColumn("key", document_key())
    rare_pairs = counts.where(col("level") <= cutoff_level)
    rare_scores, row_count = materialize_with_count(
        _sum_rare_link_scores(
            keyed_texts.drop("doc_id"), tokenizers, rare_pairs, pair_lookup
        )
    )
    with_rare_scores = keyed_texts.join(
        broadcast_if_small(rare_scores, 2 * KEY_BYTES * row_count), "key", "left"
    ).drop("key")
    scored = _align_documents(with_rare_scores, tokenizers, fields, score_batch)
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("n_best", "count_sum")
    }
    return scored.withColumns(totals).select("doc_id", *fields)


class _LinkOccurrences(NamedTuple):
    """Sparse link counts: the distinct pair at index ``code[i]`` occurs ``times[i]`` times in text ``owner[i]``."""

    owner: np.ndarray
    code: np.ndarray
    times: np.ndarray


class _Alignment:
    """Token alignments for a batch of texts, with a method named after each key in ``_SIZE_FIELDS`` and ``OUTPUTS``."""

    def __init__(self, a: Tokens, b: Tokens, get_id_strings: Callable[[], pa.Array]):
        self._a = a
        self._b = b
        self._numerals = get_id_strings
        self._links = lockstep.merge(a.sizes, b.sizes, a.offsets)
        self.link_offsets = np.searchsorted(self._links.a, a.offsets)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._cuts[2])

    def n_links(self) -> np.ndarray:
        return np.diff(self.link_offsets)

    def ids_a(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.offsets, self._a.ids)

    def ids_b(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.offsets, self._b.ids)

    def links(self) -> pa.Array:
        return self._within_texts(self._links.a, self._links.b, self.link_offsets)

    def group_ends(self) -> pa.Array:
        return self._within_texts(*self._cuts)

    def groups(self) -> pa.Array:
        ends_a, ends_b, _ = self._cuts
        run_lengths = np.stack(
            [np.diff(ends, prepend=0) for ends in (ends_a, ends_b)], axis=1
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(ends_a)), run_lengths)
        string_indices = np.empty(len(is_a), np.int32)
        string_indices[is_a], string_indices[~is_a] = self._a.ids, self._b.ids
        string_indices *= len(_Aligner.SEPARATORS)
        run_ends = np.cumsum(run_lengths) - 1
        text_offsets = self._a.offsets + self._b.offsets
        string_indices[run_ends[0::2]] += 1
        string_indices[run_ends[1::2]] += 2
        string_indices[text_offsets[1:][self.n_a() > 0] - 1] += 1
        data, offsets = flatten_bytes(self._numerals().take(string_indices))
        return (
            to_binary_array(data, offsets[text_offsets])
            .cast(pa.large_string())
            .cast(pa.string())
        )

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked ID pairs, each packed into an int64, and each link's index into them."""
        codes, distinct_pairs = dictionary_encode(
            self._a.ids[self._links.a].astype(np.int64) << 32
            | self._b.ids[self._links.b]
        )
        return distinct_pairs.to_numpy(), codes

    def held_pairs(self) -> _LinkOccurrences:
        """Count the occurrences of the distinct ``pairs`` in each text."""
        keys = np.repeat(np.arange(len(self.link_offsets) - 1) << 32, self.n_links())
        keys |= self.pairs[1]
        keys.sort()
        starts = run_starts(keys)
        return _LinkOccurrences(
            keys[starts] >> 32,
            keys[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(keys)),
        )

    @cached_property
    def _cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The batch's cumulative A and B token counts at each group boundary, and per-text offsets into them."""
        boundaries = np.flatnonzero(self._links.is_cut)
        return (
            self._links.a[boundaries] + 1,
            self._links.b[boundaries] + 1,
            np.searchsorted(boundaries, self.link_offsets),
        )

    def _within_texts(
        self, a: np.ndarray, b: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        relative_positions = [
            (positions - np.repeat(tokens.offsets[:-1], np.diff(offsets))).astype(
                np.int32
            )
            for positions, tokens in ((a, self._a), (b, self._b))
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(relative_positions, ["a", "b"])
        )


class _Aligner:
    """Aligns batches of texts using two tokenizers loaded once per task."""

    # The separator after an ID: within one side of a group, after its A side, after the group, and after the text.
    SEPARATORS = (",", "|", ";", "")

    def __init__(self, tokenizers: TokenizerPair):
        self._spellers = [file.open() for file in tokenizers]

    def align(self, texts: pa.Array) -> _Alignment:
        texts = texts.cast(pa.large_string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        (a, a_is_exact), (b, b_is_exact) = [
            adapter.tokens(prefixed_texts) for adapter in self._spellers
        ]
        is_exact = a_is_exact & b_is_exact
        return _Alignment(
            a.only_of(is_exact), b.only_of(is_exact), lambda: self._numerals
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        vocab_size = max(len(adapter.spellings) for adapter in self._spellers)
        id_strings = [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in self.SEPARATORS
        ]
        return pa.array(id_strings, pa.large_string())


def _get_output_fields(outputs: Sequence[str]) -> dict[str, str]:
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(
            f"Unknown outputs {sorted(unknown)}; choose from {list(OUTPUTS)}"
        )
    return _SIZE_FIELDS | {name: OUTPUTS[name] for name in outputs}


def _unpack_pair_ids(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return {"id_a": pairs >> 32, "id_b": pairs & 0xFFFFFFFF}


def _map_alignments(
    df: DataFrame,
    tokenizers: TokenizerPair,
    schema: StructType,
    build_columns: Callable[..., dict],
) -> DataFrame:
    """Align rows in size-limited batches, calling ``build_columns`` on each batch and its alignment."""
    arrow_schema = to_arrow_schema(schema)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            aligner = aligner or _Aligner(tokenizers)
            yield pa.RecordBatch.from_pydict(
                build_columns(batch, aligner.align(batch["text"])), arrow_schema
            )

    return df.withColumn("text", try_validate_utf8("text")).mapInArrow(
        align_partition, schema
    )


def _align_documents(
    df: DataFrame,
    tokenizers: TokenizerPair,
    fields: dict[str, str],
    derive_columns: Callable,
) -> DataFrame:
    """Replace the text column with ``fields``, taken from ``derive_columns`` or else from the alignment itself."""
    passthrough_schema = df.drop("text").schema

    def build_columns(batch: pa.RecordBatch, alignment: _Alignment) -> dict:
        columns = {
            name: batch[name] for name in passthrough_schema.names
        } | derive_columns(alignment)
        return columns | {
            name: getattr(alignment, name)() for name in fields if name not in columns
        }

    alignment_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    return _map_alignments(
        df,
        tokenizers,
        StructType([*passthrough_schema, *alignment_schema]),
        build_columns,
    )


def _find_cutoff_level(counts: DataFrame, limit: int) -> int | None:
    """Return the highest ``level`` with more than ``limit`` pairs at or above it, or None if all pairs fit."""
    total = 0
    for level, count in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += count
        if total > limit:
            return level
    return None


def _build_pair_lookup(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sorted packed pairs, their counts and ``is_best`` flags, appending a sentinel for missing pairs."""
    packed = shiftleft(col("id_a").cast("long"), 32) + col("id_b")
    table = (
        counts.select(packed.alias("pair"), "doc_count", "is_best")
        .toArrow()
        .sort_by("pair")
    )
    sentinels = (np.iinfo(np.int64).max, 0, False)
    return tuple(
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, sentinels)
    )


def _sum_rare_link_scores(
    keyed_texts: DataFrame,
    tokenizers: TokenizerPair,
    rare_pairs: DataFrame,
    pair_lookup,
) -> DataFrame:
    """Sum the scores of links missing from the broadcast ``pair_lookup``, for each document that has any."""

    def extract_rare_links(batch: pa.RecordBatch, alignment: _Alignment) -> dict:
        known_pairs, (pairs, _), occurrences = (
            pair_lookup.value[0],
            alignment.pairs,
            alignment.held_pairs(),
        )
        is_rare = (known_pairs[np.searchsorted(known_pairs, pairs)] != pairs)[
            occurrences.code
        ]
        text_indices, pair_codes, counts = [values[is_rare] for values in occurrences]
        return _unpack_pair_ids(pairs[pair_codes]) | {
            "key": batch["key"].take(text_indices),
            "times": counts,
        }

    schema = StructType(
        [
            keyed_texts.schema["key"],
            *StructType.fromDDL("id_a int, id_b int, times long"),
        ]
    )
    rare_links = (
        _map_alignments(keyed_texts, tokenizers, schema, extract_rare_links)
        .distinct()
        .join(rare_pairs, ["id_a", "id_b"])
    )
    return rare_links.groupBy("key").agg(
        expr("sum(if(is_best, times, 0)) as rare_n_best"),
        expr("sum(doc_count * times) as rare_count_sum"),
    )
