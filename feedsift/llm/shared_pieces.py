"""Candidate generation for an edit similarity join, with no false negatives.

Each text is split into *segments* of a few words, with more segments than allowed edits. An edit changes
at most one segment, so the others appear among the word *n-grams* of every similar text of equal or shorter
length. Most texts share too few segments with other classes to have a match. The rest are grouped with
the texts that contain their rarest segments. This is the signature scheme of Qin, Wang, Lu, Xiao and Lin,
"Efficient exact edit similarity query processing with the asymmetric signature scheme" (2011).

There is an n-gram for every word, so postings are hash-partitioned into *shards* and shuffled as packed arrays.

The n-grams of a common passage span many shards, each of which would emit nearly the same texts. Shards
therefore enumerate only small candidate sets, and emit just the n-gram and length range for large ones. Each
text is then looked up in those ranges and added to a group once, however many of its n-grams match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from feedsift.llm.arrays import (
    mix64,
    lookup_indices,
    concat_ranges,
    run_starts,
    split_batches,
    window_hashes,
)
from feedsift.llm.order_minhash import allowed_edits
from feedsift.llm.words import Words
from feedsift.plans.checkpoints import materialize_compact
from feedsift.plans.shuffles import ROWS_PER_TASK, repartition_by_hash

# Performance settings; they do not affect which texts are linked.
PIECE_WORDS = 4
GRAMS_PER_SHARD = 500_000
SMALL_CROWD = 64

# The ``label`` of a text in a singleton class.
ALONE = 0

# The shard ID and the text's index within its batch must fit in half of a sort key.
_MOST_SHARDS, _TEXTS_AT_ONCE = 1 << 17, 1 << 14
_LOW_HALF = (1 << 32) - 1
# Candidate sets are disjoint, so at most about N of them can each contain over 1/N of all n-grams.
_MOST_LARGE_CROWDS = 1 << 20
# A posting: a text containing an n-gram, and the number of its segments (``pieces``) equal to that n-gram.
_HOLDER = np.dtype(
    [
        ("number", "<i8"),
        ("label", "<i8"),
        ("gram", "<i4"),
        ("length", "<i4"),
        ("pieces", "<i4"),
    ]
)
_SHARED = (
    "shard long, key long, number long, length int, pieces int, crowd long, intact long"
)
_CROWDS = "group long, number long, shard long, first long, last long"


def find_candidate_groups(
    texts: DataFrame, word_count: int, similarity: float
) -> DataFrame:
    """Return ``group, number`` rows such that texts of different classes that reach ``similarity`` share a group.

    Each ``text`` has a class ``label`` and a ``number``, which need not be unique, although collisions
    add candidates. ``word_count`` is an approximate upper bound on the total number of words.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = min(
        max(2 * num_partitions, word_count // GRAMS_PER_SHARD), _MOST_SHARDS
    )
    partition_func = partial(
        _partition_postings, similarity=similarity, shards=num_shards
    )
    shards_df = repartition_by_hash(
        texts.mapInArrow(partition_func, "shard long, size long, holders binary"),
        ["shard"],
        word_count,
    )
    shared_df = shards_df.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_segments(shard, similarity), _SHARED
    )

    # A match contains at least ``intact`` of these segments, so the ``intact - 1`` most frequent can be skipped.
    frequency_window = Window.partitionBy("number", "length").orderBy(
        desc("crowd"), "shard", "key"
    )
    rarest_df = shared_df.withColumn(
        "so_far", F.sum("pieces").over(frequency_window)
    ).filter("so_far >= intact")
    probes_df = repartition_by_hash(
        rarest_df.select("shard", "key").distinct(), ["shard"], word_count
    )
    cogrouped = shards_df.groupBy("shard").cogroup(probes_df.groupBy("shard"))
    size_threshold = max(SMALL_CROWD, word_count // _MOST_LARGE_CROWDS)
    candidates_df = cogrouped.applyInArrow(
        lambda shard, probes: _groups(shard, probes, similarity, size_threshold),
        _CROWDS,
    )
    candidates_df, _ = materialize_compact(candidates_df.distinct(), ROWS_PER_TASK)

    small_sets_df = candidates_df.filter("number is not null").select("group", "number")
    large_sets = candidates_df.filter("number is null").drop("number").toArrow()
    if not len(large_sets):
        return small_sets_df
    lookup = texts.sparkSession.sparkContext.broadcast(_LargeCandidateSets(large_sets))
    join_func = partial(
        _join_large_candidate_sets,
        crowds=lookup,
        similarity=similarity,
        shards=num_shards,
    )
    return small_sets_df.union(
        texts.select("number", "text").mapInArrow(join_func, small_sets_df.schema)
    ).distinct()


def _get_segment_widths(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the words per segment for each text length, or 0 if no edits are allowed and only exact duplicates match."""
    max_edits = allowed_edits(lengths, similarity)
    return np.where(
        max_edits > 0, np.clip(lengths // (max_edits + 1), 1, PIECE_WORDS), 0
    )


def _grams(
    words: Words, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams' text indices, hashes and segment flags for each segment width a matching text could use."""
    hashes, lengths = words.hashes(), words.counts
    max_match_lengths = (lengths / similarity).astype(np.int64) + 1
    widths = _get_segment_widths(np.arange(max_match_lengths.max() + 1), similarity)
    for width in range(1, PIECE_WORDS + 1):
        width_cumsum = np.cumsum(widths == width)
        eligible = np.flatnonzero(
            (lengths >= width)
            & (width_cumsum[max_match_lengths] > width_cumsum[lengths - 1])
        )
        text_indices = np.repeat(eligible, lengths[eligible])
        positions = concat_ranges(np.zeros_like(eligible), lengths[eligible])
        ngrams = window_hashes(hashes[words.offsets[text_indices] + positions], width)
        in_bounds = positions + width <= lengths[text_indices]
        is_segment = (widths[lengths] == width)[text_indices] & (positions % width == 0)
        yield text_indices[in_bounds], ngrams[in_bounds], is_segment[in_bounds]


def _assign_gram_shards(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's shard ID and its 31-bit fingerprint within that shard."""
    return (hashes >> np.uint64(32)).view(np.int64) % shards, (
        hashes.view(np.int64) & _LOW_HALF
    ) >> 1


def _partition_postings(
    batches: Iterator[pa.RecordBatch], similarity: float, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield compressed postings by shard for every few megabytes of text, deduplicating n-grams within each text."""
    chunks = (
        batch.slice(offset, _TEXTS_AT_ONCE)
        for batch in batches
        for offset in range(0, len(batch), _TEXTS_AT_ONCE)
    )
    for batch in split_batches(chunks, "text", 2 << 20):
        words = Words.of(pc.utf8_lower(batch["text"]))
        text_indices, hashes, is_segment = map(
            np.concatenate, zip(*_grams(words, similarity))
        )
        shard_ids, ngrams = _assign_gram_shards(hashes, shards)
        keys = np.sort(
            (shard_ids * _TEXTS_AT_ONCE + text_indices) << 32 | ngrams << 1 | is_segment
        )
        if not len(keys):
            continue
        key_starts = run_starts(keys >> 1)
        shard_ids, text_indices = np.divmod(keys[key_starts] >> 32, _TEXTS_AT_ONCE)
        postings = np.empty(len(key_starts), _HOLDER)
        postings["number"], postings["label"] = (
            batch[name].to_numpy()[text_indices] for name in ("number", "label")
        )
        postings["gram"], postings["length"] = (
            keys[key_starts] & _LOW_HALF
        ) >> 1, words.counts[text_indices]
        postings["pieces"] = np.add.reduceat(keys & 1, key_starts)
        shard_starts = run_starts(shard_ids)
        blocks = np.split(postings, shard_starts[1:])
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_starts],
                "size": list(map(len, blocks)),
                "holders": list(map(_compress_postings, blocks)),
            }
        )


def _compress_postings(holders: np.ndarray) -> bytes:
    """Compress postings with zstd, delta-encoding ``number`` and byte-shuffling first for a better ratio."""
    holders = holders.copy()
    holders["number"] = np.diff(holders["number"], prepend=0)
    return pa.compress(
        holders.view(np.uint8).reshape(len(holders), -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_postings(packed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, size * _HOLDER.itemsize, "zstd"), np.uint8
    ).reshape(-1, size)
    postings = byte_planes.T.flatten().view(_HOLDER)
    postings["number"] = np.cumsum(postings["number"])
    return postings


def _sort_postings(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's postings and their sort keys, ordered by n-gram and then text length."""
    postings = np.concatenate(
        list(
            map(
                _decompress_postings,
                shard["holders"].to_pylist(),
                shard["size"].to_pylist(),
            )
        )
    )
    keys = postings["gram"].astype(np.int64) << 32 | postings["length"]
    order = np.argsort(keys)
    return postings.take(order), keys[order]


def _find_candidate_ranges(
    keys: np.ndarray, segment_keys: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's range of postings whose texts are as long as its own, or shorter by at most the allowed edits."""
    min_keys = segment_keys - allowed_edits(segment_keys & _LOW_HALF, similarity)
    return np.searchsorted(keys, min_keys), np.searchsorted(keys, segment_keys, "right")


def _find_shared_segments(shard: pa.Table, similarity: float) -> pa.Table:
    """Return segments shared with another class, with their candidate count (``crowd``) and minimum overlap (``intact``)."""
    postings, keys = _sort_postings(shard)
    segment_indices = np.flatnonzero(postings["pieces"])
    labels = postings["label"]
    starts, ends = _find_candidate_ranges(keys, keys[segment_indices], similarity)
    class_run_ids = np.cumsum((labels == ALONE) | (labels != np.roll(labels, 1)))
    is_cross_class = class_run_ids[ends - 1] > class_run_ids[starts]
    shared = postings[segment_indices[is_cross_class]]
    lengths = shared["length"]
    return pa.table(
        {
            "shard": np.full(len(shared), shard["shard"][0].as_py()),
            "key": keys[segment_indices[is_cross_class]],
            **{name: shared[name].copy() for name in ("number", "length", "pieces")},
            "crowd": (ends - starts)[is_cross_class],
            "intact": lengths // _get_segment_widths(lengths, similarity)
            - allowed_edits(lengths, similarity),
        }
    )


def _groups(
    shard: pa.Table, probes: pa.Table, similarity: float, size_threshold: int
) -> pa.Table:
    """Return the candidate sets of the segments in ``probes``, merging overlaps so no posting is emitted twice.

    A set of up to ``size_threshold`` postings produces one row per ``number``. A larger set produces a
    single row with its ``shard`` and its ``first`` and ``last`` key.

    The group ID is the minimum hash of the members' numbers, so the many segments of a common passage yield few groups.
    """
    tables = [
        pa.table(
            dict.fromkeys(
                ["group", "number", "shard", "first", "last"], np.zeros(0, np.int64)
            )
        )
    ]
    if len(probes):
        postings, keys = _sort_postings(shard)
        starts, ends = _find_candidate_ranges(
            keys, np.sort(probes["key"].to_numpy()), similarity
        )
        merge_offsets = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
        starts = starts[merge_offsets]
        ends = np.maximum.reduceat(ends, merge_offsets)
        sizes = ends - starts
        text_ids = postings["number"][concat_ranges(starts, sizes)]
        group_ids = np.minimum.reduceat(
            mix64(text_ids.view(np.uint64)).view(np.int64), np.cumsum(sizes) - sizes
        )
        members = pa.table({"group": np.repeat(group_ids, sizes), "number": text_ids})
        shard_ids = np.full(len(sizes), shard["shard"][0].as_py())
        key_ranges = pa.table(
            {
                "group": group_ids,
                "shard": shard_ids,
                "first": keys[starts],
                "last": keys[ends - 1],
            }
        )
        tables += [
            members.filter(np.repeat(sizes <= size_threshold, sizes)),
            key_ranges.filter(sizes > size_threshold),
        ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


class _LargeCandidateSets:
    """Index of the candidate sets too large to enumerate per shard, keyed by n-gram and text length."""

    def __init__(self, key_ranges: pa.Table):
        key_ranges = key_ranges.sort_by(
            [("shard", "ascending"), ("first", "ascending")]
        )
        self._groups, shard_ids, first_keys, last_keys = (
            key_ranges[name].to_numpy() for name in ("group", "shard", "first", "last")
        )
        self._grams, ngram_indices = np.unique(
            shard_ids << 32 | first_keys >> 32, return_inverse=True
        )
        self._firsts, self._lasts = (
            ngram_indices << 32 | keys & _LOW_HALF for keys in (first_keys, last_keys)
        )

    def find(
        self, shard: np.ndarray, ngrams: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and group IDs of the (n-gram, text length) pairs that fall in a large candidate set."""
        ngram_indices = lookup_indices(shard << 32 | ngrams, self._grams)
        matched = np.flatnonzero(ngram_indices >= 0)
        keys = ngram_indices[matched].astype(np.int64) << 32 | lengths[matched]
        set_indices = np.searchsorted(self._firsts, keys, "right") - 1
        in_range = (set_indices >= 0) & (keys <= self._lasts[set_indices])
        return matched[in_range], self._groups[set_indices[in_range]]


def _join_large_candidate_sets(
    batches: Iterator[pa.RecordBatch], crowds: Broadcast, similarity: float, shards: int
) -> Iterator[pa.RecordBatch]:
    """Join texts to the broadcast large candidate sets, yielding distinct ``group, number`` rows per batch."""
    for batch in split_batches(batches, "text", 2 << 20):
        words = Words.of(pc.utf8_lower(batch["text"]))
        text_indices, hashes, _ = map(np.concatenate, zip(*_grams(words, similarity)))
        matched, group_ids = crowds.value.find(
            *_assign_gram_shards(hashes, shards), words.counts[text_indices]
        )
        members = pa.table(
            {
                "group": group_ids,
                "number": batch["number"].to_numpy()[text_indices[matched]],
            }
        )
        yield from members.group_by(members.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
