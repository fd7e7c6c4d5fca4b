"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Two texts match if the edit distance of their lower-cased words is at most ``1 - similarity`` times the
length of the longer one. Each match is an edge, and duplicate classes are the connected components.

Sketches generate the candidate pairs for that test. They use enough hash tables for 95% of matching
pairs to share a bucket, even at the similarity threshold and with scattered edits. An exact check
between the resulting classes then finds every edge that the sketches missed.

All matches are found without expanding any group into all its pairs. *Likely* candidates are checked first:
pairs that share a small bucket or several large ones, since any common passage produces some large buckets.

1. Deduplicate exact copies, and set aside texts that share no bucket.
2. Align each text with the most frequent leader of its buckets. This resolves large groups.
3. Search only the buckets that still hold multiple classes. Buckets with the same leader form one
   group, which is partitioned into tiles of bounded size. Each tile aligns likely candidates from different
   classes, merges the classes incrementally, and returns only the edges that caused a merge.
4. Any matching texts still in different classes share a group from :mod:`feedsift.llm.shared_pieces`.
   Prefilter these groups in tiles, using bitmaps of a few bits per word to prune members that provably
   share too few words with any other. Align the rest as in step 3, regardless of their sketches.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    nullif,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedsift.llm import order_minhash, shared_pieces
from feedsift.llm.arrays import to_binary_array
from feedsift.llm.order_minhash import MAX_TABLES, allowed_edits, banded_distance
from feedsift.llm.rows import (
    KEY_BYTES,
    KEY_TYPE,
    MAX_ID,
    make_batch_udf,
    document_key,
    get_unused_column_name,
)
from feedsift.llm.words import Words
from feedsift.plans.checkpoints import materialize_compact, materialize_with_metrics
from feedsift.plans.components import connected_components
from feedsift.plans.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    prepare_for_skew_join,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.95
FEWEST_TABLES = 32
# Texts sharing a bucket of at most this size are likely candidates. Larger buckets get proportionally less weight.
SMALL_BUCKET = 16

# Words per tile side, counting each text's sketch as _SKETCH_WORDS words. Does not affect results.
TILE_WORDS = 150_000
_SKETCH_WORDS = 200
# Size multiplier for bitmap tiles, and the number of bitmap bytes compared per chunk.
_MARKED_TILE, _MARK_BYTES_AT_ONCE = 32, 1 << 17
_SUSPECTS_PER_TASK = 10_000


class _SearchConfig(NamedTuple):
    """Search parameters: the ``similarity`` threshold, shingle ``width`` and number of hash ``tables``."""

    similarity: float
    width: int
    tables: int

    @classmethod
    def of(cls, similarity: float, width: int) -> Self:
        """Build a config, reducing ``width`` only if too few shingles would stay intact at this similarity."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        while (
            num_tables := order_minhash.tables_needed(similarity, width, RECALL)
        ) > MAX_TABLES // 4 and width > 1:
            width -= 1
        return cls(similarity, width, min(max(num_tables, FEWEST_TABLES), MAX_TABLES))

    @property
    def evidence(self) -> int:
        """Minimum total weight of shared buckets for a likely candidate pair. The largest buckets have weight 1."""
        return math.ceil(self.tables / 8)


def near_duplicate_classes(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``class_id`` (the smallest id in the class) and ``is_duplicate`` for each row.

    Every document in a class is a duplicate except the one with the smallest id. Texts with the same
    words, ignoring case and whitespace, are exact duplicates. Null or blank text matches nothing
    and forms a singleton class. Rows with the same id and text get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    search = _SearchConfig.of(similarity, shingle_words)
    texts = documents.select("doc_id", document_key().alias("key"), "text")
    sketch_udf = make_batch_udf(
        partial(_sketch_batch, search=search),
        "digest binary, buckets array<long>, length long",
    )
    sketched = texts.withColumn("sketch", sketch_udf("text")).select(
        "doc_id", "key", "sketch.*"
    )
    sketches, (word_count,) = materialize_with_metrics(sketched, F.sum("length"))
    distinct_texts = (
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("key").alias("node"), first("buckets").alias("buckets"))
    )

    roots = _link_likely_candidates(
        _find_candidates(distinct_texts, search), texts, search
    )
    excluded_nodes = sketches.select(col("key").alias("node")).join(
        distinct_texts, "node", "left_anti"
    )
    roots = _link_remaining_candidates(
        roots, texts, excluded_nodes, word_count or 0, search
    )
    digest_roots = distinct_texts.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    canonical_key = coalesce("root", "key")
    return sketches.join(prepare_for_skew_join(digest_roots), "digest", "left").select(
        "doc_id",
        "key",
        nullif(canonical_key["id"], lit(MAX_ID)).alias("class_id"),
        (canonical_key != col("key")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one unchanged row with the smallest id from each class of :func:`near_duplicate_classes`."""
    key_col = get_unused_column_name(documents, "key")
    classes = near_duplicate_classes(documents, similarity, shingle_words)
    key_counts = classes.groupBy(col("key").alias(key_col), "is_duplicate").count()
    flagged_keys, (num_flagged, num_duplicates) = materialize_with_metrics(
        key_counts.filter("is_duplicate or count > 1"),
        count("*"),
        count_if("is_duplicate"),
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(keys.select(key_col), KEY_BYTES * num_flagged)
        return documents.withColumn(key_col, document_key()).join(lookup, key_col, how)

    deduplicated = filter_by_keys(flagged_keys, "left_anti")
    if num_flagged > num_duplicates:
        deduplicated = deduplicated.union(
            filter_by_keys(
                flagged_keys.filter("not is_duplicate"), "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _find_candidates(distinct_texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return candidate texts with their shared ``buckets``, smallest first, and the matching ``weights`` and ``groups``.

    A bucket's group is identified by its leader. A likely candidate must share one of the first ``searched``
    buckets (prefix filtering), since the total weight of the rest is below ``search.evidence``.
    """
    bucket_entries = distinct_texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("members"), F.min(xxhash64("node")).alias("leader"))
        .filter(col("members") > 1)
    )

    def compute_weight(bucket: Column) -> Column:
        return ceil(
            search.evidence
            * SMALL_BUCKET
            / greatest(bucket["members"], lit(SMALL_BUCKET))
        ).cast("short")

    def accumulate_weight(acc: Column, weight: Column) -> Column:
        """Update the running weight total and the count of buckets at which it is at least ``search.evidence``."""
        return array(
            acc[0] + weight, acc[1] + (acc[0] + weight >= search.evidence).cast("int")
        )

    buckets_by_text = (
        bucket_entries.join(
            prepare_for_skew_join(shared_buckets).hint("shuffle_hash"), "bucket"
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("members", "bucket", "leader"))).alias(
                "shared"
            )
        )
        .withColumn("weights", transform("shared", compute_weight))
        .withColumn(
            "searched", aggregate(reverse("weights"), lit([0, 0]), accumulate_weight)[1]
        )
    )

    def with_votes(leader):
        return struct(
            size(F.filter("leaders", lambda other: other == leader)).alias("votes"),
            leader.alias("hash"),
        )

    candidates = buckets_by_text.withColumn(
        "leaders", array_remove("shared.leader", xxhash64("node"))
    ).select(
        "node",
        col("shared.bucket").alias("buckets"),
        "weights",
        col("shared.leader").alias("groups"),
        "searched",
        array_max(transform(array_distinct("leaders"), with_votes)).alias("leader"),
    )
    return materialize_compact(candidates, _SUSPECTS_PER_TASK)[0]


def _with_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's word count (``length``) and packed word hashes (``words``)."""
    node_texts = texts.select(col("key").alias("node"), "text")
    nodes = broadcast_if_small(
        candidates.select("node"), KEY_BYTES * candidates.count()
    )
    candidate_texts = node_texts.join(nodes, "node", "left_semi")
    tokenize_udf = make_batch_udf(_describe, "length long, words binary")
    tokenized = (
        candidate_texts.dropDuplicates(["node"])
        .join(candidates, "node")
        .withColumn("text", tokenize_udf("text"))
    )
    return materialize_compact(
        tokenized.select(*candidates.columns, "text.*"), _SUSPECTS_PER_TASK
    )[0]


def _link_likely_candidates(
    candidates: DataFrame, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Match likely candidates and return ``node, root`` for each text transitively connected to a smaller key."""
    tokenized = _with_words(candidates.filter(col("searched") > 0), texts)
    followers = tokenized.filter(col("leader.votes") >= search.evidence).select(
        "node", "words", "leader.hash"
    )
    leaders = tokenized.selectExpr(
        "node as other", "words as other_words", "xxhash64(node) as hash"
    )
    pairs = followers.join(leaders, "hash")
    verify_udf = make_batch_udf(
        partial(_verify_pairs, similarity=search.similarity), "linked boolean"
    )
    roots, _ = connected_components(
        pairs.filter(verify_udf("words", "other_words")["linked"]).select(
            "node", "other"
        )
    )

    memberships = arrays_zip(
        col("groups").alias("group"), col("buckets").alias("bucket")
    )
    members, _ = _find_multiclass_groups(
        tokenized.select(
            "node", "length", F.slice(memberships, 1, "searched").alias("places")
        ),
        roots,
    )
    return _align_and_merge(roots, members, tokenized, search, likely=True)


def _link_remaining_candidates(
    roots: DataFrame,
    texts: DataFrame,
    excluded_nodes: DataFrame,
    word_count: int,
    search: _SearchConfig,
) -> DataFrame:
    """Update ``roots`` with all remaining matches, skipping ``excluded_nodes`` (exact duplicates and blank texts)."""
    linked_nodes = roots.union(roots.select("root", "root").distinct())
    assignments = linked_nodes.withColumn("is_settled", lit(False)).union(
        excluded_nodes.select("node", "node", lit(True))
    )
    assignments, row_count = materialize_compact(assignments, 64 * _SUSPECTS_PER_TASK)
    labels = assignments.select("node", "is_settled", xxhash64("root").alias("label"))
    # Prefer ids to hashes, since nearby ids compress far better.
    numeric_id = coalesce(nullif("node.id", lit(MAX_ID)), xxhash64("node")).alias(
        "number"
    )
    nodes = texts.select(col("key").alias("node"), "text").select("*", numeric_id)
    labelled = nodes.join(
        broadcast_if_small(labels, KEY_BYTES * row_count), "node", "left"
    ).filter("is_settled is not true")
    labelled = labelled.select(
        "number", coalesce("label", lit(shared_pieces.ALONE)).alias("label"), "text"
    )

    groups = shared_pieces.find_candidate_groups(
        labelled, word_count, search.similarity
    )
    node_roots = (
        nodes.drop("text")
        .distinct()
        .join(assignments, "node", "left")
        .filter("is_settled is not true")
    )
    members = groups.join(node_roots, "number").select(
        "node", coalesce("root", "node").alias("root"), "group"
    )
    members, row_count = materialize_compact(members, 64 * _SUSPECTS_PER_TASK)
    if row_count:
        members, row_count = _prefilter_members(members, texts, search)
    if not row_count:
        return roots
    return _align_and_merge(
        roots,
        members,
        _with_words(members.select("node").distinct(), texts),
        search,
        likely=False,
    )


def _align_and_merge(
    roots: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    search: _SearchConfig,
    *,
    likely: bool,
) -> DataFrame:
    """Align the pairs in each group, or only likely candidates if ``likely`` is set, and return updated ``roots``."""
    tiles = _assign_tiles(
        members,
        candidates,
        ["node"],
        ["words", "buckets", "weights"] if likely else ["words"],
        TILE_WORDS,
    )
    edges = tiles.mapInArrow(
        partial(_search_tiles, search=search), f"node {KEY_TYPE}, root {KEY_TYPE}"
    )
    return connected_components(roots.union(edges))[0]


def _find_multiclass_groups(
    candidates: DataFrame, roots: DataFrame
) -> tuple[DataFrame, int]:
    """Add each text's ``root`` and explode ``places`` to one row per ``group`` where its bucket has multiple classes.

    Buckets with the same leader overlap heavily, so grouping them avoids repeated searches.
    Returns the DataFrame and its row count.
    """
    node_roots = candidates.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = node_roots.select("*", inline("places")).drop("places")
    is_multiclass = F.min(xxhash64("root")) != F.max(xxhash64("root"))
    multiclass_buckets = (
        members.groupBy("bucket")
        .agg(is_multiclass.alias("is_mixed"))
        .filter("is_mixed")
        .select("bucket")
    )
    distinct_members = (
        members.join(prepare_for_skew_join(multiclass_buckets), "bucket")
        .drop("bucket")
        .distinct()
    )
    return materialize_compact(distinct_members, 64 * _SUSPECTS_PER_TASK)


def _prefilter_members(
    members: DataFrame, texts: DataFrame, search: _SearchConfig
) -> tuple[DataFrame, int]:
    """Return the members that may share enough words with another class in their group, and the row count."""
    nodes, num_nodes = materialize_compact(
        members.select("node").distinct(), 64 * _SUSPECTS_PER_TASK
    )
    node_texts = texts.select(col("key").alias("node"), "text")
    # Filter only if the keys can be broadcast: computing bitmaps for every text is cheaper than a shuffle.
    if KEY_BYTES * num_nodes <= BROADCAST_BYTES:
        node_texts = node_texts.join(broadcast(nodes), "node", "left_semi")
    bitmap_udf = make_batch_udf(
        partial(_compute_word_bitmaps, similarity=search.similarity),
        "length long, marks array<binary>",
    )
    bitmaps = (
        node_texts.withColumn("text", bitmap_udf("text"))
        .select("node", "text.*")
        .dropDuplicates(["node"])
    )
    bitmaps = bitmaps.select(
        "node", "length", explode("marks").alias("mark")
    ).withColumn("band", length("mark"))
    bitmaps, _ = materialize_compact(bitmaps, 8 * _SUSPECTS_PER_TASK)

    banded = members.join(bitmaps.drop("mark"), "node").withColumn(
        "group", struct("group", "band")
    )
    features = bitmaps.withColumnRenamed("length", "word_count")
    tiles = _assign_tiles(
        banded,
        features,
        ["node", "band"],
        ["node", "word_count", "mark"],
        _MARKED_TILE * TILE_WORDS,
    )
    schema = f"group long, root {KEY_TYPE}, node {KEY_TYPE}, length long"
    filtered = tiles.mapInArrow(
        partial(_prefilter_tiles, similarity=search.similarity), schema
    )
    return materialize_compact(filtered.distinct(), 64 * _SUSPECTS_PER_TASK)


def _assign_tiles(
    members: DataFrame,
    features: DataFrame,
    key: list[str],
    feature_cols: list[str],
    block_words: int,
) -> DataFrame:
    """Partition each group into tiles of ``block_words`` words per side, so every cross-class pair shares a tile.

    A group's largest class gets its own blocks, which are paired only with blocks of the other classes. Each
    member includes the ``feature_cols`` from its row in ``features``, joined on ``key``.
    """
    largest_class = F.max(struct("size", "root"))
    layouts = (
        members.groupBy("group", "root")
        .agg(F.sum(col("length") + _SKETCH_WORDS).alias("size"))
        .groupBy("group")
        .agg(
            largest_class["root"].alias("largest"),
            ceil(largest_class["size"] / block_words).alias("inner_blocks"),
            ceil((F.sum("size") - largest_class["size"]) / block_words).alias(
                "outer_blocks"
            ),
        )
        .filter(col("outer_blocks") > 0)
    )

    in_largest_class = col("root") == col("largest")
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    member_hash = xxhash64("node", "group")
    block = when(
        in_largest_class, outer_blocks + pmod(member_hash, inner_blocks)
    ).otherwise(pmod(member_hash, outer_blocks))
    num_partners = when(in_largest_class, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    return (
        members.join(prepare_for_skew_join(layouts), "group")
        .select(
            "group", *key, "root", block.alias("block"), num_partners.alias("partners")
        )
        .join(features, key)
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .groupBy(
            "group",
            least("block", "partner").alias("row"),
            greatest("block", "partner").alias("column"),
        )
        .agg(collect_list(struct("root", "block", *feature_cols)).alias("members"))
    )


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile whose word bitmaps allow a match with a member of another class."""
    for batch in batches:
        filtered_tables = []
        for members, *tile_key in zip(
            batch["members"],
            *batch.select(["group", "row", "column"]).to_pydict().values(),
        ):
            (group, row, column), (roots, blocks, nodes, lengths, bitmaps) = (
                tile_key,
                members.values.flatten(),
            )
            sides = [
                np.flatnonzero(blocks.to_numpy() == block) for block in (row, column)
            ]
            has_candidate = _has_candidate_match(
                sides, _encode_classes(roots), lengths.to_numpy(), bitmaps, similarity
            )
            groups = np.full(len(has_candidate), group["group"])
            filtered_tables.append(
                pa.table(
                    {"group": groups, "root": roots, "node": nodes, "length": lengths}
                ).filter(has_candidate)
            )
        if filtered_tables:
            yield from pa.concat_tables(filtered_tables).combine_chunks().to_batches()


def _has_candidate_match(
    sides: list[np.ndarray],
    classes: np.ndarray,
    lengths: np.ndarray,
    marks: pa.Array,
    similarity: float,
) -> np.ndarray:
    """Return a mask of the texts that may match a text of another class on the opposite side of the tile."""
    bitmaps = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(
        len(marks), -1
    )
    min_overlap = (lengths - allowed_edits(lengths, similarity)).astype(np.int32)
    has_candidate = np.zeros(len(marks), bool)
    chunk_size = min(512, 1 + _MARK_BYTES_AT_ONCE // bitmaps.shape[1])
    is_diagonal = np.array_equal(*sides)
    for left, right in product(
        *[
            [side[i : i + chunk_size] for i in range(0, len(side), chunk_size)]
            for side in sides
        ]
    ):
        if is_diagonal and right[0] < left[0]:
            continue
        max_overlap = order_minhash.overlap_upper_bound(
            bitmaps[left], lengths[left], bitmaps[right], lengths[right]
        )
        may_match = max_overlap >= np.maximum.outer(
            min_overlap[left], min_overlap[right]
        )
        may_match &= classes[left, None] != classes[right]
        has_candidate[left] |= may_match.any(axis=1)
        has_candidate[right] |= may_match.any(axis=0)
    return has_candidate


def _encode_classes(roots: pa.Array) -> np.ndarray:
    class_codes = {}
    return np.array(
        [
            class_codes.setdefault((*root.values(),), len(class_codes))
            for root in roots.to_pylist()
        ]
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an edge between the roots of each pair of classes merged within a tile."""
    for batch in batches:
        edges = []
        for members, row, column in zip(
            batch["members"], batch["row"].to_pylist(), batch["column"].to_pylist()
        ):
            roots, blocks, *features = members.values.flatten()
            row_members, column_members = (
                np.flatnonzero(blocks.to_numpy() == block) for block in (row, column)
            )
            tile = _Tile(search, roots, *features)
            for index in row_members.tolist():
                matches = tile.link(
                    index,
                    (
                        column_members[column_members > index]
                        if row == column
                        else column_members
                    ),
                )
                edges += [
                    {"node": roots[index].as_py(), "root": roots[other].as_py()}
                    for other in matches
                ]
        if edges:
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"node": roots.type, "root": roots.type})
            )


class _Tile:
    """The texts in one tile and their tile-local class assignments."""

    def __init__(
        self,
        search: _SearchConfig,
        roots: pa.Array,
        words: pa.Array,
        *sketches: pa.Array,
    ):
        self._classes = _encode_classes(roots)
        self._words = [np.frombuffer(packed, "<u4") for packed in words.to_pylist()]
        self._limits = allowed_edits(
            np.array([len(text_hashes) for text_hashes in self._words]),
            search.similarity,
        )
        self._histograms = np.stack(
            [order_minhash.histogram(text_hashes) for text_hashes in self._words]
        )
        self._sketches = None
        if sketches:
            self._keep_sketches(*sketches, search)

    def _keep_sketches(
        self, buckets: pa.Array, weights: pa.Array, search: _SearchConfig
    ) -> None:
        # Slots without a shared bucket get a placeholder unique to the text, so they never match.
        self._sketches = np.repeat(np.arange(len(buckets)), search.tables).reshape(
            -1, search.tables
        )
        self._weights, self._evidence = (
            np.zeros(self._sketches.shape, np.int32),
            search.evidence,
        )
        bucket_ids = buckets.flatten().to_numpy()
        indices = pc.list_parent_indices(buckets).to_numpy(), bucket_ids % MAX_TABLES
        self._sketches[indices], self._weights[indices] = (
            bucket_ids,
            weights.flatten().to_numpy(),
        )

    def link(self, index: int, others: np.ndarray) -> Iterator[int]:
        """Merge a text's class with those of its near duplicates in ``others``, yielding one index per merged class.

        If the tile has sketches, only likely candidates are compared.
        """
        classes = self._classes
        others = others[classes[others] != classes[index]]
        if self._sketches is not None:
            others = others[
                (self._sketches[others] == self._sketches[index]) @ self._weights[index]
                >= self._evidence
            ]
        if not len(others):
            return
        edit_limits = np.maximum(self._limits[others], self._limits[index])
        slack = edit_limits - order_minhash.edit_distance_lower_bound(
            self._histograms[index], self._histograms[others]
        )
        candidate_order = np.argsort(-slack)[: np.count_nonzero(slack >= 0)]
        for other, max_edits in zip(
            others[candidate_order].tolist(), edit_limits[candidate_order].tolist()
        ):
            is_cross_class = classes[other] != classes[index]
            if (
                is_cross_class
                and banded_distance(self._words[index], self._words[other], max_edits)
                is not None
            ):
                classes[classes == classes[other]] = classes[index]
                yield other


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def _sketch_batch(texts: pa.Array, search: _SearchConfig) -> dict:
    hashes, offsets = _word_hashes(texts)
    buckets = order_minhash.sketches(hashes, offsets, search.width, search.tables)
    return {
        "digest": [
            hashlib.sha256(text_hashes).digest()[:16] if len(text_hashes) else None
            for text_hashes in np.split(hashes, offsets[1:-1])
        ],
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(offsets)) * search.tables, buckets.ravel()
        ),
        "length": np.diff(offsets),
    }


def _describe(texts: pa.Array) -> dict:
    hashes, offsets = _word_hashes(texts)
    return {
        "length": np.diff(offsets),
        "words": to_binary_array(hashes.astype("<u4").view(np.uint8), 4 * offsets).cast(
            pa.binary()
        ),
    }


def _compute_word_bitmaps(texts: pa.Array, similarity: float) -> dict:
    hashes, offsets = _word_hashes(texts)
    words = np.split(hashes.astype(np.uint32), offsets[1:-1])
    return {
        "length": np.diff(offsets),
        "marks": [
            order_minhash.marks(text_hashes, similarity) for text_hashes in words
        ],
    }


def _verify_pairs(ones: pa.Array, others: pa.Array, similarity: float) -> dict:
    is_match = []
    for pair in zip(ones.to_pylist(), others.to_pylist()):
        left, right = (np.frombuffer(words, "<u4") for words in pair)
        max_edits = int(allowed_edits(max(len(left), len(right)), similarity))
        is_match.append(banded_distance(left, right, max_edits) is not None)
    return {"linked": is_match}
