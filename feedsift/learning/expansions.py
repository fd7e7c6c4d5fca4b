"""Distributionally similar terms for query expansion.

Each term is represented by its context words, weighted by positive pointwise mutual information
(PPMI; Levy, Goldberg and Dagan, "Improving Distributional Similarity", 2015) and feature-hashed into a
fixed-length vector. Its alternatives are its nearest neighbours by cosine similarity.

Approximate nearest neighbours are found by cluster pruning (Chierichetti et al., "Finding Near Neighbors
Through Cluster Pruning", 2007). Pivot terms are sampled by hash. Every term, regardless of frequency, is
assigned to the cells of its nearest pivots and compared with all other terms in those cells. The pivot
count scales with the vocabulary, and large cells are split into tiles of bounded size.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from feedsift.plans.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from feedsift.plans.joins import broadcast_if_small, prepare_for_skew_join
from feedsift.plans.ranking import number_rows, top_per_group
from feedsift.search.text import field_tokens

WINDOW = 4
ALTERNATIVES = 5
DIMENSIONS = 512

# Increasing either value improves recall for less similar neighbours.
CELLS_PER_WORD = 16
WORDS_PER_PIVOT = 32

# Neither setting affects the results. Each broadcast batch of pivots takes 8 MB.
TILE_WORDS = 2_048
PIVOTS_PER_PASS = 16_384

_WORDS_AT_ONCE = 256
_NEAREST = "array<struct<closeness: float, cell: bigint>>"


def word_vectors(docs: DataFrame) -> DataFrame:
    """Return ``term`` and an int8 ``vector`` for each term that has context words in a title or body."""
    vectorize_udf = arrow_udf(_describe, "binary").asNondeterministic()
    return _build_context_profiles(field_tokens(docs, fields=["title", "body"])).select(
        "term", vectorize_udf("profile").alias("vector")
    )


def search_expansions(docs: DataFrame) -> DataFrame:
    """Return the top alternatives for each term in :func:`word_vectors`, ranked by similarity."""
    words, count = materialize_with_count(word_vectors(docs))
    tiles = (
        _assign_tiles(_cells(words, count))
        .join(words, "term")
        .groupBy("cell", "row", "column")
    )
    candidates = tiles.applyInArrow(
        _find_nearest_neighbors, "term string, alternative string, similarity double"
    ).distinct()
    top_alternatives = top_per_group(
        candidates,
        ["term"],
        [desc("similarity"), "alternative"],
        ALTERNATIVES,
        "alternative_rank",
    )
    return top_alternatives.select(
        "term", "alternative_rank", "alternative", "similarity"
    )


def build_expanded_queries(expansions: DataFrame) -> DataFrame:
    """Build an OR query string from each term and its alternatives."""
    ranked_alternatives = sort_array(
        collect_list(struct("alternative_rank", "alternative"))
    )["alternative"]
    return expansions.groupBy("term").agg(
        concat_ws(" OR ", "term", ranked_alternatives).alias("keywords")
    )


def _build_context_profiles(texts: DataFrame) -> DataFrame:
    """Build each term's sparse ``profile`` by signed feature hashing of its context words' PPMI weights."""
    right_context = explode(F.slice("tokens", col("position") + 2, WINDOW))
    pairs = materialize(
        texts.select("tokens", posexplode("tokens").alias("position", "word"))
        .select("word", right_context.alias("next"))
        .groupBy(
            least("word", "next").alias("one"), greatest("word", "next").alias("other")
        )
        .count()
    )
    symmetric_pairs = expr(
        "inline(array(struct(one as term, other as context), struct(other as term, one as context)))"
    )
    term_counts = (
        pairs.select("count", symmetric_pairs)
        .groupBy("term")
        .agg(F.sum("count").alias("meetings"))
    )
    marginals, (total_count, size_bytes) = materialize_with_metrics(
        term_counts, F.sum("meetings"), F.sum(octet_length("term") + 60)
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            broadcast_if_small(
                marginals.toDF(side, f"{side}_meetings"), size_bytes or 0
            ),
            side,
        )

    expected_count = col("one_meetings") / (total_count or 1) * col("other_meetings")
    # Add-one smoothing keeps a single chance co-occurrence from scoring as a strong association. Integer
    # weights make the sums independent of aggregation order.
    weight = F.round(1_000 * log((col("count") + 1) / (expected_count + 1))).cast(
        "long"
    )
    sign = 2 * pmod(F.hash("context"), lit(2)) - 1
    return (
        pairs.filter(weight > 0)
        .select(weight.alias("weight"), symmetric_pairs)
        .groupBy("term", pmod(xxhash64("context"), lit(DIMENSIONS)).alias("dimension"))
        .agg(F.sum(sign * col("weight")).alias("weight"))
        .filter(col("weight") != 0)
        .repartition("term")
        .groupBy("term")
        .agg(collect_list(struct("dimension", "weight")).alias("profile"))
    )


def _describe(profiles: pa.Array) -> pa.Array:
    """Quantise sparse profiles to dense int8 vectors so that their dot products are exact."""
    dimensions, weights = (field.to_numpy() for field in profiles.flatten().flatten())
    dense = np.zeros((len(profiles), DIMENSIONS), np.float32)
    dense[pc.list_parent_indices(profiles).to_numpy(), dimensions] = weights
    vectors = np.rint(127 * dense / np.abs(dense).max(axis=1, keepdims=True))
    return pa.array(
        [vector.tobytes() for vector in vectors.astype(np.int8)], pa.binary()
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), np.int8)
        .reshape(-1, DIMENSIONS)
        .astype(np.float32)
    )


def _cells(words: DataFrame, count: int) -> DataFrame:
    """Return ``term, cell`` for each term's nearest pivots. Small vocabularies use a single cell."""
    # Above the square-root cap, cell assignment would cost more than the smaller cells save.
    pivot_count = min(count // WORDS_PER_PIVOT, CELLS_PER_WORD * math.isqrt(count))
    if pivot_count <= 4 * CELLS_PER_WORD:
        return words.selectExpr("term", "0 as cell")
    pivots = number_rows(words, [xxhash64("term"), "term"], "cell").rows
    assigned = words.withColumn("nearest", array().cast(_NEAREST))
    for start in range(0, pivot_count, PIVOTS_PER_PASS):
        pivot_batch = pivots.filter(
            col("cell").between(start, min(start + PIVOTS_PER_PASS, pivot_count) - 1)
        )
        merged = sort_array(
            concat("nearest", _make_nearest_pivots_udf(pivot_batch)("vector")),
            asc=False,
        )
        assigned = materialize(
            assigned.withColumn("nearest", F.slice(merged, 1, CELLS_PER_WORD))
        )
    return assigned.select("term", explode("nearest.cell").alias("cell"))


def _make_nearest_pivots_udf(pivots: DataFrame) -> Callable[[str], Column]:
    """Broadcast ``pivots`` and return a UDF that finds the nearest ones for each vector."""
    broadcast_pivots = pivots.sparkSession.sparkContext.broadcast(
        pivots.select("cell", "vector").toArrow().sort_by("cell")
    )

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        cells = broadcast_pivots.value["cell"].to_numpy()
        pivot_matrix = _as_matrix(broadcast_pivots.value["vector"])
        norms = np.linalg.norm(pivot_matrix, axis=1)
        k = min(CELLS_PER_WORD, len(cells))
        top_scores = np.empty((len(vectors), k), np.float32)
        top_indices = np.empty((len(vectors), k), np.int64)
        for start in range(0, len(vectors), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE)
            scores = _as_matrix(vectors[chunk]) @ pivot_matrix.T / norms
            top_indices[chunk] = np.argpartition(scores, -k, axis=1)[:, -k:]
            top_scores[chunk] = np.take_along_axis(scores, top_indices[chunk], axis=1)
        entries = pa.StructArray.from_arrays(
            [top_scores.ravel(), cells[top_indices].ravel()], ["closeness", "cell"]
        )
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * k, entries)

    return arrow_udf(find_nearest_pivots, _NEAREST)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``term, cell, row, column`` so that every pair of terms in a cell shares a tile of two blocks."""
    block_count = greatest(ceil(2 * F.count("*") / TILE_WORDS), lit(2))
    with_block_count = members.join(
        prepare_for_skew_join(members.groupBy("cell").agg(block_count.alias("blocks"))),
        "cell",
    )
    block = pmod(xxhash64("term", "cell"), "blocks")
    block_pairs = with_block_count.withColumn(
        "partner", explode(array_remove(sequence(lit(0), col("blocks") - 1), block))
    )
    row = least(block, "partner")
    column = greatest(block, "partner")
    return block_pairs.select("term", "cell", row.alias("row"), column.alias("column"))


def _find_nearest_neighbors(tile: pa.Table) -> pa.Table:
    """Find each term's nearest neighbours within a tile by cosine similarity."""
    tile = tile.sort_by("term")
    vectors = _as_matrix(tile["vector"])
    dot_products = (vectors @ vectors.T).astype(np.float64)
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(cosines, 0)

    term_indices = np.arange(len(vectors))
    top_indices = np.empty((len(vectors), ALTERNATIVES), np.int64)
    similarity = np.empty(top_indices.shape)
    for rank in range(ALTERNATIVES):
        top_indices[:, rank] = cosines.argmax(axis=1)
        similarity[:, rank] = cosines[term_indices, top_indices[:, rank]]
        cosines[term_indices, top_indices[:, rank]] = 0

    rows, ranks = np.nonzero(similarity)
    terms = tile["term"]
    columns = [
        terms.take(rows),
        terms.take(top_indices[rows, ranks]),
        similarity[rows, ranks],
    ]
    return pa.table(columns, ["term", "alternative", "similarity"])
