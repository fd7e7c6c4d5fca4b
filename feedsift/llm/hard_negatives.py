"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Embeddings are quantized to integers, so that scores and ties are identical on every machine, and each
gets a one-bit sign code. Anchors are compared with indexed rows in tiles of bounded size. Within a tile,
the codes give lower and upper bounds on every score, and only rows that could still enter an anchor's
top k are scored exactly. The result matches a brute-force search.

Rows are hash-partitioned into tiles independently of label and vector, so neither can cause skew.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedsift.llm import sign_codes
from feedsift.llm.arrays import to_binary_array, flatten_bytes, split_batches
from feedsift.llm.sign_codes import SignCodes
from feedsift.plans.checkpoints import materialize, materialize_with_count
from feedsift.plans.ranking import top_per_group

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Inclusive score range for a hard negative, as percentages of its positive's score.
BAND = (80, 100)

# The next two settings affect performance only. Approximate number of vector components on each side of a tile.
TILE_COMPONENTS = 2_000_000
# Number of top estimates scored first per requested result, to tighten the pruning threshold for the rest.
_PROBES_PER_RESULT = 16

_LONG = np.iinfo(np.int64)
_MATCH_SCHEMA = "anchor long, band long, vec_id long, score long"


class VectorIndex(NamedTuple):
    """Numbered ``rows`` with ``vec_id, label, vector`` and a sign code, their count, and the maximum dimension."""

    rows: DataFrame
    total: int
    dimensions: int


def index_vectors(embeddings: DataFrame, scale: float = SCALE) -> VectorIndex:
    """Quantize each ``embedding`` component ``x`` to ``floor(scale * x)`` and compute the sign codes.

    Rows are dropped if ``vec_id``, ``label`` or ``embedding`` is null, or if any component is
    null or non-finite. The rest are deduplicated on those three columns. Shorter vectors, including
    empty ones, are zero-padded. Labels are integers, and other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = (
        embeddings.select("vec_id", "label", "embedding")
        .dropna()
        .filter(is_finite)
        .distinct()
    )
    quantized_df = valid_df.select(
        col("vec_id").cast("long"), col("label").cast("long"), vector.alias("vector")
    )
    numbered_df = quantized_df.withColumn("row", monotonically_increasing_id())
    dimensions = max(
        embeddings.filter(is_finite).agg(F.max(size("embedding"))).first()[0] or 0, 1
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _rows_per_tile(dimensions, TILE_COMPONENTS)
        for batch in split_batches(batches, "vector"):
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            ):
                signs, alignment, residual = SignCodes.of(
                    _as_matrix(chunk["vector"], dimensions)
                )
                packed = to_binary_array(
                    signs.view(np.uint8).ravel(),
                    np.arange(len(chunk) + 1) * signs[0].nbytes,
                )
                code_columns = {
                    "signs": packed.cast(pa.binary()),
                    "alignment": alignment,
                    "residual": residual,
                }
                yield pa.record_batch(
                    dict(zip(chunk.schema.names, chunk.columns)) | code_columns
                )

    schema = "vec_id long, label long, vector array<long>, row long, signs binary, alignment double, residual double"
    return VectorIndex(
        *materialize_with_count(numbered_df.mapInArrow(encode, schema)), dimensions
    )


def mine_hard_negatives(
    index: VectorIndex,
    is_anchor: Column,
    max_positives: int = POSITIVES,
    max_negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return hard negatives as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. Rows are ranked by descending inner product
    with the anchor, with ties broken by ascending ``vec_id``. An anchor's positives are the top
    ``max_positives`` rows with the same label and a different id. For each positive, the top
    ``max_negatives`` rows with a different label and a score within ``band`` are ranked from 1.

    There may be fewer of either. A positive without negatives produces no rows, which is always the case
    if its score is below zero. Rows that share only an id are treated as separate anchors and candidates.
    Components and scores are clamped to the range of a long. An empty index gives an empty result.
    """
    rows_per_tile = _rows_per_tile(index.dimensions, tile_components)
    anchor_rows = index.rows.filter(is_anchor).select(
        col("row").alias("anchor"), "vec_id", "label", "vector"
    )
    anchors, anchor_count = materialize_with_count(anchor_rows)
    dimensions, (min_pct, max_pct) = index.dimensions, band

    def search_top_k(
        queries: DataFrame, k: int, search: Callable[["_Tile", dict], list]
    ) -> DataFrame:
        matches = _apply_to_tiles(
            queries,
            anchor_count,
            index,
            rows_per_tile,
            _make_tile_search(dimensions, search),
        )
        return top_per_group(
            matches, ["anchor", "band"], [desc("score"), "vec_id"], k, "rank"
        )

    def find_positives(tile: _Tile, anchor: dict) -> list:
        label_rows = tile.rows_of(anchor["label"])
        return tile.best(
            anchor,
            label_rows,
            tile.ids[label_rows] != anchor["vec_id"],
            [(_LONG.min, _LONG.max)],
            max_positives,
        )

    def find_negatives(tile: _Tile, anchor: dict) -> list:
        bands = [
            (-(-min_pct * score // 100), max_pct * score // 100)
            for score in anchor["scores"]
        ]
        return tile.best(
            anchor,
            slice(0, len(tile.ids)),
            tile.labels != anchor["label"],
            bands,
            max_negatives,
        )

    sorted_matches = sort_array(collect_list(struct("rank", "vec_id", "score")))
    positives = (
        search_top_k(anchors, max_positives, find_positives)
        .groupBy("anchor")
        .agg(sorted_matches.alias("positives"))
    )
    anchor_positives = materialize(anchors.join(positives, "anchor"))
    anchors_with_scores = anchor_positives.select(
        *anchors.columns, col("positives.score").alias("scores")
    )
    negatives = search_top_k(anchors_with_scores, max_negatives, find_negatives)

    pairs = anchor_positives.selectExpr(
        "anchor", "vec_id as anchor_id", "posexplode(positives) as (band, positive)"
    )
    return negatives.join(pairs, ["anchor", "band"]).selectExpr(
        "anchor_id",
        "positive.vec_id as positive_id",
        "rank",
        "vec_id as negative_id",
        "positive.score as positive_score",
        "score as negative_score",
    )


class _Tile:
    """The indexed rows of one tile, sorted by label."""

    def __init__(self, rows: pa.Table, dimensions: int):
        rows = rows.sort_by("label").combine_chunks().to_batches()[0]
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        signs = (
            flatten_bytes(rows["signs"])[0].copy().view("<u8").reshape(len(rows), -1)
        )
        self._codes = SignCodes(
            signs, rows["alignment"].to_numpy(), rows["residual"].to_numpy()
        )
        self._vectors = _as_matrix(rows["vector"], dimensions)
        self._longest = np.hypot(self._codes.alignment, self._codes.residual).max()

    def rows_of(self, label: int) -> slice:
        return slice(
            np.searchsorted(self.labels, label),
            np.searchsorted(self.labels, label, "right"),
        )

    def best(
        self,
        anchor: dict,
        row_slice: slice,
        is_eligible: np.ndarray,
        bands: list[tuple],
        k: int,
    ) -> list[tuple]:
        """Return ``(band, vec_id, score)`` for the top ``k`` eligible rows in each score band."""
        estimate, radius = sign_codes.estimate_inner_product_bounds(
            anchor["turned"], self._codes.part(row_slice)
        )
        lower_bounds = np.minimum(estimate - radius, _LONG.max)
        upper_bounds = np.maximum(estimate + radius, _LONG.min)

        def get_candidate_mask(bands: list[tuple]) -> np.ndarray:
            overlaps_band = np.zeros(len(estimate), bool)
            for min_score, max_score in bands:
                if min_score <= max_score:
                    overlaps_band |= (upper_bounds >= float(min_score)) & (
                        lower_bounds <= float(max_score)
                    )
            return overlaps_band & is_eligible

        def get_top_k_per_band(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            ids = self.ids[row_slice][rows]
            scores = self._scores(anchor, row_slice.start + rows)
            return [
                _top_k_in_range(ids, scores, min_score, max_score, k)
                for min_score, max_score in bands
            ]

        candidates, probe_count = np.flatnonzero(
            get_candidate_mask(bands)
        ), _PROBES_PER_RESULT * k * len(bands)
        if len(candidates) > probe_count:
            probe_results = get_top_k_per_band(
                candidates[
                    np.argpartition(estimate[candidates], -probe_count)[-probe_count:]
                ]
            )
            bands = [
                (int(scores[-1]) if len(scores) == k else min_score, max_score)
                for (min_score, max_score), (_, scores) in zip(bands, probe_results)
            ]
            candidates = np.flatnonzero(get_candidate_mask(bands))
        return [
            (band, *row)
            for band, matches in enumerate(get_top_k_per_band(candidates))
            for row in zip(*matches)
        ]

    def _scores(self, anchor: dict, rows: np.ndarray) -> np.ndarray:
        vectors = self._vectors.take(rows, axis=0)
        scores = np.einsum("ij,j->i", vectors, anchor["vector"])
        if self._longest * np.linalg.norm(anchor["turned"]) >= _LONG.max / 2:
            may_overflow = (
                np.abs(vectors.astype(float)) @ np.abs(anchor["vector"].astype(float))
                >= _LONG.max / 2
            )
            exact_scores = vectors[may_overflow].astype(object) @ anchor[
                "vector"
            ].astype(object)
            scores[may_overflow] = [
                min(max(score, _LONG.min), _LONG.max) for score in exact_scores
            ]
        return scores


def _top_k_in_range(
    ids: np.ndarray, scores: np.ndarray, min_score: int, max_score: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores within ``[min_score, max_score]``, breaking ties by ascending id."""
    in_range = np.flatnonzero((scores >= min_score) & (scores <= max_score))
    if len(in_range) > k:
        in_range = in_range[scores[in_range] >= np.partition(scores[in_range], -k)[-k]]
    top_indices = in_range[np.lexsort((ids[in_range], ~scores[in_range]))[:k]]
    return ids[top_indices], scores[top_indices]


def _make_tile_search(
    dimensions: int, search: Callable[[_Tile, dict], list]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        results = [np.zeros((0, 4), np.int64)]
        if len(anchors) and len(rows):
            tile = _Tile(rows, dimensions)
            vectors = _as_matrix(anchors["vector"].combine_chunks(), dimensions)
            for anchor, vector, rotated in zip(
                anchors.drop("vector").to_pylist(), vectors, sign_codes.rotate(vectors)
            ):
                matches = search(tile, anchor | {"vector": vector, "turned": rotated})
                results.append(
                    np.array(
                        [(anchor["anchor"], *row) for row in matches], np.int64
                    ).reshape(-1, 4)
                )
        return pa.table(
            list(np.concatenate(results).T), ["anchor", "band", "vec_id", "score"]
        )

    return search_tile


def _apply_to_tiles(
    anchors: DataFrame,
    anchor_count: int,
    index: VectorIndex,
    rows_per_tile: int,
    func: Callable,
) -> DataFrame:
    """Apply ``func`` to every pair of anchor block and index shard, with enough tiles to use all cores."""
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    block_count = anchor_count // rows_per_tile + 1
    shard_count = max(index.total // rows_per_tile + 1, -(-cores // block_count))

    def assign_tiles(
        df: DataFrame,
        id_col: str,
        buckets: int,
        bucket_stride: int,
        replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = pmod(xxhash64(id_col), lit(buckets)) * bucket_stride
        tiles = explode(
            sequence(
                first_tile,
                first_tile + (replicas - 1) * replica_stride,
                lit(replica_stride),
            )
        )
        return df.select(
            *[col(name).alias(name) for name in df.columns], tiles.alias("tile")
        )

    tiled_dfs = assign_tiles(
        anchors, "anchor", block_count, shard_count, shard_count, 1
    ), assign_tiles(index.rows, "row", shard_count, 1, block_count, shard_count)
    partition_count = min(4 * block_count * shard_count, 64 * cores)
    left, right = [
        df.repartition(partition_count, "tile").groupBy("tile") for df in tiled_dfs
    ]
    return left.cogroup(right).applyInArrow(func, _MATCH_SCHEMA)


def _rows_per_tile(dimensions: int, components: int) -> int:
    return max(1, components // sign_codes.code_bits(dimensions))


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
