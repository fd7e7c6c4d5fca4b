"""Topic clustering of search documents using latent semantic analysis (LSA) and k-means.

Documents are sparse TF-IDF vectors over hashed terms, so rare terms are kept and no vocabulary is
selected or collected. A few passes of subspace iteration (Halko, Martinsson and Tropp, 2011) find the
top singular vectors, and MLlib's k-means clusters the documents in that subspace. All sums over
documents use integers, so the result does not depend on partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
)

from feedsift.functions.arrays import evaluate_once
from feedsift.plans.checkpoints import materialize, materialize_with_count
from feedsift.plans.ranking import top_per_group
from feedsift.search.text import all_tokens

TOPICS = 8
TOPIC_WORDS = 5

# The model has one row per non-empty hash bucket, so its size is bounded regardless of corpus size.
HASH_BUCKETS = 1 << 20

_POWER_ITERATIONS = 3
_KMEANS_RUNS = 3
_KMEANS_ITERATIONS = 10
_ROWS_PER_TASK = 500_000
_FIXED_POINT_SCALE = 1 << 24
_EMBEDDING_NORM = 1_024


def topic_clusters(docs: DataFrame, n_topics: int = TOPICS) -> DataFrame:
    """Return ``topic`` and ``topic_words`` for each search document that has a token in its title or body."""
    tokenized = docs.select(
        "search_id", evaluate_once(all_tokens(["title", "body"]), "bag")
    )
    hashes = transform("bag", lambda token: pmod(F.hash(token), lit(HASH_BUCKETS)))
    hashed_docs, row_count = materialize_with_count(
        tokenized.filter(size("bag") > 0).withColumn("hashes", hashes)
    )

    if row_count:
        assigned = _assign_topics(
            _embed_documents(hashed_docs, row_count, n_topics), row_count, n_topics
        )
    else:
        assigned = hashed_docs.withColumn("topic", lit(0))
    labelled = assigned.join(broadcast(_topic_words(assigned)), "topic", "left")
    return labelled.select("search_id", "topic", "topic_words")


def _explode_distinct_terms() -> Column:
    return explode(array_distinct("bag")).alias("term")


def _embed_documents(
    hashed_docs: DataFrame, row_count: int, n_topics: int
) -> DataFrame:
    """Compute each document's embedding (``place``): its normalised projection onto the top ``n_topics`` singular vectors."""
    bucket_counts = (
        hashed_docs.select(explode(array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    active_buckets, doc_freqs = (
        column.to_numpy() for column in bucket_counts.toArrow().sort_by("hash").columns
    )
    idf = np.log((row_count + 1) / doc_freqs)

    def broadcast_model(components: np.ndarray) -> Broadcast:
        return hashed_docs.sparkSession.sparkContext.broadcast(
            (active_buckets, idf, components.astype(np.float32))
        )

    # Oversample the components by a factor of two so the leading ones converge quickly.
    components = np.random.default_rng(0).normal(
        size=(2 * n_topics, len(active_buckets))
    )
    for _ in range(_POWER_ITERATIONS):
        components = np.linalg.svd(
            _multiply_by_covariance(hashed_docs, broadcast_model(components)),
            full_matrices=False,
        ).Vh
    model = broadcast_model(components[:n_topics])

    @arrow_udf("array<double>")
    def embed(hashes: pa.Array) -> pa.Array:
        projections = _project(hashes, *model.value)[-1]
        norms = np.maximum(np.linalg.norm(projections, axis=0), np.finfo(float).tiny)
        return pa.array(list(np.rint(projections / norms * _EMBEDDING_NORM).T))

    return materialize(
        hashed_docs.select(
            "search_id", "bag", array_to_vector(embed("hashes")).alias("place")
        )
    )


def _project(
    hashes: pa.Array,
    active_buckets: np.ndarray,
    idf: np.ndarray,
    components: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF vectors in COO form (rows, columns, weights) and their projections onto ``components``."""
    flat_indices = (
        pc.list_parent_indices(hashes).to_numpy() * HASH_BUCKETS
        + hashes.flatten().to_numpy()
    )
    flat_indices, term_freqs = np.unique(flat_indices, return_counts=True)
    rows = flat_indices // HASH_BUCKETS
    columns = np.searchsorted(active_buckets, flat_indices % HASH_BUCKETS)
    weights = (1 + np.log(term_freqs)) * idf[columns]
    weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
    return (
        rows,
        columns,
        weights,
        np.stack(
            [
                np.bincount(rows, weights * component[columns])
                for component in components
            ]
        ),
    )


def _multiply_by_covariance(hashed_docs: DataFrame, model: Broadcast) -> np.ndarray:
    """For each model component, sum the document vectors weighted by their projections onto it."""
    axis_columns = [f"axis_{index}" for index in range(len(model.value[-1]))]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, weights, projections = _project(
                batch["hashes"], *model.value
            )
            unique_columns, inverse_indices = np.unique(columns, return_inverse=True)
            sums = [
                np.bincount(
                    inverse_indices,
                    np.rint(_FIXED_POINT_SCALE * weights * projection[rows]),
                )
                for projection in projections
            ]
            yield pa.record_batch(
                [unique_columns, *np.array(sums, np.int64)],
                names=["column", *axis_columns],
            )

    partial_sums = hashed_docs.select("hashes").mapInArrow(
        compute_partial_sums,
        ", ".join(f"{name} long" for name in ["column", *axis_columns]),
    )
    totals = (
        partial_sums.groupBy("column").sum(*axis_columns).toArrow().sort_by("column")
    )
    return np.array([column.to_numpy() for column in totals.columns[1:]], float)


def _assign_topics(
    embedded_docs: DataFrame, row_count: int, n_topics: int
) -> DataFrame:
    """Add a ``topic`` column using the lowest-cost model from several seeded k-means runs."""
    partitioned = embedded_docs.select("search_id", "place").repartition(
        1 + row_count // _ROWS_PER_TASK, "search_id"
    )
    embeddings = materialize(partitioned.sortWithinPartitions("search_id"))
    kmeans = KMeans(
        k=n_topics,
        maxIter=_KMEANS_ITERATIONS,
        featuresCol="place",
        predictionCol="cluster",
    )
    model = min(
        (kmeans.setSeed(seed).fit(embeddings) for seed in range(_KMEANS_RUNS)),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    # Runs that find the same clusters may label them differently, so derive topic ids from the sorted centroids.
    topic_ids = np.lexsort(np.transpose(model.clusterCenters())).argsort().tolist()
    return model.transform(embedded_docs).withColumn(
        "topic", lit(topic_ids)[col("cluster")]
    )


def _topic_words(assigned: DataFrame) -> DataFrame:
    """Return one row per topic with the top terms that are frequent in it and rare in other topics."""
    term_counts = (
        assigned.select("topic", _explode_distinct_terms())
        .groupBy("topic", "term")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored = term_counts.withColumn("score", col("count") * exclusivity)
    top_terms = top_per_group(
        scored, ["topic"], [desc("score"), "term"], TOPIC_WORDS, "word_rank"
    )
    ranked_terms = sort_array(collect_list(struct("word_rank", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(ranked_terms, " ").alias("topic_words")
    )
