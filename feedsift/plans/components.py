"""Connected components of an edge list.

Each task first contracts a bounded subset of the edges into stars using union-find. These are then
merged by the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which never increase the edge count and shorten paths geometrically.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from feedsift.plans.checkpoints import materialize, materialize_with_count
from feedsift.plans.joins import prepare_for_skew_join

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Map each node to the smallest node in its component, given edges as two columns of scalars or flat structs.

    Returns the ``node, root`` rows and an upper bound on their count. Roots do not appear in the
    ``node`` column.
    """
    checkpointed_edges, edge_count = materialize_with_count(edges.toDF("high", "low"))
    coalesced_edges = checkpointed_edges.coalesce(1 + edge_count // EDGES_PER_TASK)
    star_edges, edge_count = materialize_with_count(
        coalesced_edges.mapInArrow(_contract_edges, checkpointed_edges.schema)
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(materialize(_large_star(star_edges))))
    return star_edges.toDF("node", "root"), edge_count


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    parents = {}

    def find_root(node):
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def build_star_batch(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        return pa.record_batch([nodes, list(map(find_root, nodes))], schema=schema)

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(
                find_root(
                    tuple(endpoint.values()) if isinstance(endpoint, dict) else endpoint
                )
                for endpoint in edge
            )
            if low != high:
                parents[high] = low
        if len(parents) >= EDGES_PER_TASK:
            yield build_star_batch(batch.schema)
            parents.clear()
    if parents:
        yield build_star_batch(batch.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    joined_df = edges.join(prepare_for_skew_join(min_neighbours), "low", "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = edges.join(prepare_for_skew_join(min_neighbours), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
