"""Article link graph: link resolution, PageRank and connected components."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, lit, size

from feedsift.functions import markup
from feedsift.plans.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from feedsift.plans.components import connected_components
from feedsift.plans.grouping import explode_grouped
from feedsift.plans.joins import salted_join

DAMPING = 0.85
RANK_TOLERANCE = 1e-9


def extract_article_links(articles: DataFrame) -> DataFrame:
    """Extract each article's distinct links and resolve each URL to the smallest matching article id, if any."""
    urls = markup.extract_link_urls(markup.inflate("html_zlib")["html"])
    exploded = explode_grouped(articles, urls, "article_id")
    link_counts = exploded.selectExpr(
        "article_id", "value as link_url", "size(indices) as link_count"
    )
    links, row_count = materialize_with_count(link_counts)
    targets = articles.groupBy(col("url").alias("link_url")).agg(
        F.min("article_id").alias("target_id")
    )
    resolved = salted_join(
        links, targets, "link_url", "left", spread_by="article_id", row_count=row_count
    )
    return resolved.select("article_id", "link_url", "link_count", "target_id")


def build_link_edges(links: DataFrame) -> DataFrame:
    """Build ``source, target`` edges, excluding self-links. Edges are distinct because each article has one URL."""
    non_self_links = links.filter(col("target_id") != col("article_id"))
    return non_self_links.select(
        col("article_id").alias("source"), col("target_id").alias("target")
    )


def compute_pagerank(
    article_ids: DataFrame, edges: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute each article's link counts and PageRank ``score``, normalised to a mean of 1.

    Each article starts with a weight of 1 and propagates a damped share of the weight it last received
    along its out-links. Normalising the totals to a mean of 1 gives exact PageRank, including the
    contribution of dangling nodes. Only residual weight is propagated, and each iteration replaces a
    single table of running totals. Iteration stops once no article receives more than ``tolerance``,
    which is then also the relative error.
    """
    # Each adjacency list is bounded by the article's own HTML; contributions to a hot target are pre-aggregated.
    by_source = edges.groupBy(col("source").alias("article_id"))
    adjacency = materialize(by_source.agg(collect_list("target").alias("targets")))

    article_count = article_ids.count()
    frontier = adjacency.withColumn("weight", lit(1.0))
    ranks = None
    total_weight = article_count
    max_delta = math.inf
    while max_delta > tolerance:
        contrib = DAMPING * col("weight") / size("targets")
        # Every edge carries weight in the first iteration, so count the in-links there.
        contrib_cols = [
            contrib.alias("weight"),
            contrib.alias("gain"),
            lit(int(ranks is None)).alias("in_links"),
        ]
        contribs = frontier.select(
            explode("targets").alias("article_id"), *contrib_cols
        )
        if ranks is not None:
            contribs = contribs.unionByName(ranks.withColumn("weight", lit(0.0)))
        summed = contribs.groupBy("article_id").agg(
            *[F.sum(name).alias(name) for name in contribs.columns[1:]]
        )
        ranks, metrics = materialize_with_metrics(
            summed, F.max("weight"), F.sum("weight")
        )
        max_delta, total_delta = (metric or 0.0 for metric in metrics)
        total_weight += total_delta
        frontier = ranks.filter(col("weight") > 0).join(adjacency, "article_id")

    return (
        article_ids.join(ranks, "article_id", "left")
        .join(
            adjacency.select(
                "article_id", size("targets").cast("long").alias("out_links")
            ),
            "article_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "score",
            (1 + col("gain")) * (article_count / total_weight if total_weight else 1.0),
        )
        .drop("gain", "weight")
    )


def find_story_threads(article_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each article's thread (connected component), identified by its smallest article id, and its size."""
    components, row_count = connected_components(edges.select("source", "target"))
    members = components.toDF("article_id", "thread_id")
    sizes = members.groupBy("thread_id").agg((count("*") + 1).alias("thread_size"))
    non_root_members = salted_join(
        members, sizes, "thread_id", spread_by="article_id", row_count=row_count
    )
    linked = non_root_members.unionByName(
        sizes.withColumn("article_id", col("thread_id"))
    )
    return article_ids.join(linked, "article_id", "left").select(
        "article_id",
        coalesce("thread_id", "article_id").alias("thread_id"),
        coalesce("thread_size", lit(1)).alias("thread_size"),
    )
