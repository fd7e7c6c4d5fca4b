"""Queries over the article link graph."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators import links
from feedsift.sources.tables import read_table


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from each article's HTML and resolve those that point to stored articles."""
    return links.extract_article_links(
        read_table(spark, data_dir, "articles", spread=True)
    )


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank as an alternative to ranking by date."""
    article_ids = read_table(spark, data_dir, "articles").select("article_id")
    return links.compute_pagerank(
        article_ids, links.build_link_edges(article_links(spark, data_dir))
    )


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a story thread, a connected component of the link graph."""
    article_ids = read_table(spark, data_dir, "articles").select("article_id")
    return links.find_story_threads(
        article_ids, links.build_link_edges(article_links(spark, data_dir))
    )
