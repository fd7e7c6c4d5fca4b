"""Co-bucketed article and search document tables for jobs that repeatedly join them in full.

Both tables are bucketed and sorted by ``search_id``, so the join merges corresponding bucket files.
Skewed join keys, including null, are salted to spread them across buckets.
"""

from pyspark.sql import DataFrame

from feedsift.plans.joins import with_salt
from feedsift.sources.layouts import BucketLayout
from feedsift.sources.store import Store
from feedsift.sources.tables import SEARCH_FIELDS

ROWS_PER_BUCKET = 100_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_ARTICLES = "linked_articles"
_DOCS = "linked_search_docs"
_JOIN_KEYS = ["search_id", "salt"]


def write_bucketed_tables(
    store: Store, articles: DataFrame, docs: DataFrame, buckets: int | None = None
) -> None:
    """Write the articles (without their HTML blobs) and the documents with the same number of ``buckets``."""
    if buckets is None:
        estimated_buckets = max(articles.count(), docs.count()) // ROWS_PER_BUCKET
        buckets = min(
            max(estimated_buckets, store.spark.sparkContext.defaultParallelism),
            MAX_BUCKETS,
        )
    salted_dfs = with_salt(articles.drop("html_zlib"), docs, "search_id", "article_id")
    with store.commit() as commit:
        for name, df in zip((_ARTICLES, _DOCS), salted_dfs):
            commit.replace(name, df, layout=BucketLayout(_JOIN_KEYS, buckets))


def join_bucketed_tables(store: Store, how: str = "inner") -> DataFrame:
    """Join the stored articles to their documents, prefixing the documents' text columns with ``search_``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Articles with a null or dangling
    ``search_id`` are unmatched. Articles that share a ``search_id`` all match the same document.
    """
    articles, docs = store.read_together(_ARTICLES, _DOCS)
    renamed_docs = docs.withColumnsRenamed(
        {field: f"search_{field}" for field in SEARCH_FIELDS}
    )
    return articles.join(renamed_docs.hint("merge"), _JOIN_KEYS, how).drop("salt")
