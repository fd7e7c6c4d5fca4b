"""Audit and repair referential integrity between articles and their search rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    shiftright,
    struct,
)

from feedsift.functions.arrays import labels_where
from feedsift.operators.content import with_plain_text
from feedsift.plans.joins import salted_join
from feedsift.plans.ranking import number_rows
from feedsift.sources.tables import SEARCH_FIELDS

_COPIED_FIELDS = ("title", "author", "feed_name")
_LONG_RANGE = 2**63
_ID_BUCKET_BITS = 52


class RepairedCorpus(NamedTuple):
    """A corpus in which every article has a search row."""

    articles: DataFrame
    search_docs: DataFrame


def audit_search_links(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per integrity ``problem``, including those of archived articles.

    An article can have ``no_link``, a ``dangling`` link, a ``shared`` search row, or a ``stale`` one whose
    title, author or feed differs from its own. A search row that no article references is an ``orphan``.
    """
    linked = articles.filter(col("search_id").isNotNull()).select(
        "article_id", "search_id", *_COPIED_FIELDS
    )
    ref_counts = linked.groupBy("search_id").agg(F.count("*").alias("holders"))
    indexed = docs.select("search_id", struct(*_COPIED_FIELDS).alias("indexed")).join(
        ref_counts, "search_id", "left"
    )

    problems = labels_where(
        {
            "dangling": col("indexed").isNull(),
            "shared": col("holders") > 1,
            "stale": col("indexed") != struct(*_COPIED_FIELDS),
        }
    )
    link_problems = salted_join(
        linked, indexed, "search_id", "left", spread_by="article_id"
    ).select(explode(problems).alias("problem"), "article_id", "search_id")
    unlinked = articles.filter(col("search_id").isNull()).select(
        lit("no_link"), "article_id", "search_id"
    )
    orphans = indexed.filter(col("holders").isNull()).select(
        lit("orphan"), lit(None), "search_id"
    )
    return link_problems.union(unlinked).union(orphans)


def build_missing_search_rows(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Build a search row for each article that lacks one, using its text or falling back to its summary."""
    has_link = col("search_id").isNotNull()
    dangling = articles.filter(has_link).join(docs, "search_id", "left_anti")
    unindexed = articles.filter(~has_link).unionByName(dangling)
    source_rows = unindexed.select(
        "article_id", *_COPIED_FIELDS, "summary", "html_zlib"
    )
    numbered, row_count = number_rows(source_rows, ["article_id"], "number")
    first_id = _find_free_id_range_start(
        articles.select("search_id").union(docs.select("search_id")), row_count
    )
    return with_plain_text(numbered).select(
        "article_id",
        (col("number") + first_id).alias("new_search_id"),
        *_COPIED_FIELDS,
        coalesce(nullif("plain_text", lit("")), "summary").alias("body"),
    )


def repair_corpus(
    articles: DataFrame, docs: DataFrame, new_rows: DataFrame
) -> RepairedCorpus:
    """Append the rows from :func:`build_missing_search_rows` to the search table and link their articles to them."""
    relinked = articles.join(
        new_rows.select("article_id", "new_search_id"), "article_id", "left"
    )
    return RepairedCorpus(
        relinked.withColumn("search_id", coalesce("new_search_id", "search_id")).select(
            *articles.columns
        ),
        docs.unionByName(
            new_rows.select(col("new_search_id").alias("search_id"), *SEARCH_FIELDS)
        ),
    )


def _find_free_id_range_start(ids: DataFrame, count: int) -> int:
    """Return the start of the highest gap that fits ``count`` ids, based on at most 4,096 used ranges."""
    buckets = ids.dropna().groupBy(shiftright("search_id", _ID_BUCKET_BITS))
    used_ranges = [
        (low, high)
        for _, low, high in buckets.agg(
            F.min("search_id"), F.max("search_id")
        ).collect()
    ]
    upper_bound = _LONG_RANGE
    for low, high in [
        *sorted(used_ranges or [(0, 0)], reverse=True),
        (-_LONG_RANGE, -_LONG_RANGE),
    ]:
        if upper_bound - high > max(count, 1):
            return high + 1
        upper_bound = low
    raise RuntimeError(f"The search ids leave no free run of {count} values")
