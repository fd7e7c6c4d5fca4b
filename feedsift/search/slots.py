"""Tags and filters for the numbered article rows that batch searches are matched against."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from feedsift.operators import filters
from feedsift.search import clauses

LIVE_TAG = "is:live"
HISTORY_TAG = "is:in_history"


def status_tags() -> list[Column]:
    """Return one column per status: its tag if the article has that status, otherwise null."""
    return [
        when(filters.has_status(status), clauses.STATUS_TAG + status)
        for status in filters.STATUS_FLAGS
    ]


def filter_tags() -> list[Column]:
    """Return the nullable feed and status tag columns that requests can filter on."""
    return [clauses.feed_tag(col("feed_name")), *status_tags()]


def article_tags() -> Column:
    """Return an array of all of an article's ``tags``. The array may contain nulls."""
    state_tags = when(filters.is_live(), LIVE_TAG), when(
        filters.is_in_history(), HISTORY_TAG
    )
    return array(*filter_tags(), *state_tags).alias("tags")


def filter_searchable(articles: DataFrame) -> DataFrame:
    """Return the articles eligible for keyword search: unarchived, with a non-null ``search_id``."""
    return filters.live(articles).filter(col("search_id").isNotNull())
