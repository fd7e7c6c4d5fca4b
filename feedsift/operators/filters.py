"""Article filters for listings and searches. A flag that is neither 0 nor 1 matches no predicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Maps each status filter to its flag column and required value.
STATUS_FLAGS = {
    "starred": ("starred_flag", 1),
    "unread": ("read_flag", 0),
    "read": ("read_flag", 1),
}


def is_live() -> Column:
    """Return a predicate for non-archived articles."""
    return col("archived_flag") == 0


def has_status(status: str) -> Column:
    """Return a predicate for the given status: ``starred``, ``unread`` or ``read``."""
    flag, value = STATUS_FLAGS[status]
    return col(flag) == value


def is_in_history() -> Column:
    """Return a predicate for read articles that have a read timestamp."""
    return has_status("read") & col("read_epoch").isNotNull()


def live(articles: DataFrame) -> DataFrame:
    """Filter to non-archived articles."""
    return articles.filter(is_live())


def with_status(articles: DataFrame, status: str | None) -> DataFrame:
    """Filter articles by status. A value outside ``STATUS_FLAGS``, such as ``all``, applies no filter."""
    return articles.filter(has_status(status)) if status in STATUS_FLAGS else articles


def in_feed(articles: DataFrame, feed: str | None) -> DataFrame:
    """Filter articles by exact feed name. An empty name applies no filter."""
    return articles.filter(col("feed_name") == feed) if feed else articles


def in_history(articles: DataFrame) -> DataFrame:
    """Filter to read articles that have a read timestamp."""
    return articles.filter(is_in_history())


def with_named_feed(articles: DataFrame) -> DataFrame:
    """Filter to articles whose feed name is neither null nor empty."""
    return articles.filter(col("feed_name") != "")
