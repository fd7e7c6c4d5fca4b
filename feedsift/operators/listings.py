"""Article listings: limits, sort orders and output columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
)

from feedsift.errors import InvalidRequestError
from feedsift.functions import display
from feedsift.functions.arrays import labels_where
from feedsift.functions.times import epoch_to_timestamp
from feedsift.operators import filters
from feedsift.plans.ranking import number_rows, top

DEFAULT_LIMIT = 20
MAX_LIMIT = 100


def validate_limit(limit: int | None) -> int:
    """Return a single request's limit, defaulting to 20. Raise an error if it is outside 1 to 100."""
    if limit is None:
        return DEFAULT_LIMIT
    if not 1 <= limit <= MAX_LIMIT:
        raise InvalidRequestError(
            f"The limit must be from 1 to {MAX_LIMIT}, not {limit}"
        )
    return limit


def clamp_limit(limit: Column) -> Column:
    """Default and clamp a limit column, so that one invalid request does not fail the whole batch."""
    return least(greatest(coalesce(limit, lit(DEFAULT_LIMIT)), lit(1)), lit(MAX_LIMIT))


def newest_first() -> list[Column]:
    """Return the sort order for search results."""
    return [desc_nulls_last("published_epoch"), asc("article_id")]


def latest_read_first() -> list[Column]:
    """Return the sort order for the reading history."""
    return [desc_nulls_last("read_epoch"), asc("article_id")]


def with_typed_columns(articles: DataFrame) -> DataFrame:
    """Add timestamp columns for the epochs and boolean columns for the flags."""
    return articles.withColumns(
        {
            "published_at": epoch_to_timestamp(col("published_epoch")),
            "read_at": epoch_to_timestamp(col("read_epoch")),
            "is_read": display.flag_as_boolean("read_flag"),
            "is_starred": display.flag_as_boolean("starred_flag"),
            "is_archived": display.flag_as_boolean("archived_flag"),
        }
    )


def listing(articles: DataFrame, *, with_read_date: bool = False) -> DataFrame:
    """Select the display columns for a listing. If present, the listing name and rank go first and the excerpt last."""
    return articles.select(
        *[name for name in ("listing", "result_rank") if name in articles.columns],
        *_metadata(with_read_date),
        display.preview().alias("content_preview"),
        *(["matched_text"] if "matched_text" in articles.columns else []),
    )


def select_details(articles: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select all article display columns except the body text, followed by ``extra_cols``."""
    return articles.select(
        *_metadata(with_read_date=True), "summary", display.html_size(), *extra_cols
    )


def _metadata(with_read_date: bool) -> list[Column | str]:
    return [
        "article_id",
        "title",
        "feed_name",
        "author",
        "url",
        display.published().alias("published"),
        *([display.read_date().alias("read_date")] if with_read_date else []),
        display.status_label().alias("status"),
        display.starred_label().alias("starred"),
    ]


def with_defaults(article_details: DataFrame) -> DataFrame:
    """Fill all nulls in the output of :func:`select_details` with defaults."""
    empty_defaults = dict.fromkeys(
        ["author", "url", "published", "read_date", "summary"], ""
    )
    return article_details.fillna(
        {"title": display.UNTITLED, "feed_name": display.UNKNOWN_FEED, **empty_defaults}
    )


def build_status_listings(articles: DataFrame) -> DataFrame:
    """Build the full starred, unread and read listings in one scan, labelled by the ``listing`` column."""
    status_labels = labels_where(
        {status: filters.has_status(status) for status in filters.STATUS_FLAGS}
    )
    return listing(filters.live(articles).withColumn("listing", explode(status_labels)))


def recently_read(
    articles: DataFrame,
    status: str | None = None,
    feed: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the articles most recently marked read, ranked from 1. Used for searches without keywords."""
    history = filters.in_feed(
        filters.with_status(filters.in_history(filters.live(articles)), status), feed
    )
    return top(history, latest_read_first(), validate_limit(limit), "result_rank")


def get_reading_history(articles: DataFrame) -> DataFrame:
    """Return the full reading history, ranked from 1 with the most recently read article first."""
    history = filters.in_history(filters.live(articles)).select(
        "article_id", "title", "feed_name", "read_epoch"
    )
    return number_rows(history, latest_read_first(), "number").rows.select(
        (col("number") + 1).alias("read_rank"),
        "article_id",
        "title",
        "feed_name",
        display.read_date().alias("read_date"),
    )
