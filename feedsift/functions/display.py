"""Display formatting for articles, feeds and statistics: labels, previews, records and plain-text reports.

Functions without arguments read the article or count columns of the DataFrame they are applied to.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    size,
    struct,
    substring,
    when,
)

from feedsift.functions.times import format_utc_datetime

PREVIEW_LENGTH = 300
TEASER_LENGTH = 200

# Messages and templates for client responses.
UNTITLED = "Untitled"
UNKNOWN_FEED = "Unknown Feed"
STAR = " ⭐"
SUMMARY_NOTICE = "[Summary only - full HTML content not available]\n\n"
NO_CONTENT_NOTICE = "[No content available]"
CONTENT_HEADING = "\n--- Content ---\n\n"
MISSING_ID_MESSAGE = "Missing required parameter: url"
NOT_FOUND_MESSAGE = "Article not found with ID: %s"
NO_RESULTS = "No results found for: %s"
ARTICLE_LIST = "Found %s articles for '%s':\n\n%s"
ARTICLE_ENTRY = "• %s (%s)\n  ID: %s\n  Published: %s\n  Status: %s\n  Preview: %s"
ARTICLE_WITHOUT_SUMMARY = "%s from %s"
FEED_LIST = "Found %s feeds:\n\n%s"
FEED_ENTRY = "%6s\t• %s (%s articles, %s unread)"
FEED_RECORD = "Feed with %s articles (%s unread)"
STATS_TITLE = "Database Statistics"
STATS_RECORD = "Total: %s, Read: %s, Unread: %s, Starred: %s, Feeds: %s"
STATS_REPORT = (
    "Database Statistics:\n\nTotal Articles: %s\nRead Articles: %s\nUnread Articles: %s\n"
    "Starred Articles: %s\nTotal Feeds: %s"
)

STATS_COLUMNS = (
    "total_articles",
    "read_articles",
    "unread_articles",
    "starred_articles",
    "total_feeds",
)


def or_else(value: Column | str, default: str = "") -> Column:
    """Return ``value``, or ``default`` if it is null. Empty strings are preserved."""
    return coalesce(value, lit(default))


def flag_as_boolean(flag_col: str) -> Column:
    """Convert a 0/1 flag to a boolean. Any other value becomes null."""
    return when(col(flag_col).isin(0, 1), col(flag_col) == 1)


def published() -> Column:
    """Format the publication time as a UTC string."""
    return format_utc_datetime(col("published_epoch"))


def read_date() -> Column:
    """Format the time the article was read as a UTC string."""
    return format_utc_datetime(col("read_epoch"))


def status_label() -> Column:
    """Return ``read`` if the article is marked as read, otherwise ``unread``."""
    return when(col("read_flag") == 1, "read").otherwise("unread")


def starred_label() -> Column:
    """Return ``starred`` if the article is starred, otherwise an empty string."""
    return when(col("starred_flag") == 1, "starred").otherwise("")


def status_with_star() -> Column:
    """Return the status label, with a star appended if the article is starred."""
    return concat(status_label(), when(col("starred_flag") == 1, STAR).otherwise(""))


def html_size() -> Column:
    """Return the size of the compressed HTML blob in bytes, or 0 if it is null."""
    return coalesce(octet_length("html_zlib"), lit(0)).cast("long").alias("html_size")


def preview() -> Column:
    """Return the summary truncated for listings, or null if the summary is null."""
    return substring("summary", 1, PREVIEW_LENGTH)


def teaser() -> Column:
    """Return the shorter summary preview used in text responses. An ellipsis is always appended."""
    return concat(or_else(substring("summary", 1, TEASER_LENGTH)), lit("..."))


def _record_struct(
    record_id: Column, title: Column, text: Column, url: Column | None = None
) -> Column:
    url = lit(None).cast("string") if url is None else url
    return struct(
        record_id.alias("id"),
        title.alias("title"),
        text.alias("text"),
        url.alias("url"),
    )


def article_record() -> Column:
    """Return an article as ``struct<id, title, text, url>``. ``url`` holds the id, which fetch requests expect."""
    fallback = format_string(
        ARTICLE_WITHOUT_SUMMARY, or_else("title"), or_else("feed_name")
    )
    return _record_struct(
        col("article_id"),
        col("title"),
        coalesce(preview(), fallback),
        col("article_id"),
    )


def feed_record() -> Column:
    """Return a feed's counts as ``struct<id, title, text, url>``."""
    text = format_string(FEED_RECORD, "article_count", "unread_count")
    return _record_struct(col("feed_name"), col("feed_name"), text)


def stats_record() -> Column:
    """Return the corpus statistics as ``struct<id, title, text, url>``."""
    return _record_struct(
        lit("stats"), lit(STATS_TITLE), format_string(STATS_RECORD, *STATS_COLUMNS)
    )


def article_entry() -> Column:
    """Format an article as an entry in the plain-text search results."""
    values = (
        "title",
        "feed_name",
        "article_id",
        published(),
        status_with_star(),
        teaser(),
    )
    return format_string(ARTICLE_ENTRY, *map(or_else, values))


def feed_entry() -> Column:
    """Format a ranked feed as a line in the plain-text feed list."""
    return format_string(
        FEED_ENTRY, "feed_rank", "feed_name", "article_count", "unread_count"
    )


def stats_report() -> Column:
    """Format the corpus statistics as plain text."""
    return format_string(STATS_REPORT, *STATS_COLUMNS)


def _report_or_no_results(entries: Column, label: Column, report: Column) -> Column:
    return when(size(entries) > 0, report).otherwise(
        format_string(NO_RESULTS, or_else(label))
    )


def article_report(entries: Column, label: Column) -> Column:
    """Format an array of article entries as the text response to the search identified by ``label``."""
    report = format_string(
        ARTICLE_LIST, size(entries), or_else(label), array_join(entries, "\n\n")
    )
    return _report_or_no_results(entries, label, report)


def feed_report(entries: Column, label: Column) -> Column:
    """Format an array of feed entries as the text response to the feed-list request identified by ``label``."""
    report = format_string(FEED_LIST, size(entries), array_join(entries, "\n"))
    return _report_or_no_results(entries, label, report)


def format_document(content: Column) -> Column:
    """Format an article as a plain-text document with a metadata header followed by ``content``."""

    def format_line(label: str, value: Column) -> Column:
        return concat(lit(f"{label}: "), value, lit("\n"))

    def format_optional_line(label: str, value: Column) -> Column:
        return when(value != "", format_line(label, value))

    return concat_ws(
        "",
        format_line("Article", or_else("title", UNTITLED)),
        lit("\n"),
        format_line("Feed", or_else("feed_name", UNKNOWN_FEED)),
        format_optional_line("Author", col("author")),
        format_line("Published", or_else(published())),
        format_optional_line("Read on", read_date()),
        format_line("Status", status_with_star()),
        format_optional_line("URL", col("url")),
        lit(CONTENT_HEADING),
        content,
    )
