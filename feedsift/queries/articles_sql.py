"""DuckDB SQL equivalents of the queries in :mod:`feedsift.queries.articles`."""

from feedsift.queries.common_sql import (
    ARTICLE_RECORD,
    CHANGED_ARTICLES,
    HTML_SIZE,
    IDENTITY_COLUMNS,
    LABELS,
    PREVIEW,
    PUBLISHED,
    READ_DATE,
    is_valid_epoch,
    rank,
)


def _to_timestamp(epoch: str) -> str:
    micros = f"CAST(floor({epoch}) AS BIGINT) * 1000000 + CAST(({epoch} - floor({epoch})) * 1000000 AS BIGINT)"
    return f"CASE WHEN {is_valid_epoch(epoch)} THEN make_timestamp({micros}) END"


def _to_boolean(flag: str) -> str:
    return f"CASE {flag} WHEN 1 THEN true WHEN 0 THEN false END"


_HISTORY = (
    "articles WHERE archived_flag = 0 AND read_flag = 1 AND read_epoch IS NOT NULL"
)

SCAN_ARTICLES = f"""
SELECT {IDENTITY_COLUMNS}, {_to_timestamp('published_epoch')} AS published_at, {_to_timestamp('read_epoch')} AS read_at,
    {_to_boolean('read_flag')} AS is_read, {_to_boolean('starred_flag')} AS is_starred,
    {_to_boolean('archived_flag')} AS is_archived, summary, {HTML_SIZE} AS html_size, search_id
FROM articles"""

APPLY_ARTICLE_CHANGES = f"""
SELECT {IDENTITY_COLUMNS}, published_epoch, read_epoch, read_flag, starred_flag, archived_flag, summary,
    {HTML_SIZE} AS html_size, search_id, last_change_id
FROM {CHANGED_ARTICLES}"""

LIVE_ARTICLES = f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE archived_flag = 0"
STARRED_ARTICLES = f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE starred_flag = 1"
UNREAD_ARTICLES = f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE read_flag = 0"
READ_ARTICLES = f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE read_flag = 1"
FEED_ARTICLES = (
    f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE feed_name = 'Quillmere Gravel Post'"
)
ARTICLES_WITH_READ_TIME = f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE read_flag = 1 AND read_epoch IS NOT NULL"
ARTICLES_WITH_NAMED_FEED = (
    f"SELECT {IDENTITY_COLUMNS} FROM articles WHERE feed_name <> ''"
)

ARTICLE_LISTING = f"SELECT {IDENTITY_COLUMNS}, {PUBLISHED}, {READ_DATE}, {LABELS}, {PREVIEW} FROM articles"

STORED_DETAILS = f"""
SELECT {IDENTITY_COLUMNS}, {PUBLISHED}, {READ_DATE}, {LABELS}, summary, {HTML_SIZE} AS html_size FROM articles"""

ARTICLE_DETAILS = f"""
SELECT * REPLACE (
    coalesce(title, 'Untitled') AS title, coalesce(feed_name, 'Unknown Feed') AS feed_name,
    coalesce(author, '') AS author, coalesce(url, '') AS url, coalesce(published, '') AS published,
    coalesce(read_date, '') AS read_date, coalesce(summary, '') AS summary)
FROM ({STORED_DETAILS})"""

METADATA_DEFAULTS = f"SELECT {IDENTITY_COLUMNS} FROM ({ARTICLE_DETAILS})"
FORMATTED_DATES = f"SELECT article_id, {PUBLISHED}, {READ_DATE} FROM articles"
STATUS_LABELS = f"SELECT article_id, {LABELS} FROM articles"
HTML_SIZES = f"SELECT article_id, {HTML_SIZE} AS html_size FROM articles"
CONTENT_PREVIEWS = f"SELECT article_id, {PREVIEW}, concat(substr(summary, 1, 200), '...') AS teaser FROM articles"
ARTICLE_RECORDS = f"SELECT {ARTICLE_RECORD} FROM articles"

STATUS_LISTINGS = f"""
SELECT listing, {IDENTITY_COLUMNS}, {PUBLISHED}, {LABELS}, {PREVIEW}
FROM (
    SELECT 'starred' AS listing, * FROM articles WHERE starred_flag = 1
    UNION ALL SELECT 'read', * FROM articles WHERE read_flag = 1
    UNION ALL SELECT 'unread', * FROM articles WHERE read_flag = 0)
WHERE archived_flag = 0"""

RECENTLY_READ = f"""
SELECT {rank('read_epoch DESC, article_id')} AS result_rank, {IDENTITY_COLUMNS}, {PUBLISHED}, {READ_DATE}, {LABELS}, {PREVIEW}
FROM {_HISTORY} QUALIFY result_rank <= 20"""

READ_HISTORY = f"""
SELECT row_number() OVER (ORDER BY read_epoch DESC, article_id) AS read_rank, article_id, title, feed_name, {READ_DATE}
FROM {_HISTORY}"""
