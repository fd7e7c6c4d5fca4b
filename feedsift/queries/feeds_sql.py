"""DuckDB SQL equivalents of :mod:`feedsift.queries.feeds`."""

from feedsift.queries.common_sql import counts_by_feed, rank, format_utc

_FEED_RECORD = """feed_name AS id, feed_name AS title,
    concat('Feed with ', article_count, ' articles (', unread_count, ' unread)') AS text,
    CAST(NULL AS VARCHAR) AS url"""

FEED_COUNTS = counts_by_feed()
FEED_RECORDS = f"SELECT {_FEED_RECORD} FROM ({FEED_COUNTS})"

RANKED_FEEDS = f"SELECT {rank('article_count DESC, feed_name')} AS feed_rank, * FROM ({FEED_COUNTS})"
RANKED_FEED_RECORDS = (
    f"SELECT feed_rank AS result_rank, {_FEED_RECORD} FROM ({RANKED_FEEDS})"
)
TOP_FEEDS = f"SELECT * FROM ({RANKED_FEEDS}) WHERE feed_rank <= 10"

NUMBERED_FEED_LINES = f"""
SELECT feed_rank, concat(lpad(CAST(feed_rank AS VARCHAR), 6, ' '), chr(9), '• ', feed_name,
    ' (', article_count, ' articles, ', unread_count, ' unread)') AS feed_line
FROM ({RANKED_FEEDS}) WHERE feed_rank <= 20"""

CORPUS_STATS = """
SELECT *, 'stats' AS id, 'Database Statistics' AS title,
    concat('Total: ', total_articles, ', Read: ', read_articles, ', Unread: ', unread_articles,
        ', Starred: ', starred_articles, ', Feeds: ', total_feeds) AS text,
    CAST(NULL AS VARCHAR) AS url
FROM (
    SELECT count(*) AS total_articles, count(*) FILTER (read_flag = 1) AS read_articles,
        count(*) FILTER (read_flag = 0) AS unread_articles, count(*) FILTER (starred_flag = 1) AS starred_articles,
        count(DISTINCT feed_name) AS total_feeds
    FROM articles WHERE archived_flag = 0)"""

DISTINCT_FEEDS = f"SELECT total_feeds FROM ({CORPUS_STATS})"
STATS_RECORD = f"SELECT id, title, text, url FROM ({CORPUS_STATS})"

OVERVIEW_REPORTS = f"""
SELECT 'feeds' AS report,
    CASE WHEN count(*) = 0 THEN 'No results found for: type:feeds'
        ELSE concat('Found ', count(*), ' feeds:\n\n', string_agg(feed_line, '\n' ORDER BY feed_rank))
    END AS report_text
FROM ({NUMBERED_FEED_LINES})
UNION ALL
SELECT 'stats', concat('Database Statistics:\n\nTotal Articles: ', total_articles,
    '\nRead Articles: ', read_articles, '\nUnread Articles: ', unread_articles,
    '\nStarred Articles: ', starred_articles, '\nTotal Feeds: ', total_feeds)
FROM ({CORPUS_STATS})"""

FEED_READING_PROFILE = """
SELECT feed_name, count(*) AS article_count, count(*) FILTER (read_flag = 1) AS read_count,
    count(*) FILTER (starred_flag = 1) AS starred_count, read_count / article_count AS read_share,
    median(read_epoch - published_epoch) FILTER (
        read_flag = 1 AND isfinite(read_epoch) AND isfinite(published_epoch) AND read_epoch >= published_epoch
    ) AS median_delay
FROM articles WHERE archived_flag = 0 AND feed_name <> '' GROUP BY feed_name"""

BACKLOG_BY_DAY = f"""
WITH tracked AS (
    SELECT read_flag, {format_utc('published_epoch', '%Y-%m-%d')} AS arrival, {format_utc('read_epoch', '%Y-%m-%d')} AS reading
    FROM articles WHERE archived_flag = 0 AND read_flag IN (0, 1) AND arrival IS NOT NULL),
moves AS (
    SELECT arrival AS utc_day, 1 AS step FROM tracked
    UNION ALL SELECT greatest(arrival, coalesce(reading, arrival)), -1 FROM tracked WHERE read_flag = 1)
SELECT utc_day, count(*) FILTER (step = 1) AS arrived, count(*) FILTER (step = -1) AS cleared,
    CAST(sum(sum(step)) OVER (ORDER BY utc_day) AS BIGINT) AS backlog
FROM moves GROUP BY utc_day"""
