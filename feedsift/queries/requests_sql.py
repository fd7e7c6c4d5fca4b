"""DuckDB SQL equivalents of :mod:`feedsift.queries.requests`, evaluating every request against every article."""

from feedsift.queries.common_sql import (
    APPLIED_LIMIT,
    ARTICLE_RECORD,
    STATUS,
    rank,
    spaced,
    tokens,
    format_utc,
)
from feedsift.queries.feeds_sql import FEED_COUNTS, RANKED_FEED_RECORDS, STATS_RECORD


def with_clause_matches(docs: str) -> str:
    """Build the CTEs for deduplicated ``requests`` and the ``matched`` pairs of ``request_id, search_id``."""
    return f"""WITH requests AS MATERIALIZED (SELECT DISTINCT * FROM search_requests),
    alternatives AS MATERIALIZED (
        SELECT request_id, generate_subscripts(clauses, 1) AS clause_no, unnest(clauses) AS clause FROM requests),
    phrases AS MATERIALIZED (
        SELECT request_id, clause_no, len(clause.all_of) AS needed, true AS wanted, unnest(clause.all_of) AS phrase
        FROM alternatives
        UNION ALL SELECT request_id, clause_no, len(clause.all_of), false, unnest(clause.none_of) FROM alternatives),
    spelled AS MATERIALIZED (
        SELECT phrase, array_to_string({tokens('phrase')}, ' ') AS needle FROM (SELECT DISTINCT phrase FROM phrases)),
    texts AS MATERIALIZED {spaced(docs)},
    occurring AS MATERIALIZED (
        SELECT phrase, search_id FROM spelled JOIN texts ON needle <> '' AND contains(text, ' ' || needle || ' ')),
    matched AS MATERIALIZED (
        SELECT DISTINCT request_id, search_id FROM phrases JOIN occurring USING (phrase)
        GROUP BY request_id, clause_no, needed, search_id HAVING bool_and(wanted) AND count(*) = needed)"""


_WITH_HITS = f"""{with_clause_matches('search_docs')},
selected AS (
    SELECT request_id, article_id, published_epoch AS moment FROM matched JOIN articles USING (search_id)
    UNION ALL
    SELECT request_id, article_id, read_epoch FROM requests JOIN articles
    ON coalesce(len(clauses), 0) = 0 AND read_flag = 1 AND read_epoch IS NOT NULL),
tested AS (
    SELECT request_id, article_id, moment, {APPLIED_LIMIT} AS applied_limit, archived_flag = 0 AS is_live,
        is_live AND (coalesce(feed_filter, '') = '' OR feed_filter = feed_name) AS in_feed,
        in_feed AND CASE status_filter WHEN 'starred' THEN starred_flag = 1 WHEN 'unread' THEN read_flag = 0
            WHEN 'read' THEN read_flag = 1 ELSE true END AS passes
    FROM selected JOIN requests USING (request_id) JOIN articles USING (article_id)),
hits AS (
    SELECT request_id, {rank('moment DESC NULLS LAST, article_id', 'request_id')} AS result_rank, article_id
    FROM tested WHERE passes QUALIFY result_rank <= applied_limit)"""

SEARCH_MANY = f"{_WITH_HITS} SELECT * FROM hits"
SEARCH_MANY_INDEXED = SEARCH_MANY

HITS_PER_REQUEST = f"""{_WITH_HITS}
SELECT request_id, {APPLIED_LIMIT} AS applied_limit,
    coalesce(string_agg(article_id, ' ' ORDER BY result_rank), '') AS article_ids
FROM requests LEFT JOIN hits USING (request_id) GROUP BY ALL"""

RESULT_COUNTS = f"""{_WITH_HITS}
SELECT request_id, count(*) FILTER (passes) AS match_count, {APPLIED_LIMIT} AS applied_limit,
    least(match_count, {APPLIED_LIMIT}) AS result_count
FROM requests LEFT JOIN tested USING (request_id) GROUP BY request_id, result_limit"""

FAILED_SEARCHES = f"""{_WITH_HITS},
remaining AS (
    SELECT request_id, query_label, count(article_id) AS at_first, count(*) FILTER (is_live) AS when_live,
        count(*) FILTER (in_feed) AS when_in_feed
    FROM requests LEFT JOIN tested USING (request_id)
    GROUP BY request_id, query_label HAVING count(*) FILTER (passes) = 0)
SELECT request_id, query_label,
    CASE 0 WHEN at_first THEN 'no_match' WHEN when_live THEN 'archived' WHEN when_in_feed THEN 'feed'
        ELSE 'status' END AS cause,
    CASE 0 WHEN when_live THEN at_first WHEN when_in_feed THEN when_live ELSE when_in_feed END AS hidden_count
FROM remaining"""

SEARCH_DIGESTS = f"""{_WITH_HITS},
entries AS (
    SELECT request_id, result_rank, concat('• ', title, ' (', feed_name, ')\n  ID: ', article_id,
        '\n  Published: ', {format_utc('published_epoch')}, '\n  Status: ', {STATUS},
        CASE WHEN starred_flag = 1 THEN ' ⭐' END, '\n  Preview: ', substr(summary, 1, 200), '...') AS entry
    FROM hits JOIN articles USING (article_id))
SELECT request_id, count(entry) AS result_count,
    CASE WHEN result_count = 0 THEN concat('No results found for: ', query_label)
        ELSE concat('Found ', result_count, ' articles for ''', query_label, ''':\n\n',
            string_agg(entry, '\n\n' ORDER BY result_rank))
    END AS digest
FROM requests LEFT JOIN entries USING (request_id) GROUP BY request_id, query_label"""

EXPORT_RESULTS_JSON = f"""{_WITH_HITS}
SELECT 'article' AS kind, request_id, result_rank, {ARTICLE_RECORD} FROM hits JOIN articles USING (article_id)
UNION ALL SELECT 'feed', NULL, * FROM ({RANKED_FEED_RECORDS}) WHERE result_rank <= 20
UNION ALL SELECT 'stats', NULL, 1, * FROM ({STATS_RECORD})"""

REQUEST_FACETS = r"""
WITH cut AS (
    SELECT DISTINCT request_id,
        regexp_extract_all(coalesce(query_text, ''), 'feed:"[^"\n]*[ \t\v\f\r][^"\n]*"|[^ \t\n\v\f\r]+') AS words
    FROM raw_requests),
typed AS (
    SELECT request_id,
        coalesce([substr(word, 6) FOR word IN words IF word LIKE 'type:%'][-1], 'articles') AS kind,
        coalesce([substr(word, 6) FOR word IN words IF word LIKE 'feed:%'][-1], '') AS quoted_feed,
        coalesce([substr(word, 8) FOR word IN words IF word LIKE 'status:%'][-1], 'all') AS status,
        coalesce(array_to_string(
            [word FOR word IN words IF NOT regexp_matches(word, '^(type|feed|status):')], ' '), '') AS rest
    FROM cut)
SELECT request_id,
    CASE WHEN kind IN ('feeds', 'stats') THEN kind WHEN rest IN ('', '*') THEN 'recent' ELSE 'search'
    END AS search_mode,
    regexp_replace(regexp_replace(quoted_feed, '^"', ''), '"$', '') AS feed, status,
    CASE WHEN rest = '' AND kind = 'articles' THEN '*' ELSE rest END AS keywords
FROM typed"""

ANSWER_OVERVIEW_REQUESTS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, search_mode, result_limit
    FROM ({REQUEST_FACETS}) JOIN raw_requests USING (request_id)),
records AS (
    SELECT 'feeds' AS search_mode, * FROM ({RANKED_FEED_RECORDS}) UNION ALL SELECT 'stats', 1, * FROM ({STATS_RECORD}))
SELECT request_id, result_rank, id, title, text, url
FROM requests JOIN records USING (search_mode) WHERE result_rank <= {APPLIED_LIMIT}"""

POPULAR_SEARCHES = f"""
SELECT {rank('count(*) DESC, keywords')} AS search_rank, keywords, count(*) AS request_count,
    count(*) FILTER (feed <> '') AS with_feed, count(*) FILTER (status IN ('starred', 'unread', 'read')) AS with_status
FROM ({REQUEST_FACETS}) WHERE search_mode = 'search' GROUP BY keywords QUALIFY search_rank <= 100"""

UNKNOWN_FEED_FILTERS = f"""
WITH feeds AS ({FEED_COUNTS})
SELECT feed, count(*) AS request_count, (
    SELECT feed_name FROM feeds
    WHERE trim(replace(lower(feed_name), '_', ' '), ' ') = trim(replace(lower(feed), '_', ' '), ' ')
    ORDER BY article_count DESC, feed_name LIMIT 1) AS suggested_feed
FROM ({REQUEST_FACETS})
WHERE search_mode IN ('search', 'recent') AND feed <> '' AND feed NOT IN (SELECT feed_name FROM feeds)
GROUP BY feed"""
