"""DuckDB SQL for the final results of :mod:`feedsift.queries.streams`."""

from feedsift.queries.common_sql import (
    CHANGED_ARTICLES,
    CHANGED_DOCS,
    counts_by_feed,
    counts_by_term,
)
from feedsift.queries.requests_sql import SEARCH_MANY, with_clause_matches

_VERSIONS = """(SELECT DISTINCT change_id AS search_id, title, author, feed_name, body
    FROM search_doc_changes WHERE change_kind = 'upsert')"""

SEARCH_STREAM = SEARCH_MANY
FEED_COUNTS_STREAM = counts_by_feed(CHANGED_ARTICLES)
INDEX_STREAM = counts_by_term(CHANGED_DOCS)

WATCH_SEARCHES_STREAM = f"""{with_clause_matches(_VERSIONS)},
seen AS (
    SELECT request_id, change.search_id, changed_at, change_id
    FROM matched JOIN requests USING (request_id) JOIN search_doc_changes change ON change_id = matched.search_id
    WHERE coalesce(feed_filter, '') = '' OR feed_filter = feed_name)
SELECT request_id, count(DISTINCT search_id) AS match_count,
    last(search_id ORDER BY changed_at, change_id) AS latest_search_id
FROM requests LEFT JOIN seen USING (request_id) WHERE len(clauses) > 0 GROUP BY request_id"""
