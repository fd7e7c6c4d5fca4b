"""DuckDB SQL equivalents of :mod:`feedsift.queries.content`. Coverage is limited as SQL cannot decompress blobs."""

FETCH_MISSING = """
SELECT DISTINCT request_id, requested_id,
    CASE WHEN coalesce(requested_id, '') = '' THEN 'empty_id' ELSE 'not_found' END AS reason,
    CASE WHEN coalesce(requested_id, '') = '' THEN 'Missing required parameter: url'
        ELSE 'Article not found with ID: ' || requested_id END AS message
FROM fetch_requests
WHERE coalesce(requested_id, '') = '' OR requested_id NOT IN (SELECT article_id FROM articles)"""
