"""DuckDB SQL equivalents of :mod:`feedsift.queries.indexing`."""

from feedsift.queries.common_sql import (
    CHANGED_DOCS,
    counts_by_term,
    fields,
    rank,
    tokens,
    words,
)


def _postings_sql(docs: str) -> str:
    return f"""SELECT term, search_id, field, CAST(count(*) AS INTEGER) AS term_count,
        string_agg(place, ',' ORDER BY place) AS positions
    FROM {words(docs)} GROUP BY term, search_id, field"""


TOKENIZE_CORPUS = f"""
SELECT search_id, field, CAST(len(words) AS INTEGER) AS token_count,
    coalesce(array_to_string(words, ' '), '') AS tokens
FROM {fields()}"""

BUILD_POSTINGS = _postings_sql("search_docs")
UPDATE_POSTINGS = _postings_sql(CHANGED_DOCS)
TERM_DICTIONARY = counts_by_term()

PREFIX_COMPLETIONS = f"""
SELECT prefix, {rank('doc_count DESC, term', 'prefix')} AS term_rank, term, doc_count
FROM (
    SELECT unnest([substr(term, 1, size) FOR size IN [2, 3, 4] IF size <= length(term)]) AS prefix, term, doc_count
    FROM ({TERM_DICTIONARY}))
QUALIFY term_rank <= 5"""

SPELLING_SUGGESTIONS = f"""
WITH terms AS MATERIALIZED ({TERM_DICTIONARY}),
phrases AS (
    SELECT request_id, unnest(clause.all_of) AS phrase
    FROM (SELECT request_id, unnest(clauses) AS clause FROM search_requests)),
absent AS (
    SELECT word, count(DISTINCT request_id) AS request_count
    FROM (SELECT request_id, unnest({tokens('phrase')}) AS word FROM phrases)
    WHERE word NOT IN (SELECT term FROM terms) GROUP BY word),
cuts AS (SELECT word, unnest(range(length(word) + 1)) AS cut FROM absent),
best AS (
    SELECT word, term AS suggestion, doc_count FROM cuts JOIN terms
    ON abs(length(term) - length(word)) <= 1 AND substr(word, 1, cut) = substr(term, 1, cut) AND (
        substr(word, cut + 2) IN (substr(term, cut + 1), substr(term, cut + 2))
        OR substr(word, cut + 1) = substr(term, cut + 2))
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY doc_count DESC, term) = 1)
SELECT word, request_count, suggestion, doc_count FROM absent LEFT JOIN best USING (word)"""

AUDIT_SEARCH_LINKS = """
SELECT 'no_link' AS problem, article_id, search_id FROM articles WHERE search_id IS NULL
UNION ALL
SELECT 'dangling', article_id, search_id FROM articles ANTI JOIN search_docs USING (search_id)
WHERE search_id IS NOT NULL
UNION ALL
SELECT 'shared', article_id, search_id FROM articles SEMI JOIN search_docs USING (search_id)
QUALIFY count(*) OVER (PARTITION BY search_id) > 1
UNION ALL
SELECT 'stale', article_id, search_id FROM articles a JOIN search_docs d USING (search_id)
WHERE a.title IS DISTINCT FROM d.title OR a.author IS DISTINCT FROM d.author
    OR a.feed_name IS DISTINCT FROM d.feed_name
UNION ALL
SELECT 'orphan', NULL, search_id FROM search_docs ANTI JOIN articles USING (search_id)"""
