"""DuckDB SQL equivalents of :mod:`feedsift.queries.matching`, using set operations on token positions."""

from feedsift.queries.common_sql import (
    IDENTITY_COLUMNS,
    LABELS,
    NEWEST_FIRST,
    PREVIEW,
    PUBLISHED,
    STARRED,
    STATUS,
    rank,
    format_utc,
    words,
)

_WITH_TOKENS = f"""WITH tokens AS MATERIALIZED (
    SELECT *, lead(term) OVER (PARTITION BY search_id, field ORDER BY place) AS next_term FROM {words()})"""


def _rows(predicate: str) -> str:
    return f"SELECT search_id FROM tokens WHERE {predicate}"


def _term_match_sql(term: str) -> str:
    return _rows(f"term = '{term}'")


def _near_match_sql(term_a: str, term_b: str, max_distance: int) -> str:
    return f"""SELECT search_id FROM tokens a JOIN tokens b USING (search_id, field)
        WHERE a.term = '{term_a}' AND b.term = '{term_b}' AND abs(a.place - b.place) - 1 <= {max_distance}"""


def _live_articles_sql(search_ids_sql: str) -> str:
    return f"articles WHERE archived_flag = 0 AND search_id IN ({search_ids_sql})"


def _matches_sql(search_ids_sql: str) -> str:
    return f"{_WITH_TOKENS} SELECT article_id, search_id, title FROM {_live_articles_sql(search_ids_sql)}"


def _labelled_matches_sql(label_column: str, subqueries: dict[str, str]) -> str:
    return _WITH_TOKENS + " UNION ALL ".join(
        f"SELECT '{label}' AS {label_column}, article_id, search_id, title FROM {_live_articles_sql(search_ids_sql)}"
        for label, search_ids_sql in subqueries.items()
    )


_IS_CYCLING = "term IN ('bicycle', 'bike', 'cycling')"
_IS_CLIMATE_CHANGE = "term = 'climate' AND next_term = 'change'"
_CYCLING = _rows(_IS_CYCLING)
_CLIMATE_CHANGE = _rows(_IS_CLIMATE_CHANGE)
_JAVASCRIPT_NOT_REACT = (
    f"{_term_match_sql('javascript')} EXCEPT {_term_match_sql('react')}"
)
_CLIMATE_NEAR_OCEAN_AND_CARBON = """
SELECT search_id FROM tokens a JOIN tokens b USING (search_id, field) JOIN tokens c USING (search_id, field)
WHERE a.term = 'climate' AND a.next_term = 'change' AND b.term = 'ocean' AND c.term = 'carbon'
    AND greatest(a.place, b.place, c.place) - least(a.place + 2, b.place + 1, c.place + 1) <= 5"""
_AI_MATCHES = _rows(
    "term = 'ai' OR (term = 'artificial' AND next_term = 'intelligence')"
)
_MODEL_IN_TITLE = _rows("field = 'title' AND term LIKE 'mod%'")

SEARCH_IN_FEED = f"""{_WITH_TOKENS}
SELECT {rank(NEWEST_FIRST)} AS result_rank, {IDENTITY_COLUMNS}, {PUBLISHED}, {LABELS}, {PREVIEW}
FROM {_live_articles_sql(_term_match_sql('bike'))} AND feed_name = 'Quillmere Gravel Post' QUALIFY result_rank <= 20"""

SEARCH_EACH_FEED = f"""{_WITH_TOKENS}
SELECT feed_name, {rank(NEWEST_FIRST, 'feed_name')} AS result_rank, article_id, title
FROM {_live_articles_sql(_term_match_sql('bike'))} AND feed_name <> '' QUALIFY result_rank <= 20"""

SEARCHABLE_ARTICLES = f"SELECT article_id, search_id, title FROM {_live_articles_sql('SELECT search_id FROM search_docs')}"

MATCH_TERM = _labelled_matches_sql(
    "search_word",
    {
        "bicycle": _term_match_sql("bicycle"),
        "Café": _term_match_sql("cafe"),
        "gravel": _term_match_sql("gravel"),
    },
)
MATCH_AND = _matches_sql(
    f"{_term_match_sql('gravel')} INTERSECT {_term_match_sql('bicycle')}"
)
MATCH_OR = _matches_sql(_CYCLING)
MATCH_NOT = _matches_sql(_JAVASCRIPT_NOT_REACT)
MATCH_PHRASE = _matches_sql(_CLIMATE_CHANGE)
MATCH_PREFIX = _labelled_matches_sql(
    "pattern",
    {
        "bik*": _rows("term LIKE 'bik%'"),
        "steel + fra*": _rows("term = 'steel' AND next_term LIKE 'fra%'"),
    },
)
MATCH_NEAR = _labelled_matches_sql(
    "pattern",
    {
        "NEAR(bicycle steel)": _near_match_sql("bicycle", "steel", 10),
        'NEAR("climate change" ocean carbon, 5)': _CLIMATE_NEAR_OCEAN_AND_CARBON,
    },
)
MATCH_IN_FIELDS = _labelled_matches_sql(
    "scope",
    {
        "title": _rows("term = 'bike' AND field = 'title'"),
        "author_or_feed": _rows("term = 'bike' AND field IN ('author', 'feed_name')"),
        "outside_title": _rows("term = 'bike' AND field <> 'title'"),
        "nested": _rows("term = 'bike' AND field = 'body'"),
    },
)
MATCH_INITIAL = _labelled_matches_sql(
    "pattern",
    {
        "^the": _rows("term = 'the' AND place = 0"),
        '^"climate change"': _rows(f"{_IS_CLIMATE_CHANGE} AND place = 0"),
    },
)
MATCH_NESTED = _matches_sql(
    f"""({_AI_MATCHES} INTERSECT ({_MODEL_IN_TITLE} UNION {_near_match_sql('robot', 'data', 3)}))
    EXCEPT ({_term_match_sql('chip')} INTERSECT {_term_match_sql('vision')})"""
)
MATCH_STORED_INDEX = _labelled_matches_sql(
    "pattern",
    {
        "javascript NOT react": _JAVASCRIPT_NOT_REACT,
        '"climate change"': _CLIMATE_CHANGE,
        "title : bik*": _rows("field = 'title' AND term LIKE 'bik%'"),
        "NEAR(bicycle steel)": _near_match_sql("bicycle", "steel", 10),
    },
)

SEARCH_FACETS = f"""{_WITH_TOKENS}, found AS (SELECT * FROM {_live_articles_sql(_CYCLING)})
SELECT facet, facet_value, count(*) AS match_count
FROM (
    SELECT 'feed' AS facet, coalesce(feed_name, '') AS facet_value FROM found
    UNION ALL SELECT 'author', coalesce(author, '') FROM found
    UNION ALL SELECT 'status', {STATUS} FROM found
    UNION ALL SELECT 'starred', {STARRED} FROM found)
GROUP BY ALL"""

KEYWORD_TREND = f"""{_WITH_TOKENS},
dated AS (
    SELECT search_id, {format_utc('published_epoch', '%Y-%m')} AS published_month
    FROM {_live_articles_sql('SELECT search_id FROM search_docs')} AND published_month IS NOT NULL)
SELECT topic, published_month, count(*) AS article_count, count(*) FILTER (mentions) AS match_count,
    match_count / article_count AS match_share
FROM (
    SELECT 'ai' AS topic, published_month, search_id IN ({_term_match_sql('ai')}) AS mentions FROM dated
    UNION ALL SELECT 'climate change', published_month, search_id IN ({_CLIMATE_CHANGE}) FROM dated
    UNION ALL SELECT 'javascript', published_month, search_id IN ({_term_match_sql('javascript')}) FROM dated)
GROUP BY topic, published_month"""

RANKED_SEARCH = f"""{_WITH_TOKENS},
lengths AS (SELECT search_id, count(*) AS row_length FROM tokens GROUP BY search_id),
uses AS (
    SELECT search_id, count(*) AS uses, count(*) OVER (PARTITION BY term) AS holders,
        (SELECT count(*) FROM search_docs) AS total, (SELECT count(*) FROM tokens) AS total_length
    FROM tokens WHERE {_IS_CYCLING} GROUP BY search_id, term),
weighted AS (SELECT *, ln((total - holders + 0.5) / (holders + 0.5)) AS weight FROM uses),
scores AS (
    SELECT search_id, sum(CASE WHEN weight > 0 THEN weight ELSE 0.000001 END * uses * 2.2
        / (uses + 1.2 * (0.25 + 0.75 * row_length / (total_length / total)))) AS score
    FROM weighted JOIN lengths USING (search_id) GROUP BY search_id)
SELECT {rank('round(score, 9) DESC, article_id')} AS result_rank, article_id, score
FROM articles JOIN scores USING (search_id) WHERE archived_flag = 0 QUALIFY result_rank <= 100"""

RELATED_TERMS = f"""{_WITH_TOKENS},
found AS (SELECT DISTINCT search_id FROM ({_CLIMATE_CHANGE})),
counts AS (
    SELECT term, count(DISTINCT found.search_id) AS match_docs, count(DISTINCT tokens.search_id) AS all_docs,
        (SELECT count(*) FROM found) AS matching, (SELECT count(*) FROM search_docs) AS total
    FROM tokens LEFT JOIN found ON tokens.search_id = found.search_id
    WHERE term NOT IN ('climate', 'change') GROUP BY term HAVING match_docs > 0)
SELECT {rank('match_docs * total - all_docs * matching DESC, term')} AS term_rank, term, match_docs, all_docs,
    match_docs / matching - all_docs / total AS excess_share
FROM counts QUALIFY term_rank <= 20"""
