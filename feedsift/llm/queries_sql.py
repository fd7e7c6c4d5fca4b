"""Brute-force DuckDB reference queries for the reports in :mod:`feedsift.llm.queries`."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_positions_ctes(words_expr: str) -> str:
    return f"""
split AS (SELECT doc_id, text, {words_expr} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split
)"""


def _windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT *, if(place + {width - 1} <= total, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
)"""


REPEATED_PASSAGES = f"""
WITH {_word_positions_ctes(_WORDS)}, {_windows_cte(20)},
judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWER_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE len(words) > 0),
wanted AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM offered JOIN wanted USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

# The columns of the quality report that do not depend on the line classifier.
BASE_QUALITY_MEASURES = rf"""
WITH {_word_positions_ctes(_WORDS)}, {_windows_cte(8)},
judged AS (SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS inside FROM judged
),
repeated AS (SELECT doc_id, count(*) FILTER (inside) AS inside FROM marked GROUP BY doc_id),
lined AS (
    SELECT *,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(inside, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

HARD_NEGATIVES = """
WITH rounded AS (
    SELECT DISTINCT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_same,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM rounded anchor, rounded other
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE is_same AND vec_id <> anchor_id
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_same AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""
