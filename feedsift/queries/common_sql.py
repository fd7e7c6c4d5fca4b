"""DuckDB SQL fragments shared by multiple queries."""

FIELDS = ("title", "author", "feed_name", "body")

NEWEST_FIRST = "published_epoch DESC NULLS LAST, article_id"
STATUS = "CASE WHEN read_flag = 1 THEN 'read' ELSE 'unread' END"
STARRED = "CASE WHEN starred_flag = 1 THEN 'starred' ELSE '' END"
HTML_SIZE = "CAST(coalesce(octet_length(html_zlib), 0) AS BIGINT)"
APPLIED_LIMIT = "least(greatest(coalesce(result_limit, 20), 1), 100)"


def is_valid_epoch(epoch: str) -> str:
    """Build a predicate that checks whether Unix seconds fall in the years 1 to 9999."""
    return f"({epoch} >= -62135596800 AND {epoch} < 253402300800)"


def format_utc(epoch: str, date_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build an expression that formats Unix seconds as a UTC string."""
    timestamp = f"make_timestamp(CAST(floor({epoch}) AS BIGINT) * 1000000)"
    return f"CASE WHEN {is_valid_epoch(epoch)} THEN strftime({timestamp}, '{date_format}') END"


def tokens(text: str) -> str:
    """Build an expression that tokenizes text into a list of search tokens."""
    return rf"""list_transform(
        regexp_extract_all(coalesce({text}, ''), '(?:\p{{Latin}}[\x{{300}}-\x{{36f}}]*|[\p{{L}}\p{{N}}\p{{Co}}])+'),
        lambda written: lower(CASE WHEN strlen(written) = length(written) THEN written ELSE array_to_string(
            list_transform(
                regexp_extract_all(written, '\p{{Latin}}[\x{{300}}-\x{{36f}}]*|.'),
                lambda letter: if(regexp_matches(letter, '\p{{Latin}}'), strip_accents(letter), letter)
            ), '') END))"""


def fields(docs: str = "search_docs") -> str:
    """Build a subquery with one row per search document and field, with its tokens in ``words``."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT search_id, '{name}' AS field, {name} AS text FROM {docs}"
        for name in FIELDS
    )
    return f"(SELECT search_id, field, {tokens('text')} AS words FROM ({unpivot_sql}))"


def words(docs: str = "search_docs") -> str:
    """Build a subquery with one row per token: ``search_id, field, term, place``."""
    return f"""(SELECT search_id, field, unnest(words) AS term, generate_subscripts(words, 1) - 1 AS place
        FROM {fields(docs)})"""


def spaced(docs: str = "search_docs") -> str:
    """Build a subquery with one ``text`` per search document: space-padded tokens in pipe-delimited fields."""
    return f"""(SELECT search_id, string_agg(' ' || array_to_string(words, ' ') || ' ', '|') AS text
        FROM {fields(docs)} GROUP BY search_id)"""


def apply_change_log(table: str, change_log: str, key: str) -> str:
    """Build a subquery that applies the latest upsert or delete per key, setting ``last_change_id`` on upserts."""
    return f"""(
        WITH latest AS (
            SELECT * FROM {change_log} WHERE change_kind IN ('upsert', 'delete')
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)
        SELECT * FROM {table} WHERE {key} NOT IN (SELECT {key} FROM latest)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, changed_at, change_kind), change_id AS last_change_id
        FROM latest WHERE change_kind = 'upsert')"""


def counts_by_feed(articles: str = "articles") -> str:
    """Build a query that counts total and unread articles per named feed."""
    return f"""SELECT feed_name, count(*) AS article_count, count(*) FILTER (read_flag = 0) AS unread_count
        FROM {articles} WHERE archived_flag = 0 AND feed_name <> '' GROUP BY feed_name"""


def counts_by_term(docs: str = "search_docs") -> str:
    """Build a query that computes each term's document frequency and occurrence count."""
    return f"""SELECT term, count(DISTINCT search_id) AS doc_count, count(*) AS occurrence_count
        FROM {words(docs)} GROUP BY term"""


def rank(order: str, partition_by: str | None = None) -> str:
    """Build a window expression for the 1-based row number as a 32-bit integer."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause}ORDER BY {order}) AS INTEGER)"


IDENTITY_COLUMNS = "article_id, title, feed_name, author, url"
PUBLISHED = f"{format_utc('published_epoch')} AS published"
READ_DATE = f"{format_utc('read_epoch')} AS read_date"
LABELS = f"{STATUS} AS status, {STARRED} AS starred"
PREVIEW = "substr(summary, 1, 300) AS content_preview"
ARTICLE_RECORD = """article_id AS id, title,
    coalesce(substr(summary, 1, 300), concat(title, ' from ', feed_name)) AS text, article_id AS url"""

CHANGED_ARTICLES = apply_change_log("articles", "article_changes", "article_id")
CHANGED_DOCS = apply_change_log("search_docs", "search_doc_changes", "search_id")
