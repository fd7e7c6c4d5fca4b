"""Brute-force Python reference implementations of logic SQL cannot express. No code is shared with the library."""

import html
import json
import math
import re
import sqlite3
import sys
import unicodedata
import zlib
from collections import Counter
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from functools import cache

from tests.support import DataSet

FIELDS = ("title", "author", "feed_name", "body")


@contextmanager
def unlimited_digits():
    limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.set_int_max_str_digits(limit)


def token_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Tokenize one character at a time, returning each token's start, end and normalized form."""
    spans, after_latin = [], False
    for index, character in enumerate(text or ""):
        is_adjacent = bool(spans) and spans[-1][1] == index
        category = unicodedata.category(character)
        if 0x300 <= ord(character) <= 0x36F and is_adjacent and after_latin:
            normalized = ""
        elif category[0] in "LN" or category == "Co":
            base = unicodedata.normalize("NFD", character)[0]
            after_latin = unicodedata.name(base, "").startswith("LATIN")
            normalized = base if after_latin else character
        else:
            continue
        start, _, prefix = spans.pop() if is_adjacent else (index, index, "")
        spans.append((start, index + 1, prefix + normalized))
    return [(start, end, token.lower()) for start, end, token in spans]


def tokens(text: str | None) -> list[str]:
    return [token for _, _, token in token_spans(text)]


def format_utc(epoch: float | None) -> str | None:
    try:
        return (datetime(1970, 1, 1) + timedelta(seconds=math.floor(epoch))).isoformat(
            " "
        )
    except (TypeError, ValueError, OverflowError):
        return None


def inflate(blob: bytes | None) -> tuple[str, str | None]:
    if not blob:
        return "no_blob", None
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(blob)
        return ("ok", raw.decode()) if decompressor.eof else ("bad_stream", None)
    except zlib.error:
        return "bad_stream", None
    except UnicodeDecodeError:
        return "bad_encoding", None


def extraction_steps(blob: bytes | None) -> list[str | None]:
    """Return the text after each step: stripping tags, decoding entities and collapsing whitespace."""
    markup = inflate(blob)[1]
    if markup is None:
        return [None] * 3
    stripped = " ".join(re.split("<[^<]+?>", markup))
    with unlimited_digits():
        decoded = html.unescape(stripped)
    return [stripped, decoded, re.sub(r"\s+", " ", decoded).strip(" ")]


def plain_text(article: dict) -> str | None:
    return extraction_steps(article["html_zlib"])[-1]


def content(article: dict) -> tuple[str, str]:
    if plain_text(article):
        return "html", plain_text(article)
    if article["summary"]:
        return (
            "summary",
            "[Summary only - full HTML content not available]\n\n" + article["summary"],
        )
    return "none", "[No content available]"


def title(article: dict) -> str:
    return "Untitled" if article["title"] is None else article["title"]


def render_document(article: dict) -> str:
    header_fields = {
        "Feed": (
            "Unknown Feed" if article["feed_name"] is None else article["feed_name"]
        ),
        "Author": article["author"] or None,
        "Published": format_utc(article["published_epoch"]) or "",
        "Read on": format_utc(article["read_epoch"]),
        "Status": ("read" if article["read_flag"] == 1 else "unread")
        + " ⭐" * (article["starred_flag"] == 1),
        "URL": article["url"] or None,
    }
    header = "".join(
        f"{name}: {value}\n"
        for name, value in header_fields.items()
        if value is not None
    )
    return f"Article: {title(article)}\n\n{header}\n--- Content ---\n\n{content(article)[1]}"


def articles_by_id(data: DataSet) -> dict[str, dict]:
    return {article["article_id"]: article for article in data.rows("articles")}


def fetch(
    articles: dict[str, dict], requested_id: str | None
) -> tuple[str, str | None, str]:
    if not requested_id:
        return "empty_id", None, "Missing required parameter: url"
    if requested_id not in articles:
        return "not_found", None, f"Article not found with ID: {requested_id}"
    return (
        "found",
        title(articles[requested_id]),
        render_document(articles[requested_id]),
    )


def links(data: DataSet) -> list[tuple[str, str, int, str | None]]:
    id_by_url = {
        article["url"]: article_id
        for article_id, article in sorted(articles_by_id(data).items(), reverse=True)
    }
    link_counts = Counter(
        (article["article_id"], url.replace("&amp;", "&"))
        for article in data.rows("articles")
        for url in re.findall(
            r'<a\s(?:[^<>]*\s)?href="([^"]+)"', inflate(article["html_zlib"])[1] or ""
        )
    )
    return [
        (article_id, url, count, id_by_url.get(url))
        for (article_id, url), count in link_counts.items()
    ]


def route(payload: str | None) -> tuple[str, str | None, int | None, str | None]:
    """Parse a request line into its route, query text, limit and requested id."""

    def get_field(*path):
        value = message
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return (
            value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            if isinstance(value, str)
            else value
        )

    try:
        with unlimited_digits():
            message = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError, RecursionError):
        message = None
    method = get_field("method")
    tool = get_field("params", "name")
    query, limit, url = (
        get_field("params", "arguments", name) for name in ("query", "limit", "url")
    )
    if not isinstance(message, dict):
        route_name = "malformed"
    elif method in (
        "initialize",
        "notifications/initialized",
        "tools/list",
        "resources/list",
        "prompts/list",
    ):
        route_name = "protocol"
    elif method != "tools/call":
        route_name = "unknown_method"
    elif tool == "search":
        limit = 20 if limit is None else limit
        is_int32 = (
            re.fullmatch(r"[-+]?[0-9]{1,10}", str(limit))
            and -(2**31) <= int(limit) < 2**31
        )
        return (
            "search",
            query if isinstance(query, str) else "",
            int(limit) if is_int32 else None,
            None,
        )
    elif tool == "fetch":
        return (
            ("fetch", None, None, url)
            if url and isinstance(url, str)
            else ("missing_url", None, None, None)
        )
    elif tool in (
        "search-articles",
        "get-article",
        "get-stats",
        "list-feeds",
        "search-by-feed",
    ):
        route_name = "former_tool"
    else:
        route_name = "unknown_tool"
    return route_name, None, None, None


def parse_facets(text: str | None) -> tuple[str, str, str, str]:
    """Parse a raw search query into its mode, feed, status and keywords."""
    facets = {"type": "articles", "feed": "", "status": "all"}
    keywords = []
    remaining = text or ""
    while remaining := remaining.lstrip(" \t\n\r\v\f"):
        matches = [
            re.match(pattern, remaining, re.ASCII)
            for pattern in (r"\S+", r'feed:"[^"\n]*"')
        ]
        token = max((match[0] for match in matches if match), key=len)
        remaining = remaining[len(token) :]
        name, colon, value = token.partition(":")
        if colon and name in facets:
            facets[name] = value
        else:
            keywords.append(token)
    query = " ".join(keywords) or "*" * (facets["type"] == "articles")
    mode = (
        facets["type"]
        if facets["type"] in ("feeds", "stats")
        else "recent" if query in ("", "*") else "search"
    )
    return (
        mode,
        facets["feed"].removeprefix('"').removesuffix('"'),
        facets["status"],
        query,
    )


def sort_latest_first(articles: list[dict], time_column: str) -> list[dict]:
    """Sort descending with Spark's semantics: NaN above all numbers and nulls last. Break ties by id."""

    def sort_key(article: dict) -> tuple:
        value = article[time_column]
        return (
            (2, 0) if value is None else (0, 0) if math.isnan(value) else (1, -value)
        ), article["article_id"]

    return sorted(articles, key=sort_key)


class FullTextTable:
    """An in-memory SQLite FTS5 table of search documents. The library follows the FTS5 query syntax."""

    def __init__(self, docs: list[dict]):
        self.connection = sqlite3.connect(":memory:")
        self.connection.execute(
            "CREATE VIRTUAL TABLE docs USING fts5(title, author, feedName, content)"
        )
        self.connection.executemany(
            "INSERT INTO docs(rowid, title, author, feedName, content) VALUES (?, ?, ?, ?, ?)",
            [[doc.get(name) for name in ("search_id", *FIELDS)] for doc in docs],
        )

    def __del__(self):
        self.connection.close()

    def matching(self, query: str) -> set[int] | None:
        """Return the matching row ids, or None if the query is malformed."""
        # The FTS5 parser overflows at 100 nesting levels, so strip redundant parentheses around the whole query.
        while re.fullmatch(r"\({2,}[^()]*\){2,}", query):
            query = query[1:-1]
        try:
            return {
                row[0]
                for row in self.connection.execute("SELECT rowid FROM docs(?)", [query])
            }
        except sqlite3.OperationalError:
            return None


def list_expected_articles(
    articles: list[dict],
    status: str | None,
    feed: str | None,
    search_ids: set | None,
    limit: int | None,
):
    """Return the latest published articles matching ``search_ids``, or the most recently read if it is None."""
    flags = {
        "starred": {"starred_flag": 1},
        "unread": {"read_flag": 0},
        "read": {"read_flag": 1},
    }.get(status, {})
    filters = {"archived_flag": 0, **flags, **({"feed_name": feed} if feed else {})}
    articles = [
        row
        for row in articles
        if all(row[name] == value for name, value in filters.items())
    ]
    if search_ids is None:
        history = [
            row
            for row in articles
            if row["read_flag"] == 1 and row["read_epoch"] is not None
        ]
        results = sort_latest_first(history, "read_epoch")
    else:
        results = sort_latest_first(
            [row for row in articles if row["search_id"] in search_ids],
            "published_epoch",
        )
    return results[: 20 if limit is None else min(max(limit, 1), 100)]


def run_raw_search(
    data: DataSet, table: FullTextTable, text: str | None, limit: int | None
) -> list[str] | None:
    """Return the article ids matching a raw search query, or None if it is malformed."""
    mode, feed, status, keywords = parse_facets(text)
    search_ids = None if mode == "recent" else table.matching(keywords)
    if search_ids is None and mode != "recent":
        return None
    return [
        row["article_id"]
        for row in list_expected_articles(
            data.rows("articles"), status, feed, search_ids, limit
        )
    ]


@cache
def spaced_tokens(text: str | None) -> str:
    return f" {' '.join(tokens(text))} "


def run_structured_search(
    request: dict, articles: list[dict], search_docs: list[dict]
) -> list[dict]:
    """Return the articles matching a structured search request."""

    def matches_clause(doc: dict, clause: dict | None) -> bool:
        def contains_phrase(phrase: str | None) -> bool:
            normalized = spaced_tokens(phrase)
            return not normalized.isspace() and any(
                normalized in spaced_tokens(doc[field]) for field in FIELDS
            )

        all_of, none_of = (
            (clause or {}).get(name) or [] for name in ("all_of", "none_of")
        )
        return (
            bool(all_of)
            and all(map(contains_phrase, all_of))
            and not any(map(contains_phrase, none_of))
        )

    clauses = request["clauses"]
    matching_ids = (
        doc["search_id"]
        for doc in search_docs
        if any(matches_clause(doc, clause) for clause in clauses)
    )
    search_ids = set(matching_ids) if clauses else None
    return list_expected_articles(
        articles,
        request["status_filter"],
        request["feed_filter"],
        search_ids,
        request["result_limit"],
    )


def corpus_at(data: DataSet, as_of: datetime | None) -> dict[str, list[dict]]:
    """Return the articles and search documents after applying changes up to ``as_of``, or all changes if it is None."""
    tables = {}
    for table, key in (("articles", "article_id"), ("search_docs", "search_id")):
        rows = {row[key]: row for row in data.rows(table)}
        for change in sorted(
            data.rows(f"{table[:-1]}_changes"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        ):
            if change["change_kind"] in ("upsert", "delete") and (
                as_of is None or change["changed_at"] <= as_of
            ):
                rows[change[key]] = change
        tables[table] = [
            row for row in rows.values() if row.get("change_kind") != "delete"
        ]
    return tables


def read_database(db_file: bytes | None) -> tuple[list[dict], dict[int, tuple]] | None:
    """Return a SQLite file's articles and its search documents keyed by row id, or None if it is unreadable."""
    columns = "article_id title feed_name author url published_epoch read_epoch read_flag starred_flag archived_flag"
    columns = [*columns.split(), "summary", "html_zlib", "search_id"]
    if not db_file or len(db_file) != int.from_bytes(db_file[16:18]) * int.from_bytes(
        db_file[28:32]
    ):
        return None
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(db_file)
        tables = {
            name for (name,) in connection.execute("SELECT name FROM sqlite_master")
        }
        if "articles" not in tables:
            return None
        articles = [
            dict(zip(columns, row))
            for row in connection.execute("SELECT * FROM articles")
        ]
        docs = (
            connection.execute("SELECT rowid, * FROM search_articles")
            if "search_articles" in tables
            else []
        )
        return articles, {row[0]: row[1:] for row in docs}
