"""Tests for single searches: listings, excerpts, limits and the CLI."""

import json

import pytest
from pyspark.sql.functions import lit

from feedsift import cli, near, phrase, prefix, starts, term
from feedsift.errors import InvalidRequestError, MissingTableError
from feedsift.jobs import searches
from feedsift.queries import matching
from feedsift.search.snippets import snippet
from tests import brute_force
from tests.odd_rows import POST_FEED_NAME
from tests.support import assert_same_rows, column

CYCLING_TERMS = {"bicycle", "bike", "cycling"}


def get_valid_excerpts(body: str | None, terms: set[str]) -> set[str | None]:
    """Return a highlighted excerpt for each 32-token window with the most distinct query terms."""
    if body is None:
        return {None}
    spans = brute_force.token_spans(body)
    size = min(32, len(spans))
    scores = [
        len(terms & {span[2] for span in spans[start : start + size]})
        for start in range(len(spans) - size + 1)
    ]

    def format_excerpt(start: int) -> str:
        text, previous_end = "", None
        for begin, end, token in spans[start : start + size]:
            text += body[previous_end or begin : begin]
            text += f"[{body[begin:end]}]" if token in terms else body[begin:end]
            previous_end = end
        return "..." * (start > 0) + text + "..." * (start + size < len(spans))

    max_score = max(scores)
    return {
        format_excerpt(i)
        for i, score in enumerate(scores)
        if score == max_score and (max_score or i == 0)
    }


def run_reference_typed_search(data, query_text, limit):
    return brute_force.run_raw_search(
        data, brute_force.FullTextTable(data.rows("search_docs")), query_text, limit
    )


def get_bodies_by_article(data) -> dict[str, str | None]:
    bodies = {doc["search_id"]: doc["body"] for doc in data.rows("search_docs")}
    return {
        row["article_id"]: bodies.get(row["search_id"]) for row in data.rows("articles")
    }


def test_search_articles(spark, data):
    rows = matching.search_articles(spark, data.path).collect()
    assert [row.article_id for row in rows] == run_reference_typed_search(
        data, "status:starred AI OR artificial intelligence", 5
    )
    for rank, row in enumerate(rows, 1):
        article = brute_force.articles_by_id(data)[row.article_id]
        assert row[:6] == (
            rank,
            *[
                article[name]
                for name in ("article_id", "title", "feed_name", "author", "url")
            ],
        )
        assert (row.published, row.starred) == (
            brute_force.format_utc(article["published_epoch"]),
            "starred",
        )
        assert row.content_preview == (article["summary"] and article["summary"][:300])
        body = get_bodies_by_article(data)[row.article_id]
        assert row.matched_text in get_valid_excerpts(
            body, {"ai", "artificial", "intelligence"}
        )


def test_search_with_content(spark, data):
    articles = brute_force.articles_by_id(data)
    expected = [
        (
            rank,
            article_id,
            brute_force.title(articles[article_id]),
            *brute_force.content(articles[article_id]),
        )
        for rank, article_id in enumerate(
            run_reference_typed_search(data, "bicycle OR bike OR cycling", 5), 1
        )
    ]
    assert_same_rows(matching.search_with_content(spark, data.path), expected)


def test_match_snippet(spark, data):
    rows = matching.match_snippet(spark, data.path).collect()
    bodies = get_bodies_by_article(data)
    assert sorted(row.article_id for row in rows) == sorted(
        column(matching.match_or(spark, data.path), "article_id")
    )
    for row in rows:
        tokens = brute_force.tokens(bodies[row.article_id])
        assert (row.body_hits, row.excerpt_tokens) == (
            sum(t in CYCLING_TERMS for t in tokens),
            min(32, len(tokens)),
        )
        assert row.matched_text in get_valid_excerpts(
            bodies[row.article_id], CYCLING_TERMS
        )


@pytest.mark.parametrize(
    "condition, expected",
    [
        (phrase("steel frame"), "...c [Steel-frame] bikes..."),
        (phrase("steel frame") | phrase("frame bikes"), "...[Steel-frame bikes] d..."),
        (prefix("bik") - term("frame"), "...frame [bikes] d e"),
        (phrase("a b c steel frame"), "[a b c Steel]..."),
        (term("bikes").within("title"), "a b c Steel..."),
        (starts("a") | starts("b"), "[a] b c Steel..."),
        (
            near("d", "frame", distance=1) | near("e", "steel", distance=2),
            "...[frame] bikes [d] e",
        ),
    ],
)
def test_snippet_handles_phrases_prefixes_and_negations(spark, condition, expected):
    df = spark.range(1).select(lit("a b c Steel-frame bikes d e").alias("body"))
    assert (
        df.select(snippet(condition, length=4)["matched_text"]).first()[0] == expected
    )


@pytest.mark.parametrize(
    "keywords, options, expected",
    [
        ("AI OR artificial intelligence", {"status": "starred"}, ["e02", "e01"]),
        ("bike", {"feed": POST_FEED_NAME}, ["e34", "e04"]),
        ("javascript NOT react", {"feed": ""}, ["e07"]),
        ("javascript", {"status": "unread"}, ["e07"]),
        ('"climate change"', {}, ["e24", "e23", "e33", "e09"]),
        ("ocean", {"feed": 'O\'Neil "Q"', "limit": 100}, ["e24"]),
    ],
)
def test_search_job(spark, odd, keywords, options, expected):
    assert (
        column(searches.search(spark, odd.path, keywords, **options), "article_id")
        == expected
    )


def test_recently_read_job(spark, odd):
    assert column(
        searches.recently_read(spark, odd.path, "starred", "Tech"), "article_id"
    ) == ["e03", "e01"]
    assert searches.recently_read(spark, odd.path, "unread").count() == 0


@pytest.mark.parametrize("limit", [0, -1, 101])
def test_out_of_range_limits_are_rejected(spark, odd, limit):
    for job in (searches.recently_read, searches.top_feeds):
        with pytest.raises(InvalidRequestError, match="limit"):
            job(spark, odd.path, limit=limit)
    for job in (searches.search, searches.ask):
        with pytest.raises(InvalidRequestError, match="limit"):
            job(spark, odd.path, "bike", limit=limit)


def test_limit_defaults_to_20(spark, sample):
    assert searches.search(spark, sample.path, term("the")).count() == 20
    assert searches.top_feeds(spark, sample.path).count() == 20


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'articles' not found"):
        searches.corpus_stats(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query_text, start, ids",
    [
        (
            "status:unread javascript",
            "Found 1 articles for 'status:unread javascript':\n\n• JavaScript (Web)",
            ["e07"],
        ),
        ("status:starred", "Found 2 articles for 'status:starred'", ["e03", "e01"]),
        ("type:feeds", "Found 2 feeds:\n\n     1\t• Tech (", ["Tech", POST_FEED_NAME]),
        ("type:stats", "Database Statistics:\n\nTotal Articles: 38", ["stats"]),
        ("nothinglikeit", "No results found for: nothinglikeit", []),
    ],
)
def test_cli_ask_prints_answer_and_records(spark, odd, capsys, query_text, start, ids):
    assert cli.main(["ask", odd.path, query_text, "--limit", "2"]) == 0
    response = json.loads(capsys.readouterr().out)
    assert response["answer"].startswith(start)
    assert [record["id"] for record in response["records"]] == ids


def test_cli_reports_query_syntax_error(spark, odd, capsys):
    assert cli.main(["search", odd.path, "(bike"]) == 1
    assert "feedsift: unexpected end of the search" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["import-database", "stream-traffic"])
def test_cli_reports_missing_path(spark, tmp_path, capsys, job):
    assert cli.main([job, str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "feedsift: Nothing found at" in capsys.readouterr().err
