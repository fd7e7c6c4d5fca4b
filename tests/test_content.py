"""Tests for text extraction, document rendering and article fetching."""

from collections import Counter, defaultdict

import pytest
from feedsift.functions.markup import decode_entities
from feedsift.queries import content
from tests import brute_force
from tests.support import assert_same_rows


def test_inflate_html(spark, data):
    expected = [
        (
            row["article_id"],
            len(row["html_zlib"] or b""),
            *brute_force.inflate(row["html_zlib"]),
        )
        for row in data.rows("articles")
    ]
    assert_same_rows(content.inflate_html(spark, data.path), expected)


@pytest.mark.parametrize("step", range(3))
def test_extraction_steps(spark, data, step):
    query = [content.untagged_html, content.decoded_html, content.collapsed_html][step]
    articles = data.rows("articles")
    expected = [
        (row["article_id"], brute_force.extraction_steps(row["html_zlib"])[step])
        for row in articles
    ]
    assert_same_rows(query(spark, data.path), expected)


def test_extract_text(spark, data):
    texts = {
        row["article_id"]: brute_force.plain_text(row) for row in data.rows("articles")
    }
    expected = [
        (article_id, text, None if text is None else len(text))
        for article_id, text in texts.items()
    ]
    assert_same_rows(content.extract_text(spark, data.path), expected)


def test_extract_text_edge_cases(spark, odd):
    texts = {
        row.article_id: row.plain_text
        for row in content.extract_text(spark, odd.path).collect()
    }
    assert texts["e01"] == "Fish & chips now"
    assert texts["e25"] == "1 2 &lt; — ©"
    assert texts["e27"] == "p{x:0} a b <i> &bogus;"
    assert texts["e28"] == "a b\N{ZERO WIDTH SPACE}c"
    assert texts["e29"] == "\N{REPLACEMENT CHARACTER}"
    assert (texts["e11"], texts["e18"]) == ("", "tail")
    assert {
        texts[corrupt_id] for corrupt_id in ("e07", "e14", "e15", "e16", "e17", "e20")
    } == {None}


def test_decodes_character_references(spark):
    expected = {
        # References to most control characters and to noncharacters are dropped.
        **dict.fromkeys(
            ["a&#1;b", "a&#11;b", "a&#x1c;b", "a&#127;b", "a&#xFFFE;b", "a&#xFDD0;b"],
            "ab",
        ),
        "a&#9;&#12;b": "a\t\fb",
        "&#0;&#xD800;&#x110000;": "\N{REPLACEMENT CHARACTER}" * 3,
        "&#128;&#129;&#x1F6B2": "€\x81🚲",
        "&notit; &notin; &amp;lt; &nothing": "¬it; ∉ &lt; ¬hing",
    }
    encoded_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(encoded_df.select("text", decode_entities("text")).collect()) == expected
    )


def test_resolve_content(spark, data):
    expected = [
        (row["article_id"], *brute_force.content(row)) for row in data.rows("articles")
    ]
    assert_same_rows(content.resolve_content(spark, data.path), expected)


def test_article_documents(spark, data):
    expected = [
        (row["article_id"], brute_force.render_document(row))
        for row in data.rows("articles")
    ]
    assert_same_rows(content.article_documents(spark, data.path), expected)


def test_content_health(spark, data):
    counts_by_feed = defaultdict(Counter)
    for row in data.rows("articles"):
        counts_by_feed[row["feed_name"] or ""].update(
            ["all", brute_force.content(row)[0]],
            damaged=int(brute_force.inflate(row["html_zlib"])[0].startswith("bad")),
            size=len(row["html_zlib"] or b""),
            characters=len(brute_force.plain_text(row) or ""),
        )
    metrics = ("all", "html", "summary", "none", "damaged", "size", "characters")
    expected = [
        (feed, *[counts[name] for name in metrics])
        for feed, counts in counts_by_feed.items()
    ]
    assert_same_rows(content.content_health(spark, data.path), expected)


def test_fetch_many(spark, data):
    request_counts = Counter(
        row["requested_id"]
        for row in data.distinct("fetch_requests")
        if row["requested_id"]
    )
    expected = [
        (
            article_id,
            request_counts[article_id],
            brute_force.title(row),
            *brute_force.content(row),
        )
        for article_id, row in brute_force.articles_by_id(data).items()
        if article_id in request_counts
    ]
    assert_same_rows(content.fetch_many(spark, data.path), expected)
