"""Tests for reports on a synthetic five-article corpus, with hand-computed expected rows."""

import math

import pytest

from feedsift.jobs import requests as request_jobs
from feedsift.jobs.reports import get_builtin_queries
from tests.odd_rows import article, make_clause
from tests.support import assert_same_rows, write_tables

DAY = 86_400
ROAD_FEED_NAME = "Road Notes"

ARTICLES = [
    article(
        1,
        feed_name=ROAD_FEED_NAME,
        published_epoch=0,
        read_flag=1,
        read_epoch=DAY + 100,
        starred_flag=1,
    ),
    article(
        2,
        feed_name=ROAD_FEED_NAME,
        published_epoch=3_600,
        read_flag=1,
        read_epoch=3_700,
        author=None,
        summary=None,
    ),
    article(3, feed_name="Sky", published_epoch=31 * DAY),
    article(4, feed_name="Sky", published_epoch=32 * DAY, archived_flag=1),
    article(5, feed_name=ROAD_FEED_NAME, published_epoch=31 * DAY + 60),
]
BODIES = [
    "bike bike climate change",
    "bicycle sea",
    "climate change sea",
    "ai old",
    "ai",
]
SEARCHES = [
    {
        "query_label": "either",
        "clauses": [make_clause("bike"), make_clause("bicycle")],
        "result_limit": 1,
    },
    {"query_label": "old", "clauses": [make_clause("old")]},
    {"query_label": "sea", "clauses": [make_clause("sea")], "feed_filter": "Nowhere"},
    {
        "query_label": "stars",
        "clauses": [make_clause("climate change")],
        "feed_filter": "Sky",
        "status_filter": "starred",
    },
    {
        "query_label": "typos",
        "clauses": [make_clause("bikes", "sae")],
        "result_limit": 500,
    },
    {"query_label": "history", "status_filter": "starred"},
]
TYPED_QUERIES = [
    "bike status:read",
    "feed:road_notes  bike",
    "Bike feed:Sea",
    "type:feeds",
    "type:stats",
]

EXPECTED = {
    # BM25 inputs: five documents averaging 2.4 tokens, and a document frequency of 1 for each query term.
    "ranked_search": [
        (1, "e01", math.log(3) * 4.4 / 3.8),
        (2, "e02", math.log(3) * 2.2 / 2.05),
    ],
    "related_terms": [
        (1, "bike", 1, 1, 1 / 2 - 1 / 5),
        (2, "sea", 1, 2, 1 / 2 - 2 / 5),
    ],
    "keyword_trend": [
        ("ai", "1970-01", 2, 0, 0.0),
        ("ai", "1970-02", 2, 1, 0.5),
        ("climate change", "1970-01", 2, 1, 0.5),
        ("climate change", "1970-02", 2, 1, 0.5),
        ("javascript", "1970-01", 2, 0, 0.0),
        ("javascript", "1970-02", 2, 0, 0.0),
    ],
    "search_facets": [
        ("feed", ROAD_FEED_NAME, 2),
        ("author", "Ann", 1),
        ("author", "", 1),
        ("status", "read", 2),
        ("starred", "starred", 1),
        ("starred", "", 1),
    ],
    "backlog_by_day": [
        ("1970-01-01", 2, 1, 1),
        ("1970-01-02", 0, 1, 0),
        ("1970-02-01", 2, 0, 2),
    ],
    "feed_reading_profile": [
        (ROAD_FEED_NAME, 3, 2, 1, 2 / 3, (DAY + 100 + 100) / 2),
        ("Sky", 1, 0, 0, 0.0, None),
    ],
    "result_counts": [
        (1, 2, 1, 1),
        (2, 0, 20, 0),
        (3, 0, 20, 0),
        (4, 0, 20, 0),
        (5, 0, 100, 0),
        (6, 1, 20, 1),
    ],
    "failed_searches": [
        (2, "old", "archived", 1),
        (3, "sea", "feed", 2),
        (4, "stars", "status", 1),
        (5, "typos", "no_match", 0),
    ],
    "spelling_suggestions": [("bikes", 1, "bike", 1), ("sae", 1, None, None)],
    "prefix_completions": [
        ("ai", 1, "ai", 2),
        ("bi", 2, "bike", 1),
        *[(prefix, 1, "bicycle", 1) for prefix in ("bi", "bic", "bicy")],
        *[(prefix, 1, "bike", 1) for prefix in ("bik", "bike")],
        *[(prefix, 1, "change", 2) for prefix in ("ch", "cha", "chan")],
        *[(prefix, 1, "climate", 2) for prefix in ("cl", "cli", "clim")],
        *[(prefix, 1, "old", 1) for prefix in ("ol", "old")],
        *[(prefix, 1, "sea", 2) for prefix in ("se", "sea")],
    ],
    "popular_searches": [(1, "bike", 2, 1, 1), (2, "Bike", 1, 1, 0)],
    "unknown_feed_filters": [("road_notes", 1, ROAD_FEED_NAME), ("Sea", 1, None)],
    "overview_reports": [
        (
            "feeds",
            "Found 2 feeds:\n\n     1\t• Road Notes (3 articles, 1 unread)\n     2\t• Sky (1 articles, 1 unread)",
        ),
        (
            "stats",
            "Database Statistics:\n\nTotal Articles: 4\nRead Articles: 2\nUnread Articles: 2\nStarred Articles: 1\n"
            "Total Feeds: 2",
        ),
    ],
    "answer_overview_requests": [
        (4, 1, ROAD_FEED_NAME, ROAD_FEED_NAME, "Feed with 3 articles (1 unread)", None),
        (
            5,
            1,
            "stats",
            "Database Statistics",
            "Total: 4, Read: 2, Unread: 2, Starred: 1, Feeds: 2",
            None,
        ),
    ],
}


@pytest.fixture(scope="module")
def five(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("five"),
        articles=ARTICLES,
        search_docs=[
            {"search_id": search_id, "body": body}
            for search_id, body in enumerate(BODIES, 1)
        ],
        search_requests=[
            search | {"request_id": request_id}
            for request_id, search in enumerate(SEARCHES, 1)
        ],
        raw_requests=[
            {"request_id": request_id, "query_text": text, "result_limit": 1}
            for request_id, text in enumerate(TYPED_QUERIES, 1)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, five, name):
    assert_same_rows(get_builtin_queries()[name](spark, five.path), EXPECTED[name])


def test_search_digests_stores_expected_text_and_records(spark, five, tmp_path):
    digests_df = request_jobs.search_digests(
        spark, five.path, five.path, str(tmp_path)
    ).orderBy("request_id")
    either_row, old_row, *_, history_row = digests_df.drop("request_id").collect()
    assert either_row == (
        1,
        "Found 1 articles for 'either':\n\n• Story 2 (Road Notes)\n  ID: e02\n  Published: 1970-01-01 01:00:00\n"
        "  Status: read\n  Preview: ...",
        [("e02", "Story 2", "Story 2 from Road Notes", "e02")],
    )
    assert old_row == (0, "No results found for: old", [])
    assert history_row.digest.endswith("  Status: read ⭐\n  Preview: s1...")
    assert history_row.records == [("e01", "Story 1", "s1", "e01")]
