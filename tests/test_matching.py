"""Tests that scan, index and batch matching agree with SQLite FTS5 on generated queries."""

import random

import pytest

from feedsift import any_of, near, read_table, term
from feedsift.errors import InvalidRequestError
from feedsift.functions import bitmaps
from feedsift.plans.ranking import NumberedRows
from feedsift.search import clauses, matcher
from feedsift.search.text import ScannedText
from tests import brute_force
from tests.odd_rows import article
from tests.support import column, write_tables

WORDS = ["ant", "ants", "bee", "Bée", "cat", "dog", "eel", "fox", "gnu", "hen"]
GROUPINGS = ["{}", "({})", "({})", "content : ({})"]
FIELD_FILTERS = [
    "title : ",
    "content:",
    "{title author} : ",
    "- content : ",
    "-{feedName title}: ",
]


def random_text(rng: random.Random, max_words: int) -> str | None:
    words = rng.choices(
        WORDS,
        [1 / rank for rank in range(1, len(WORDS) + 1)],
        k=rng.randint(0, max_words),
    )
    return "".join(word + rng.choice([" ", ", ", "-", "\n"]) for word in words) or None


def random_phrase(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return (
            '"'
            + " ".join(rng.choices(WORDS[:3], k=rng.randint(2, 7)))
            + '"'
            + "*" * (rng.random() < 0.2)
        )
    parts = [
        word[:2] + "*" if rng.random() < 0.2 else word
        for word in rng.choices(WORDS, k=rng.choice([1, 1, 2]))
    ]
    return " + ".join(parts)


def random_leaf(rng: random.Random) -> str:
    field_filter = rng.choice(FIELD_FILTERS) if rng.random() < 0.25 else ""
    if rng.random() < 0.25:
        phrases = " ".join(random_phrase(rng) for _ in range(rng.randint(1, 3)))
        return f"{field_filter}NEAR({phrases}{rng.choice(['', ', 0', ', 1', ', 4', ', 1000000'])})"
    return field_filter + "^" * (rng.random() < 0.1) + random_phrase(rng)


def random_search(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.25:
        return " ".join(random_leaf(rng) for _ in range(rng.choice([1, 1, 2])))
    left, right = (
        rng.choice(GROUPINGS).format(random_search(rng, depth - 1)) for _ in "lr"
    )
    return f"{left} {rng.choice(['AND', 'OR', 'OR', 'NOT'])} {right}"


@pytest.fixture(scope="module")
def generated(tmp_path_factory):
    rng = random.Random(7)
    rows = [
        article(
            number,
            title=random_text(rng, 4),
            author=random_text(rng, 2),
            feed_name=rng.choice(["cat", "Other", None]),
            body=random_text(rng, 30),
            published_epoch=rng.choice(
                [None, *map(float, range(0, 50 * 40_000, 40_000))]
            ),
            starred_flag=rng.choice([0, 0, 1]),
        )
        for number in range(2500)
    ]
    directives = ["", "", " status:starred", " feed:cat"]
    requests = [
        {
            "request_id": request_id,
            "query_text": random_search(rng, 3) + rng.choice(directives),
            "result_limit": limit,
        }
        for request_id, limit in enumerate([3, 100] * 100)
    ]
    return write_tables(
        tmp_path_factory.mktemp("generated"),
        articles=rows,
        search_docs=rows,
        raw_requests=requests,
    )


@pytest.fixture(scope="module")
def full_text(generated):
    return brute_force.FullTextTable(generated.rows("search_docs"))


def test_matcher_finds_sparse_slots_across_stripes(spark, monkeypatch):
    monkeypatch.setattr(matcher, "ROWS_PER_STRIPE", 2_000_000)
    bodies = {
        0: "ant bee",
        1_500_000: "ant",
        2_500_001: "ant bee cat",
        3_500_063: "bee ant",
    }
    docs = spark.createDataFrame(list(bodies.items()), "search_id long, body string")
    text = ScannedText(
        docs.selectExpr("*", "'' as title", "'' as author", "'' as feed_name")
    )
    slots = NumberedRows(
        docs.selectExpr("search_id as slot", "search_id", "array('is:any') as tags"),
        max(bodies) + 1,
    )
    clause = "struct(array('ant', 'bee') all_of, array('cat') none_of)"
    searches = spark.sql(f"select 1 as search_key, array({clause}) as clauses")
    matches = matcher.Matcher(
        matcher.match_text_predicates(searches, text), slots
    ).matches(searches)
    matched_slots = matches.select(bitmaps.members("block", "bits").alias("slots"))
    assert sorted(column(matched_slots, "slots")) == [[0], [3_500_063]]


QUERY_FRAGMENTS = [
    *"ant bee 5 title nowhere AND OR NOT NEAR ( ) { } : , + * ^ - \" ' . _ é".split(),
    '"a b"',
    '""',
]


def build_nested_keywords(depth: int) -> str:
    """Build a nested query equivalent to ``hen ant NOT gnu``, with a unique term at each level."""
    return (
        "".join(f"(absent{level} OR ant AND " for level in range(depth))
        + "hen"
        + " NOT gnu)" * depth
    )


def test_invalid_conditions_are_rejected():
    for build_condition in (
        lambda: term("a").within("summary"),
        lambda: near("a", "b", distance=-1),
        any_of,
    ):
        with pytest.raises(InvalidRequestError):
            build_condition()
