"""Tests that shuffle volume scales with the sum of the search and row counts, not their product."""

import random
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from feedsift import Corpus
from feedsift.plans.ranking import NumberedRows
from feedsift.queries import requests, requests_sql
from feedsift.search import clauses, grams, matcher, tiles
from feedsift.search.text import ScannedText
from tests.odd_rows import article, change, make_clause, with_ids_and_duplicates
from tests.support import assert_same_rows, at, metric_total, write_tables

WORDS = [f"w{number}" for number in range(20)]
ROWS = 200
PHRASES = [f'"{first} {second}"' for first, second in permutations(WORDS[:15], 2)]
NEAR_SEARCHES = [
    f"NEAR({first} {second}, 2)" for first, second in permutations(WORDS[:8], 2)
]
NEAR_SEARCHES += [
    '"w2 w1"*',
    "w1* + w1",
    "w1*",
    "w11*",
    "^w3",
    '^"w3 w4"',
    "title : w5",
    "body : w6",
    "NEAR(w1* w2 w3, 4)",
]


def shuffled_article(number, seed=0):
    return article(
        number, body=" ".join(random.Random(number + seed).sample(WORDS, len(WORDS)))
    )


@pytest.fixture(scope="module")
def common_words(tmp_path_factory):
    rows = list(map(shuffled_article, range(ROWS)))
    changes = [
        change(n, 1, "upsert" if n % 2 else "delete", shuffled_article(n, ROWS))
        for n in range(40)
    ]
    return write_tables(
        tmp_path_factory.mktemp("common"),
        articles=rows,
        search_docs=rows,
        search_doc_changes=changes,
    )


def assert_postings_shuffled_once(spark, keywords, indexed_corpus, scanned_corpus):
    keywords_df = spark.createDataFrame(zip(keywords), "keywords string")
    searches_df = keywords_df.select(
        clauses.parse_keywords_column(col("keywords"))["clauses"].alias("clauses")
    ).localCheckpoint()
    matches_df = matcher.match_text_predicates(searches_df, indexed_corpus.text)
    assert metric_total(matches_df, "shuffleRecordsWritten") <= ROWS * len(WORDS)
    assert_same_rows(
        matches_df.distinct(),
        matcher.match_text_predicates(searches_df, scanned_corpus.text).distinct(),
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(matcher, "MANY_ROWS", 0)
    monkeypatch.setattr(matcher, "MANY_TESTS", 0)


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that counts the rows shuffled for a DataFrame and all intermediate checkpoints."""
    shuffle_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        shuffle_counts.append(metric_total(df, "shuffleRecordsWritten"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return lambda df: metric_total(df, "shuffleRecordsWritten") + sum(shuffle_counts)


def test_does_not_shuffle_predicate_matches_or_bitmap_copies(spark, shuffled_rows):
    count = 70_000
    pairs = list(permutations(range(50), 2))
    body_expr = "concat_ws(' ', transform(sequence(0, 7), at -> 'w' || (id + at * (1 + id div 50 % 49)) % 50)) as body"
    docs_df = spark.range(count).selectExpr(
        "id as search_id", "'' as title", "'' as author", "'' as feed_name", body_expr
    )
    slots = NumberedRows(
        docs_df.selectExpr(
            "search_id", "search_id as slot", "cast(array() as array<string>) as tags"
        ),
        count,
    )
    rows = [(bytes([a, b]), 2, [([f"w{a} w{b}", f"w{a}"], ["w50"])]) for a, b in pairs]
    schema = "search_key binary, wanted int, clauses array<struct<all_of: array<string>, none_of: array<string>>>"
    searches_df = spark.createDataFrame(rows, schema)
    hits_df = matcher.Matcher(
        matcher.match_text_predicates(searches_df, ScannedText(docs_df), slots), slots
    ).first_matches(searches_df, 2)

    slots_by_pair = {pair: [] for pair in pairs}
    for slot in range(5_000):
        word_ids = [(slot + pos * (1 + slot // 50 % 49)) % 50 for pos in range(8)]
        for pair in set(zip(word_ids, word_ids[1:])):
            slots_by_pair[pair].append(slot)
    assert shuffled_rows(hits_df) < 7 * count
    assert_same_rows(
        hits_df,
        [
            (bytes(pair), rank + 1, slots_by_pair[pair][rank])
            for pair in pairs
            for rank in (0, 1)
        ],
    )


def test_shuffles_only_referenced_ngrams_when_predicates_exceed_broadcast_limit(
    spark, common_words, shuffled_rows, monkeypatch
):
    text = Corpus.open(spark, common_words.path).text
    predicates = [
        "w1 w2",
        "w2 w3 w4",
        "w3 w4 w5 w6",
        "w4 w5 w6 w7 w8",
        "w19*",
        *[f"absent{n}" for n in range(100)],
    ]
    predicates_df = clauses.parse_leaf_predicates(
        spark.createDataFrame(zip(predicates), "test string")
    )
    expected_df = text.passes(predicates_df)
    monkeypatch.setattr(grams, "BROADCAST_BYTES", 0)
    matches_df = text.passes(predicates_df)
    assert shuffled_rows(matches_df) < ROWS * len(WORDS) / 2
    assert_same_rows(matches_df, expected_df)


@pytest.mark.parametrize(
    "name, query",
    [("odd", requests.search_many_indexed), ("empty", requests.search_many)],
)
def test_tiled_search_matches_reference_sql(
    spark, request, as_if_large, monkeypatch, name, query
):
    monkeypatch.setattr(tiles, "LITERALS_PER_TILE", 20)
    data = request.getfixturevalue(name)
    assert_same_rows(query(spark, data.path), data.sql(requests_sql.SEARCH_MANY))


def test_replay_evaluates_selective_search_once_across_timestamps(
    spark, tmp_path, monkeypatch
):
    rows = [article(n, body="bike" if n else "rare bike") for n in range(50)]
    changes = [change(n, 1000 * n, "upsert", rows[n]) for n in range(1, 50)]
    searches = with_ids_and_duplicates(
        "request_id", [{"clauses": [make_clause("rare", "bike")]}] * 50
    )
    logs = {
        "article_changes": changes,
        "search_doc_changes": [],
        "search_requests": searches,
    }
    data = write_tables(tmp_path, articles=rows, search_docs=rows, **logs)
    evaluated_counts = []
    original_matches = matcher.Matcher.matches

    def matches_spy(self, searches_df, blocks=None):
        evaluated_counts.append(searches_df.count())
        return original_matches(self, searches_df, blocks)

    monkeypatch.setattr(matcher.Matcher, "matches", matches_spy)
    hits_df = requests.replay_searches(spark, data.path).drop("title")
    assert_same_rows(hits_df, [(n, 1, "e00") for n in range(1, 51)])
    assert evaluated_counts == [1]


def test_replay_scans_successive_tiers_until_result_limit_is_reached(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(matcher, "FIRST_TIER", 1)
    count = 2_100
    changes = [
        change(n, 1000 * n, "upsert", article(n, body="bike")) for n in range(count + 1)
    ]
    searches = with_ids_and_duplicates(
        "request_id", [{"clauses": [make_clause("bike")], "result_limit": 2}] * count
    )
    logs = {
        "article_changes": changes,
        "search_doc_changes": changes,
        "search_requests": searches,
    }
    hits_df = requests.replay_searches(
        spark, write_tables(tmp_path, articles=[], search_docs=[], **logs).path
    )
    expected = [
        (n, 1 + offset, f"e{n - offset:02}")
        for n in range(1, count + 1)
        for offset in (0, 1)
    ]
    assert_same_rows(hits_df.drop("title"), expected)
