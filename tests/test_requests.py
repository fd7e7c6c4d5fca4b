"""Tests for batch search requests and routing of raw request lines."""

import json
import re
from pathlib import Path

import pytest

from feedsift import Store, read_table
from feedsift.errors import InvalidRequestError, MissingTableError
from feedsift.functions import bitmaps
from feedsift.jobs import requests as request_jobs
from feedsift.plans import joins
from feedsift.queries import requests, requests_sql
from feedsift.search import grams, matcher
from tests import brute_force
from tests.odd_rows import article, change, make_clause, with_ids_and_duplicates
from tests.support import assert_same_rows, at, metric_total, write_tables


def is_basic_query(keywords: str) -> bool:
    """Return whether the query has only words and phrases, with at most one operator between adjacent operands."""
    tokens = re.findall(r'"[^"]*"|[^ ]+', keywords)
    token_types = "".join(
        (
            "+"
            if token in ("AND", "OR", "NOT")
            else "w" if token.isalnum() or re.fullmatch('"[^"]*"', token) else "?"
        )
        for token in tokens
    )
    return " ".join(tokens) == keywords and bool(re.fullmatch(r"w(\+?w)*", token_types))


def expected_answers(data, basic: bool) -> list[tuple]:
    fts_table = brute_force.FullTextTable(data.rows("search_docs"))
    rows = []
    for request in data.distinct("raw_requests"):
        request_id, query_text = request["request_id"], request["query_text"]
        mode, _, _, keywords = brute_force.parse_facets(query_text)
        if mode in ("feeds", "stats"):
            continue
        if basic and mode == "search" and not is_basic_query(keywords):
            rows.append((request_id, 0, "unsupported", None))
            continue
        ids = brute_force.run_raw_search(
            data, fts_table, query_text, request["result_limit"]
        )
        hits = [
            (request_id, rank, "hit", article_id)
            for rank, article_id in enumerate(ids or [], 1)
        ]
        rows += hits or [(request_id, 0, "error" if ids is None else "empty", None)]
    return rows


def test_request_facets(spark, data):
    expected = [
        (row["request_id"], *brute_force.parse_facets(row["query_text"]))
        for row in data.distinct("raw_requests")
    ]
    assert_same_rows(requests.request_facets(spark, data.path), expected)


def test_answer_raw_searches(spark, data):
    assert_same_rows(
        requests.answer_raw_searches(spark, data.path),
        expected_answers(data, basic=True),
    )


def test_answer_full_syntax_searches(spark, data):
    answers = requests.answer_full_syntax_searches(spark, data.path)
    assert_same_rows(answers.drop("message"), expected_answers(data, basic=False))
    assert answers.filter("(outcome = 'error') != (message is not null)").count() == 0


def test_pathological_and_simple_queries_succeed_in_same_batch(spark, odd, tmp_path):
    nested_query = "javascript"
    for _ in range(2000):
        nested_query = (
            f"{{title author content}} : (absent OR ann AND {nested_query} NOT react)"
        )
    queries = [
        "javascript NOT react",
        nested_query,
        " OR ".join(f"absent{number}" for number in range(5000))
        + " OR javascript NOT react",
        'javascript NOT react NOT "' + "javascript " * 5000 + '"',
        f"NEAR(javascript javascript, {'9' * 5000}) NOT react",
    ]
    rows = [
        {"request_id": request_id, "query_text": query_text}
        for request_id, query_text in enumerate(queries)
    ]
    request_log = write_tables(tmp_path, raw_requests=rows)
    answers = request_jobs.answer_typed_searches(
        spark, odd.path, str(tmp_path / "out"), request_dir=request_log.path
    )
    assert_same_rows(
        answers,
        [(request_id, 1, "hit", "e07", None) for request_id in range(len(queries))],
    )


def test_search_updated_index(spark, data, tmp_path):
    searches = [
        row
        for row in data.rows("raw_requests")
        if brute_force.parse_facets(row["query_text"])[0] == "search"
    ]
    updated_data = write_tables(
        tmp_path, raw_requests=searches, **brute_force.corpus_at(data, None)
    )
    assert_same_rows(
        requests.search_updated_index(spark, data.path),
        expected_answers(updated_data, basic=False),
    )


def test_replay_searches(spark, data):
    expected = []
    for request in data.distinct("search_requests"):
        hits = brute_force.run_structured_search(
            request, **brute_force.corpus_at(data, request["received_at"])
        )
        expected += [
            (request["request_id"], rank, row["article_id"], row["title"])
            for rank, row in enumerate(hits, 1)
        ]
    assert_same_rows(requests.replay_searches(spark, data.path), expected)


def test_replay_applies_updates_deletes_and_reinserts_as_of_request_time(
    spark, tmp_path
):
    def make_change(change_id, seconds, kind="upsert", **overrides):
        return article(1, **overrides) | {
            "change_id": change_id,
            "changed_at": at(seconds),
            "change_kind": kind,
        }

    rows = [article(1, title="first", body="bike")]
    base_request = {"clauses": [make_clause("bike")]}
    changes = [
        make_change(1, 10, "delete"),
        make_change(3, 20, title="back"),
        make_change(2, 20, "delete"),
        make_change(4, 25, "?"),
    ]
    data = write_tables(
        tmp_path,
        articles=rows,
        search_docs=rows,
        article_changes=changes,
        search_doc_changes=[
            make_change(1, 30, body="train"),
            make_change(2, 40, body="bike"),
            make_change(2, 40, body="bike"),
        ],
        search_requests=[
            base_request | {"request_id": n, "received_at": at(n)}
            for n in (9, 10, 20, 29, 30, 40)
        ],
    )
    expected = [(9, 1, "e01", "first")] + [(n, 1, "e01", "back") for n in (20, 29, 40)]
    assert_same_rows(requests.replay_searches(spark, data.path), expected)


def test_replay_avoids_scanning_articles_added_after_request(spark, tmp_path):
    def count_processed_rows(size):
        changes = [
            change(n, 1000 * n, "upsert", article(n, body="bike"))
            for n in range(size + 1)
        ]
        searches = with_ids_and_duplicates(
            "request_id", [{"clauses": [make_clause("bike")], "result_limit": 2}] * size
        )
        logs = {
            "article_changes": changes,
            "search_doc_changes": changes,
            "search_requests": searches,
        }
        data = write_tables(tmp_path / str(size), articles=[], search_docs=[], **logs)
        hits = requests.replay_searches(spark, data.path).drop("title")
        expected = [
            (n, 1 + offset, f"e{n - offset:02}")
            for n in range(1, size + 1)
            for offset in (0, 1)
        ]
        assert sorted(hits.collect()) == expected
        return metric_total(hits, "numOutputRows")

    assert count_processed_rows(1_000) < 6 * count_processed_rows(250)


def test_deeply_nested_json_is_routed_correctly(spark, tmp_path):
    # Synthetic payloads: a search call with an extra field that is valid, malformed or truncated.
    template = '{"extra": %s, "method": "tools/call", "params": {"name": "search", "arguments": {"query": "[\\"{"}}}'
    nested_values = [
        '[{"a": ' * 10_000 + inner + "}]" * 10_000
        for inner in ('"]"', "1,", "[", "[1}")
    ]
    lines = [
        {"line_id": line_id, "payload": template % value}
        for line_id, value in enumerate(nested_values)
    ]
    routed = requests.route_request_lines(
        spark, write_tables(tmp_path, request_lines=lines).path
    )
    expected = [(0, "search", '["{')] + [(n, "malformed", None) for n in (1, 2, 3)]
    assert_same_rows(routed.select("line_id", "route", "query_text"), expected)


def test_single_text_query_and_missing_input_errors(spark, odd, tmp_path):
    answers = request_jobs.answer_typed_searches(
        spark, odd.path, str(tmp_path), query_text="javascript", limit=1
    )
    assert_same_rows(answers, [(1, 1, "hit", "e08", None)])
    with pytest.raises(InvalidRequestError):
        request_jobs.answer_typed_searches(spark, odd.path, str(tmp_path))
    with pytest.raises(MissingTableError, match="search_requests"):
        request_jobs.search_many(spark, str(tmp_path), odd.path, str(tmp_path))


@pytest.mark.parametrize("name", ["search_many", "result_counts", "failed_searches"])
def test_large_input_plans_match_reference_sql(spark, sample, monkeypatch, name):
    monkeypatch.setattr(bitmaps, "WORDS", 1)
    monkeypatch.setattr(bitmaps, "BLOCK_SIZE", 64)
    monkeypatch.setattr(matcher, "FIRST_TIER", 1)
    monkeypatch.setattr(matcher, "FEW_BLOCKS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 30_000)
    monkeypatch.setattr(matcher, "PRUNING_FROM", 0)
    monkeypatch.setattr(matcher, "ROWS_PER_STRIPE", 300)
    monkeypatch.setattr(grams, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SPLIT", 2)
    assert_same_rows(
        getattr(requests, name)(spark, sample.path),
        sample.sql(getattr(requests_sql, name.upper())),
    )


def test_export_writes_json_lines_with_all_fields(spark, odd, tmp_path):
    row_count = request_jobs.export_results(
        spark, odd.path, odd.path, str(tmp_path)
    ).count()
    (records_dir,) = Store(spark, str(tmp_path)).folders("records")
    records = [
        json.loads(line)
        for file in Path(records_dir).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(records) == row_count
    assert {" ".join(record) for record in records} == {
        "kind request_id result_rank id title text url"
    }


def test_route_request_lines(spark, data):
    expected = [
        (row["line_id"], *brute_force.route(row["payload"]))
        for row in data.distinct("request_lines")
    ]
    assert_same_rows(requests.route_request_lines(spark, data.path), expected)


def test_routing_writes_request_tables_and_quarantines_invalid_lines(
    spark, odd, tmp_path
):
    output_dir = str(tmp_path)
    request_jobs.route_request_lines(spark, odd.path, output_dir)
    lines = odd.distinct("request_lines")
    routed = [
        (row["line_id"], row["payload"], *brute_force.route(row["payload"]))
        for row in lines
    ]
    assert_same_rows(
        read_table(spark, output_dir, "raw_requests").drop("received_at"),
        [
            (line_id, query, limit)
            for line_id, _, route, query, limit, _ in routed
            if route == "search"
        ],
    )
    assert_same_rows(
        read_table(spark, output_dir, "fetch_requests").drop("received_at"),
        [
            (line_id, requested_id)
            for line_id, _, route, _, _, requested_id in routed
            if route == "fetch"
        ],
    )
    assert_same_rows(
        Store(spark, output_dir)
        .read("rejected_lines")
        .select("line_id", "payload", "reason"),
        [row[:3] for row in routed if row[2] not in ("search", "fetch", "protocol")],
    )
