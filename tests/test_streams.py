"""Tests that streaming results are unaffected by batch boundaries, duplicate input and restarts."""

from collections import defaultdict
from functools import partial

import pytest

from feedsift import Store
from feedsift.jobs.requests import route_request_lines
from feedsift.queries import indexing_sql, streams_sql
from feedsift.streaming import changes, requests
from feedsift.streaming.intake import Arrivals, run_stream_to_store
from tests import brute_force
from tests.odd_rows import article, make_clause
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    column,
    format_postings,
    fail_after_writing,
    write_rows,
    write_tables,
)


@pytest.fixture
def in_three_batches(spark, odd, tmp_path, monkeypatch):
    """Run a job on half of a log, then on the other half and a full replay, with a crash and restart in between."""

    def run(job, table: str, crash_after_table: str):
        rows = odd.rows(table)
        input_dir = tmp_path / "inbox"
        run_job = partial(job, spark, Arrivals(str(input_dir), files_per_batch=1))
        write_rows(input_dir / "1.parquet", table, rows[1::2])
        run_job()
        write_rows(input_dir / "2.parquet", table, rows[::2])
        write_rows(input_dir / "3.parquet", table, rows)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            fail_after_writing(patch, crash_after_table)
            run_job()
        return run_job()

    return run


def expected_fetches(dataset) -> list[tuple]:
    articles = brute_force.articles_by_id(dataset)
    return [
        (
            row["request_id"],
            row["requested_id"],
            *brute_force.fetch(articles, row["requested_id"]),
        )
        for row in dataset.distinct("fetch_requests")
    ]


def expected_traffic(dataset) -> list[tuple]:
    sessions = defaultdict(list)
    for line in dataset.distinct("request_lines"):
        hour = f"{line['received_at']:%Y-%m-%d %H}:00:00"
        sessions[hour, brute_force.route(line["payload"])[0]].append(line["session_id"])
    return [
        (*group, len(ids), len(set(ids) - {None})) for group, ids in sessions.items()
    ]


def check_answers(dataset, answers_df) -> None:
    answers_by_line_id = {row.line_id: row for row in answers_df.collect()}
    assert len(answers_by_line_id) == answers_df.count()
    table = brute_force.FullTextTable(dataset.rows("search_docs"))
    articles = brute_force.articles_by_id(dataset)
    for line in dataset.distinct("request_lines"):
        route, text, limit, requested_id = brute_force.route(line["payload"])
        if route not in ("search", "fetch", "missing_url"):
            continue
        row = answers_by_line_id.pop(line["line_id"])
        mode = brute_force.parse_facets(text)[0] if route == "search" else "fetch"
        assert (row.call_kind, row.session_id) == (mode, line["session_id"])
        assert row.outcome == ("error" if row.error_code else "answer")
        if mode == "fetch":
            outcome, title, answer = brute_force.fetch(articles, requested_id)
            error_code = {"found": None, "empty_id": -32602, "not_found": -32603}[
                outcome
            ]
            assert (row.error_code, row.title, row.answer) == (
                error_code,
                title,
                answer,
            )
        elif mode == "stats":
            assert (
                row.answer.startswith("Database Statistics:")
                and row.records[0].id == "stats"
            )
        elif limit is None:
            assert row.error_code == -32602
        elif mode == "feeds":
            assert row.answer.startswith(f"Found {min(max(limit, 1), 100)} feeds:")
        elif (ids := brute_force.run_raw_search(dataset, table, text, limit)) is None:
            assert (row.error_code, row.records) == (-32603, None)
        else:
            assert [record.id for record in row.records] == ids
            assert row.answer.startswith(
                f"Found {len(ids)} articles for '{text}'"
                if ids
                else "No results found for: "
            )
    assert not answers_by_line_id


def test_search_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(
        requests.stream_searches, corpus_dir=odd.path, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        in_three_batches(job, "search_requests", "hits"),
        odd.sql(streams_sql.SEARCH_STREAM),
    )


def test_fetch_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(
        requests.stream_fetches, corpus_dir=odd.path, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        in_three_batches(job, "fetch_requests", "answers"), expected_fetches(odd)
    )


def test_request_line_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(
        requests.stream_request_lines,
        corpus_dir=odd.path,
        output_dir=str(tmp_path / "out"),
    )
    check_answers(odd, in_three_batches(job, "request_lines", "answers"))


def test_traffic_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(requests.stream_traffic, output_dir=str(tmp_path / "out"))
    assert_same_rows(
        in_three_batches(job, "request_lines", "traffic"), expected_traffic(odd)
    )


def test_feed_count_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(
        changes.stream_feed_counts,
        corpus_dir=odd.path,
        output_dir=str(tmp_path / "out"),
    )
    assert_same_rows(
        in_three_batches(job, "article_changes", "feed_counts"),
        odd.sql(streams_sql.FEED_COUNTS_STREAM),
    )


def test_index_stream_resumes_after_crash(spark, in_three_batches, odd, tmp_path):
    job = partial(
        changes.stream_index, corpus_dir=odd.path, index_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        in_three_batches(job, "search_doc_changes", "vocabulary"),
        odd.sql(streams_sql.INDEX_STREAM),
    )
    postings_df = Store(spark, str(tmp_path / "out")).read("postings")
    assert_same_rows(
        format_postings(postings_df), odd.sql(indexing_sql.UPDATE_POSTINGS)
    )


def test_watched_search_stream_resumes_after_crash(in_three_batches, odd, tmp_path):
    job = partial(
        changes.stream_watched_searches,
        request_dir=odd.path,
        output_dir=str(tmp_path / "out"),
    )
    assert_same_rows(
        in_three_batches(job, "search_doc_changes", "tallies"),
        odd.sql(streams_sql.WATCH_SEARCHES_STREAM),
    )


def test_watched_search_counts_document_once_across_upserts(spark, tmp_path):
    def make_upserts(first_change_id, search_id, *bodies):
        upsert = {"change_kind": "upsert", "search_id": search_id}
        return [
            upsert | {"change_id": n, "changed_at": at(n), "body": body}
            for n, body in enumerate(bodies, first_change_id)
        ]

    clauses = [
        make_clause("ant"),
        make_clause("bee"),
        make_clause("ant", "bee"),
        make_clause("cat"),
    ]
    watched_searches = [
        {"request_id": request_id, "clauses": [clause]}
        for request_id, clause in enumerate(clauses)
    ]
    corpus = write_tables(tmp_path / "corpus", search_requests=watched_searches)
    input_dir = tmp_path / "inbox"
    bulk_upserts = [
        row for n in range(1500) for row in make_upserts(10_000 + n, 100 + n, "cat")
    ]
    batches = [
        make_upserts(0, 1, *["ant", "bee"] * 700) + make_upserts(2000, 2, "ant", "bee"),
        make_upserts(3000, 1, "cat ant", "cat")
        + make_upserts(1900, 2, "bee ant")
        + bulk_upserts,
    ]
    for batch_index, rows in enumerate(batches):
        write_rows(input_dir / f"{batch_index}.parquet", "search_doc_changes", rows)
        counts_df = changes.stream_watched_searches(
            spark, Arrivals(str(input_dir)), corpus.path, str(tmp_path / "out")
        )
    assert_same_rows(counts_df, [(0, 2, 1), (1, 2, 2), (2, 1, 2), (3, 1501, 1599)])
    store = Store(spark, str(tmp_path / "out"))
    assert sum(store.read(table).count() for table in store.tables()) == sum(
        map(len, batches)
    ) + 2 * len(watched_searches)


def test_progress_tracks_high_water_mark_and_rejects_older_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    future_batch_id = 10**15
    for batch_id in range(future_batch_id, future_batch_id + 50):
        with store.commit(batch_id):
            (tmp_path / "out" / "stream" / "landed" / f"landed_batch={batch_id}").mkdir(
                parents=True
            )
    assert store.progress() == (future_batch_id + 49, 50)
    write_rows(tmp_path / "inbox" / "1.parquet", "fetch_requests", [{"request_id": 1}])
    source = Arrivals(str(tmp_path / "inbox"))
    with pytest.raises(RuntimeError, match="clock"):
        run_stream_to_store(store, source, source.read(spark, "fetch_requests"), print)


def test_each_batch_searches_latest_corpus_snapshot(spark, tmp_path):
    for batch_number in (1, 2):
        rows = [article(batch_number, body="bike")]
        corpus = write_tables(tmp_path / "corpus", articles=rows, search_docs=rows)
        request = {"request_id": batch_number, "clauses": [make_clause("bike")]}
        write_rows(
            tmp_path / "inbox" / f"{batch_number}.parquet", "search_requests", [request]
        )
        hits_df = requests.stream_searches(
            spark, Arrivals(str(tmp_path / "inbox")), corpus.path, str(tmp_path / "out")
        )
    assert_same_rows(hits_df, [(1, 1, "e01"), (2, 1, "e02")])


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    processed_batches = []

    def write_request_file(request_id):
        write_rows(
            tmp_path / "draft.parquet", "fetch_requests", [{"request_id": request_id}]
        )
        (tmp_path / "draft.parquet").rename(input_dir / f"{request_id}.parquet")

    def apply_batch(commit, batch_df):
        if ids := column(batch_df, "request_id"):
            processed_batches.append(ids)
            if len(processed_batches) == 3:
                raise SimulatedCrash
            write_request_file(len(processed_batches))

    input_dir.mkdir()
    write_request_file(0)
    source = Arrivals(str(input_dir), poll_seconds=0.2)
    with pytest.raises(SimulatedCrash):
        run_stream_to_store(
            Store(spark, str(tmp_path / "out")),
            source,
            source.read(spark, "fetch_requests"),
            apply_batch,
        )
    assert processed_batches == [[0], [1], [2]]
    assert not spark.streams.active


def test_stream_with_empty_input_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert (
        requests.stream_traffic(
            spark, Arrivals(str(tmp_path / "inbox")), str(tmp_path / "out")
        ).count()
        == 0
    )
