"""Request streams. Each request is processed exactly once, even if it arrives late or is redelivered.

Pass a serving corpus as ``corpus_dir`` so that each batch reads only the data its requests need, from
the latest refresh.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedsift.functions.times import format_utc_hour
from feedsift.operators.answers import answer_calls
from feedsift.operators.changes import merge_counts
from feedsift.operators.content import answer_fetches
from feedsift.operators.request_logs import rejected_lines, with_routes
from feedsift.search.batch import search_many
from feedsift.search.corpus import Corpus
from feedsift.sources.store import Commit, Store
from feedsift.sources.tables import read_table
from feedsift.streaming.intake import Arrivals, run_stream_to_store


def stream_searches(
    spark: SparkSession,
    arrivals: Arrivals,
    corpus_dir: str,
    output_dir: str,
    index_dir: str | None = None,
) -> DataFrame:
    """Run each batch of structured searches against the latest corpus and append the results to ``hits``."""

    def process_batch(commit: Commit, requests_df: DataFrame) -> None:
        commit.append(
            "hits", search_many(requests_df, Corpus.open(spark, corpus_dir, index_dir))
        )

    store = Store(spark, output_dir)
    run_stream_to_store(
        store,
        arrivals,
        arrivals.read(spark, "search_requests").dropDuplicates(["request_id"]),
        process_batch,
    )
    return store.read("hits")


def stream_fetches(
    spark: SparkSession, arrivals: Arrivals, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Append the article's document or an error to ``answers`` for each incoming fetch request."""

    def process_batch(commit: Commit, requests_df: DataFrame) -> None:
        read_articles = partial(read_table, spark, corpus_dir, "articles", spread=True)
        commit.append(
            "answers", answer_fetches(requests_df.drop("received_at"), read_articles)
        )

    store = Store(spark, output_dir)
    run_stream_to_store(
        store,
        arrivals,
        arrivals.read(spark, "fetch_requests").dropDuplicates(["request_id"]),
        process_batch,
    )
    return store.read("answers")


def stream_request_lines(
    spark: SparkSession,
    arrivals: Arrivals,
    corpus_dir: str,
    output_dir: str,
    index_dir: str | None = None,
) -> DataFrame:
    """Process incoming JSON lines, appending call responses to ``answers`` and invalid lines to ``rejected_lines``."""

    def process_batch(commit: Commit, lines_df: DataFrame) -> None:
        commit.append(
            "answers", answer_calls(lines_df, Corpus.open(spark, corpus_dir, index_dir))
        )
        commit.append("rejected_lines", rejected_lines(lines_df))

    store = Store(spark, output_dir)
    run_stream_to_store(
        store, arrivals, _read_routed_lines(spark, arrivals), process_batch
    )
    return store.read("answers")


def stream_traffic(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Incrementally update ``traffic`` with line and distinct session counts per UTC hour and route."""
    group_keys = ["hour_start", "route"]
    visit_keys = ["hour_start", "route", "session_id"]

    def update_counts(commit: Commit, lines_df: DataFrame) -> None:
        is_first_batch = "traffic" not in store.tables()
        visits_df = lines_df.select(*visit_keys).dropna().distinct()
        if not is_first_batch:
            visits_df = visits_df.join(store.read("visits"), visit_keys, "left_anti")
        new_visits_df = commit.append("visits", visits_df)
        partial_counts = [
            lines_df.select(
                *group_keys, lit(1).alias("line_count"), lit(0).alias("session_count")
            ),
            new_visits_df.select(
                *group_keys, lit(0).alias("line_count"), lit(1).alias("session_count")
            ),
            *([] if is_first_batch else [store.read("traffic")]),
        ]
        commit.replace(
            "traffic", merge_counts(partial_counts, ["line_count", "session_count"])
        )

    store = Store(spark, output_dir)
    stream_df = _read_routed_lines(spark, arrivals).withColumn(
        "hour_start", format_utc_hour(col("received_at"))
    )
    run_stream_to_store(store, arrivals, stream_df.select(*visit_keys), update_counts)
    return store.read("traffic")


def _read_routed_lines(spark: SparkSession, arrivals: Arrivals) -> DataFrame:
    return with_routes(
        arrivals.read(spark, "request_lines").dropDuplicates(["line_id"])
    )
