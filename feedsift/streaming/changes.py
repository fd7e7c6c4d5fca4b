"""Change data capture (CDC) streams for the corpus. Stale and duplicate changes are ignored."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.changes import merge_counts, merge_changes, negated
from feedsift.operators.overview import feed_counts
from feedsift.search.index import (
    build_index,
    ensure_vocabulary,
    read_vocabulary,
    update_index,
)
from feedsift.search.standing import build_standing_searches, update_match_stats
from feedsift.sources.store import Commit, Store
from feedsift.sources.tables import read_table
from feedsift.streaming.intake import Arrivals, run_stream_to_store

_COUNTED_COLUMNS = ("article_id", "feed_name", "read_flag", "archived_flag")
_FEED_COUNT_COLUMNS = ("article_count", "unread_count")


def stream_feed_counts(
    spark: SparkSession, arrivals: Arrivals, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update ``feed_counts`` as articles are added, read, moved, archived and deleted.

    Each batch subtracts the old versions of changed articles from the counts and adds the new versions.
    """

    def update_counts(commit: Commit, changes_df: DataFrame) -> None:
        merge_result = merge_changes(
            commit, "counted_articles", "article_id", changes_df
        )
        retractions_df = negated(
            feed_counts(merge_result.removed()), _FEED_COUNT_COLUMNS
        )
        partial_counts = [
            store.read("feed_counts"),
            feed_counts(merge_result.added),
            retractions_df,
        ]
        commit.replace("feed_counts", merge_counts(partial_counts, _FEED_COUNT_COLUMNS))

    store = Store(spark, output_dir)
    if "feed_counts" not in store.tables():
        articles_df = read_table(spark, corpus_dir, "articles").select(
            *_COUNTED_COLUMNS
        )
        with store.commit() as initial_commit:
            initial_commit.replace(
                "feed_counts",
                feed_counts(initial_commit.replace("counted_articles", articles_df)),
            )
    df = arrivals.read(spark, "article_changes").select(
        "change_id", "changed_at", "change_kind", *_COUNTED_COLUMNS
    )
    run_stream_to_store(store, arrivals, df, update_counts)
    return store.read("feed_counts")


def stream_index(
    spark: SparkSession, arrivals: Arrivals, corpus_dir: str, index_dir: str
) -> DataFrame:
    """Apply streaming search document changes to a stored index and its vocabulary, and return the vocabulary."""
    store = Store(spark, index_dir)
    if "postings" not in store.tables():
        build_index(store, read_table(spark, corpus_dir, "search_docs", spread=True))
    ensure_vocabulary(store)
    run_stream_to_store(
        store, arrivals, arrivals.read(spark, "search_doc_changes"), update_index
    )
    return read_vocabulary(store)


def stream_watched_searches(
    spark: SparkSession, arrivals: Arrivals, request_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update ``tallies``, each standing search's match statistics for new or updated search documents."""
    standing_searches = build_standing_searches(
        read_table(spark, request_dir, "search_requests")
    )

    def update_stats(commit: Commit, changes_df: DataFrame) -> None:
        update_match_stats(commit, standing_searches, changes_df)

    store = Store(spark, output_dir)
    run_stream_to_store(
        store, arrivals, arrivals.read(spark, "search_doc_changes"), update_stats
    )
    return store.read("tallies")
