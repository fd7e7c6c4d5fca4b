"""Write the serving tables: a copy of the corpus optimized for selective reads and incremental updates.

============================  ==========================  ===========================================
Table                         Range-partitioned by        Limits reads to
============================  ==========================  ===========================================
``articles``                  ``article_id``              the requested blobs
``articles_by_date``          publication day             the newest articles, if enough match
``articles_by_link``          ``search_id``               the articles containing a rare term
``articles_by_reading``       read day                    the most recently read articles
``tag_bitmaps``               feed or status, then day    one bit per article for each filter
``feed_totals``                                           one row per feed for overviews
============================  ==========================  ===========================================

The three ``articles_by_*`` tables omit blobs. They also omit archived articles, which are never
listed. The full-text index is kept in the same store.

Each searchable article has a ``slot``, its position in the bitmaps. Slots are numbered newest first
within a sorted *run*. A full write creates the first run, and each refresh writes its changed
articles to a new run. Existing data is therefore never re-sorted, and the bits of stale slots need
not be cleared because no article references them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode

from feedsift.functions import bitmaps
from feedsift.operators import filters
from feedsift.operators.changes import (
    merge_counts,
    get_change_log_name,
    merge_changes,
    negated,
)
from feedsift.operators.listings import newest_first
from feedsift.operators.overview import TOTALS, feed_totals
from feedsift.plans.ranking import with_row_number
from feedsift.plans.shuffles import estimate_narrow_row_count
from feedsift.plans.threads import run_all
from feedsift.search import index
from feedsift.search.horizons import day_number, build_lookback_windows
from feedsift.search.matcher import RUN_SLOTS
from feedsift.search.slots import filter_tags, filter_searchable
from feedsift.sources.layouts import RangeLayout
from feedsift.sources.store import Commit, Snapshot
from feedsift.sources.tables import LAYOUTS as TABLE_LAYOUTS

BY_DATE = "articles_by_date"
BY_LINK = "articles_by_link"
BY_READING = "articles_by_reading"
TAG_BITMAPS = "tag_bitmaps"
FEED_TOTALS = "feed_totals"

LAYOUTS = {
    BY_DATE: RangeLayout(
        ["day"], rows_per_file=262_144, rows_per_group=8_192, spread_by=["slot"]
    ),
    BY_LINK: RangeLayout(
        ["search_id"],
        rows_per_file=262_144,
        rows_per_group=1_024,
        spread_by=["slot"],
        bloom_values=1_024,
    ),
    BY_READING: RangeLayout(
        ["day"], rows_per_file=262_144, rows_per_group=8_192, spread_by=["article_id"]
    ),
    TAG_BITMAPS: RangeLayout(
        ["test", "day"],
        rows_per_file=1_048_576,
        rows_per_group=8_192,
        spread_by=["block"],
    ),
}


def has_current_serving_tables(snapshot: Snapshot) -> bool:
    """Return whether the serving tables exist and no other job has modified ``articles`` since they were written."""
    return (
        BY_DATE in snapshot
        and snapshot.commits(BY_DATE)[-1] == snapshot.commits("articles")[-1]
    )


def store_corpus(commit: Commit, articles: DataFrame, docs: DataFrame) -> None:
    """Write the serving tables, overwriting any existing ones.

    Logs of applied changes are preserved, so rewriting a served corpus from its own rows compacts
    its runs into one and leaves it ready for the next refresh.
    """
    stored = commit.replace(
        "articles",
        articles,
        layout=TABLE_LAYOUTS["articles"],
        expected_rows=estimate_narrow_row_count(articles),
    )
    stored = stored.drop("html_zlib")

    def overwrite_table(table_name: str, df: DataFrame) -> DataFrame:
        return commit.replace(table_name, df, layout=LAYOUTS[table_name])

    def write_search_tables() -> None:
        by_date = overwrite_table(BY_DATE, _with_slots(stored, 0))
        commit.notes[BY_DATE] = build_lookback_windows(by_date)
        overwrite_table(BY_LINK, by_date)
        overwrite_table(TAG_BITMAPS, _tag_bitmaps(by_date))

    def write_history_and_totals() -> None:
        commit.notes[BY_READING] = build_lookback_windows(
            overwrite_table(BY_READING, _build_read_history(stored))
        )
        commit.replace(FEED_TOTALS, feed_totals(filters.live(stored)))

    def write_index() -> None:
        index.write_index(commit, docs, _latest_day_per_doc(stored))

    run_all(
        commit.store.spark, write_index, write_search_tables, write_history_and_totals
    )


def refresh_corpus(
    commit: Commit, article_changes: DataFrame, doc_changes: DataFrame
) -> None:
    """Merge both change logs into the serving tables. I/O is proportional to the size of the changes."""
    merged = merge_changes(commit, "articles", "article_id", article_changes)
    added = merged.added.drop("html_zlib")
    key_count = merged.key_count

    def upsert_table(table_name: str, df: DataFrame) -> DataFrame:
        return commit.upsert(
            table_name, df, ["article_id"], get_change_log_name("articles"), key_count
        )

    def update_search_tables() -> None:
        by_date = upsert_table(
            BY_DATE,
            _with_slots(
                added, len(commit.store.snapshot().commits(BY_DATE)), key_count
            ),
        )
        upsert_table(BY_LINK, by_date)
        commit.append(TAG_BITMAPS, _tag_bitmaps(by_date), key_count)

    def update_feed_totals() -> None:
        deltas = [feed_totals(added), negated(feed_totals(merged.removed()), TOTALS)]
        commit.append(FEED_TOTALS, merge_counts(deltas, TOTALS))

    run_all(
        commit.store.spark,
        lambda: index.update_index(commit, doc_changes, _latest_day_per_doc(added)),
        update_search_tables,
        lambda: upsert_table(BY_READING, _build_read_history(added)),
        update_feed_totals,
    )


def _with_slots(
    articles: DataFrame, run_index: int, max_rows: int | None = None
) -> DataFrame:
    numbered = with_row_number(
        filter_searchable(articles), newest_first(), "slot", max_rows
    )
    return numbered.withColumns(
        {
            "slot": col("slot") + run_index * RUN_SLOTS,
            "day": day_number("published_epoch"),
        }
    )


def _build_read_history(articles: DataFrame) -> DataFrame:
    return filters.in_history(filters.live(articles)).withColumn(
        "day", day_number("read_epoch")
    )


def _tag_bitmaps(by_date: DataFrame) -> DataFrame:
    tagged = by_date.select(
        "slot", "day", explode(array_compact(array(*filter_tags()))).alias("test")
    )
    by_bitmap = tagged.groupBy("test", bitmaps.block_index("slot").alias("block"))
    return by_bitmap.agg(
        bitmaps.bitmap_agg("slot").alias("bits"), F.max("day").alias("day")
    )


def _latest_day_per_doc(articles: DataFrame) -> DataFrame:
    """Return the latest publication ``day`` among the searchable articles linked to each document."""
    return (
        filter_searchable(articles)
        .groupBy("search_id")
        .agg(F.max(day_number("published_epoch")).alias("day"))
    )
