"""Standing searches: incrementally count the new or updated documents that match each search.

State consists of every document version seen and one aggregate per search, so it grows with changes
plus searches rather than their product. When a document is updated, its earlier versions are
re-evaluated to distinguish first-time matches from those already counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, lit, struct, when

from feedsift.functions import bitmaps
from feedsift.plans.checkpoints import materialize
from feedsift.plans.joins import salted_join, prepare_for_skew_join
from feedsift.plans.ranking import NumberedRows, number_rows
from feedsift.search import clauses
from feedsift.search.batch import structured_requests
from feedsift.search.matcher import Matcher, search_key, match_text_predicates
from feedsift.search.text import ScannedText
from feedsift.sources.store import Commit
from feedsift.sources.tables import SEARCH_FIELDS

# Documents with more versions than this get dedicated bitmaps.
LARGE_BATCH_VERSIONS = bitmaps.BLOCK_SIZE
_LAYERS = 1 << 21


def build_standing_searches(search_requests: DataFrame) -> DataFrame:
    """Return search-mode requests with the feed filter added to their clauses. Status and limit are ignored."""
    clauses_with_feed = clauses.add_required_tags(
        col("clauses"), clauses.feed_tag(col("feed"))
    ).alias("clauses")
    requests = structured_requests(search_requests).filter(
        col("search_mode") == "search"
    )
    return materialize(
        requests.select("request_id", clauses_with_feed).withColumn(
            "search_key", search_key(col("clauses"))
        )
    )


def update_match_stats(
    commit: Commit, standing_searches: DataFrame, changes: DataFrame
) -> None:
    """Evaluate every upserted version in ``changes`` and update each search's match count and latest match."""
    versions, version_count = number_rows(
        _with_earlier_versions(commit, changes), ["search_id", "change_id"], "version"
    )
    searches = standing_searches.select("search_key", "clauses").distinct()
    version_docs = versions.withColumnsRenamed(
        {"search_id": "row_id", "version": "search_id"}
    )
    version_docs = version_docs.withColumn(
        "tags", array(clauses.feed_tag(col("feed_name")))
    )
    predicate_matches = materialize(
        match_text_predicates(searches, ScannedText(version_docs)).distinct()
    )

    partial_stats = _latest_matches(
        searches, predicate_matches, version_docs
    ).unionByName(
        _count_newly_matched_rows(
            searches, predicate_matches, NumberedRows(version_docs, version_count)
        ),
        allowMissingColumns=True,
    )
    if "search_tallies" in commit.store.tables():
        partial_stats = partial_stats.unionByName(commit.store.read("search_tallies"))
    aggregations = F.max("latest").alias("latest"), F.sum("match_count").alias(
        "match_count"
    )
    totals = commit.replace(
        "search_tallies", partial_stats.groupBy("search_key").agg(*aggregations)
    )

    joined = salted_join(
        standing_searches, totals, "search_key", "left", spread_by="request_id"
    )
    request_stats = joined.select(
        "request_id", "match_count", col("latest.row_id").alias("latest_search_id")
    )
    commit.replace("tallies", request_stats.fillna({"match_count": 0}))


def _with_earlier_versions(commit: Commit, changes: DataFrame) -> DataFrame:
    """Store the upserts in ``changes`` and return them with their documents' earlier versions, flagged as ``seen``."""
    upserts = changes.filter(col("change_kind") == "upsert").dropDuplicates(
        ["change_id"]
    )
    new_versions = commit.append(
        "versions",
        upserts.select("search_id", "change_id", "changed_at", *SEARCH_FIELDS),
    )
    versions = new_versions.withColumn("seen", lit(False))
    if "versions" not in commit.store.tables():
        return versions
    earlier_versions = commit.store.read("versions").join(
        prepare_for_skew_join(new_versions.select("search_id").distinct()), "search_id"
    )
    return versions.unionByName(earlier_versions.withColumn("seen", lit(True)))


def _latest_matches(
    searches: DataFrame, predicate_matches: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each search's ``latest`` match among the new versions."""
    latest = struct("changed_at", "change_id", "row_id").alias("latest")
    new_versions = versions.filter("not seen").select("search_id", "tags", latest)
    slots = number_rows(new_versions, [desc("latest")], "slot")
    first_matches = Matcher(predicate_matches, slots).first_matches(
        searches.withColumn("wanted", lit(1)), 1
    )
    return first_matches.join(slots.rows, "slot").select("search_key", "latest")


def _count_newly_matched_rows(
    searches: DataFrame, predicate_matches: DataFrame, versions: NumberedRows
) -> DataFrame:
    """Return each search's ``match_count`` of documents that match in a new version but in no earlier one.

    Documents are grouped into cohorts the size of a bitmap block. All versions of a document use the same
    bit in different layers of its cohort, so ORing the layers gives one bit per matching document. A document
    with more than ``LARGE_BATCH_VERSIONS`` versions gets its own odd-numbered cohort and counts once if any bit is set.
    """
    version_counts = versions.rows.groupBy("row_id").agg(
        F.min("search_id").alias("first"), count("*").alias("versions")
    )
    ranked_docs = number_rows(
        version_counts, [desc("versions"), "row_id"], "place"
    ).rows
    block_size = bitmaps.BLOCK_SIZE
    slots = (
        versions.rows.join(ranked_docs, "row_id")
        .selectExpr(
            "*",
            f"versions > {LARGE_BATCH_VERSIONS} as is_alone",
            "search_id - first as age",
        )
        .selectExpr(
            "*", f"if(is_alone, 2 * place + 1, 2 * (place div {block_size})) as cohort"
        )
        .selectExpr(
            "*",
            f"if(is_alone, age, age * {block_size} + place % {block_size}) as within",
        )
        .selectExpr(
            "search_id",
            "tags",
            f"(2 * cohort + int(seen)) * {_LAYERS * block_size} + within as slot",
        )
    )
    is_new_version = f"block div {_LAYERS} % 2 = 0"
    current_count = bitmaps.size("now")
    previous_count = bitmaps.size("before")
    new_match_count = when(
        col("cohort") % 2 == 0, current_count - previous_count
    ).otherwise((previous_count == 0).cast("int"))
    return (
        Matcher(predicate_matches, NumberedRows(slots, versions.total))
        .matches(searches)
        .groupBy("search_key", expr(f"block div {2 * _LAYERS} as cohort"))
        .agg(
            bitmaps.union("bits").alias("now"),
            bitmaps.union("bits", skip=is_new_version).alias("before"),
        )
        .groupBy("search_key")
        .agg(F.sum(new_match_count).alias("match_count"))
    )
