"""The article corpus and its search, listing and lookup operations."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
)

from feedsift.functions.arrays import constant, expand_struct
from feedsift.operators import filters, listings, overview
from feedsift.operators.listings import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_limit,
    latest_read_first,
    newest_first,
)
from feedsift.plans.checkpoints import materialize_with_metrics
from feedsift.plans.lookups import ScanFilter, in_list_filter
from feedsift.plans.ranking import number_rows, top, top_per_group
from feedsift.search import clauses, shelves
from feedsift.search.conditions import Condition
from feedsift.search.index import IndexedText
from feedsift.search.matcher import Matcher, match_text_predicates
from feedsift.search.slots import article_tags, filter_searchable, status_tags
from feedsift.search.snippets import snippet
from feedsift.search.text import ScannedText, SearchableText
from feedsift.sources.store import Store
from feedsift.sources.tables import read_table


class Corpus:
    """Articles and their searchable text, joined on ``search_id``.

    An article without a search document never matches; articles that share a document all match with it.
    Archived articles are excluded from search results.
    """

    def __init__(
        self, articles: DataFrame, text: SearchableText | Callable[[], SearchableText]
    ):
        self.articles, self._text = articles, text

    @cached_property
    def text(self) -> SearchableText:
        """The searchable text. May be loaded lazily, since listings and fetches do not need it."""
        return self._text() if callable(self._text) else self._text

    @staticmethod
    def open(
        spark: SparkSession, folder: str, index_folder: str | None = None
    ) -> "Corpus":
        """Open the current snapshot of the corpus in ``folder``, using the index in ``index_folder`` if given.

        A served corpus has its own index and reads only the data each request needs.
        """
        from feedsift.search.served import ServedCorpus

        if index_folder:
            return Corpus(
                read_table(spark, folder, "articles"),
                IndexedText(Store(spark, index_folder).snapshot()),
            )
        if shelves.has_current_serving_tables(
            snapshot := Store(spark, folder).snapshot()
        ):
            return ServedCorpus(snapshot)
        articles = read_table(spark, folder, "articles")
        return Corpus(
            articles,
            lambda: ScannedText(read_table(spark, folder, "search_docs", spread=True)),
        )

    def read_articles(self, scan_filter: ScanFilter | None) -> DataFrame:
        """Return the articles, applying ``scan_filter`` if given."""
        return (
            self.articles.filter(scan_filter.condition)
            if scan_filter
            else self.articles
        )

    def feed_totals(self) -> DataFrame:
        """Return the per-feed counts used for the feed list and statistics."""
        return overview.feed_totals(filters.live(self.articles))

    def recently_read(
        self,
        status: str | None = None,
        feed: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return the articles most recently marked read, with a 1-based ``result_rank``."""
        return listings.recently_read(self.articles, status, feed, limit)

    def searchable(self) -> DataFrame:
        """Return the non-archived articles that have a search document."""
        return filters.live(self.articles).join(
            self.text.docs, "search_id", "left_semi"
        )

    def matches(
        self, condition: Condition, status: str | None = None, feed: str | None = None
    ) -> DataFrame:
        """Return all articles matching ``condition`` and the filters, unordered."""
        eligible = filters.in_feed(
            filters.with_status(filters.live(self.articles), status), feed
        )
        return eligible.join(
            self.text.matching(condition), "search_id", "left_semi"
        ).select(*self.articles.columns)

    def labelled_matches(self, conditions: Mapping[str, Condition]) -> DataFrame:
        """Return one row per article and matching condition, with that condition's ``label``."""
        return filters.live(self.articles).join(
            self.text.labelled(conditions), "search_id"
        )

    def search(
        self,
        condition: Condition,
        status: str | None = None,
        feed: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return the newest matching articles, with a 1-based ``result_rank``."""
        return top(
            self.matches(condition, status, feed),
            newest_first(),
            validate_limit(limit),
            "result_rank",
        )

    def search_each_feed(
        self, condition: Condition, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the newest matching articles per named feed, ranked from 1 within each feed."""
        matches = filters.with_named_feed(self.matches(condition))
        return top_per_group(
            matches, ["feed_name"], newest_first(), validate_limit(limit), "result_rank"
        )

    def with_snippets(self, page: DataFrame, condition: Condition) -> DataFrame:
        """Add ``matched_text`` to a :meth:`search` result. Its limit bounds the ID list pushed down to the scan."""
        page, (search_ids,) = materialize_with_metrics(
            page.drop("html_zlib"), collect_set("search_id")
        )
        bodies = self.text.read_docs(in_list_filter("search_id", search_ids)).select(
            "search_id", "body"
        )
        excerpt = snippet(condition)["matched_text"].alias("matched_text")
        return bodies.join(broadcast(page), "search_id").select(*page.columns, excerpt)

    def whole_articles(self, page: DataFrame) -> DataFrame:
        """Fetch the full articles for a :meth:`search` result by ID, so that only their blobs are read."""
        rank_by_id = dict(page.select("article_id", "result_rank").collect())
        articles = self.read_articles(in_list_filter("article_id", rank_by_id))
        return articles.withColumn(
            "result_rank", constant(rank_by_id, "map<string, int>")[col("article_id")]
        )

    def snippets(self, condition: Condition) -> DataFrame:
        """Return all matching articles with the :func:`snippet` columns, computed once per search document."""
        excerpts = self.text.matching_docs(condition).select(
            "search_id", expand_struct(snippet(condition))
        )
        return filters.live(self.articles).join(excerpts, "search_id")

    def newest_hits(self, searches: DataFrame, hit_expr: Column | None) -> DataFrame:
        """Return ``search_key, hits`` for the distinct searches that match, with at least ``wanted`` hits if available.

        Each hit is the value of ``hit_expr``, an expression over article columns, or the article ID if it is None.
        """
        # Slots are numbered newest first, so a search's hits are its lowest matching slots.
        tagged = filter_searchable(self.articles).select(
            "article_id", "search_id", "published_epoch", article_tags()
        )
        slots = number_rows(tagged, newest_first(), "slot")
        matcher = Matcher(match_text_predicates(searches, self.text, slots), slots)
        matcher.add_formulas(searches)
        top_matches = matcher.first_matches(searches, MAX_LIMIT).join(
            slots.rows, "slot"
        )
        return self._shown(top_matches, hit_expr)

    def latest_read(
        self, history_requests: DataFrame, hit_expr: Column | None
    ) -> DataFrame:
        """Like :meth:`newest_hits`, but for distinct reading history requests with a ``status`` and ``feed``."""
        join_keys = ["status_tag", "feed_tag"]
        tags = clauses.status_tag(col("status")), clauses.feed_tag(col("feed"))
        request_tags = (
            history_requests.select("search_key", *tags)
            .toDF("search_key", *join_keys)
            .fillna("")
        )
        tagged_history = (
            filters.in_history(filters.live(self.articles))
            .withColumn("status_tag", explode(array(lit(""), *status_tags())))
            .withColumn(
                "feed_tag", explode(array(lit(""), clauses.feed_tag(col("feed_name"))))
            )
            .select(*join_keys, "read_epoch", "article_id")
        )
        latest_reads = top_per_group(
            tagged_history, join_keys, latest_read_first(), MAX_LIMIT, "result_rank"
        )
        return self._shown(latest_reads.join(request_tags, join_keys), hit_expr)

    def _shown(self, ranked: DataFrame, hit_expr: Column | None) -> DataFrame:
        ranked = ranked.select("search_key", "result_rank", "article_id")
        if hit_expr is None:
            return aggregate_hits(ranked.withColumnRenamed("article_id", "hit"))
        return aggregate_hits(
            ranked.join(
                self.articles.select("article_id", hit_expr.alias("hit")), "article_id"
            )
        )


def aggregate_hits(ranked: DataFrame) -> DataFrame:
    """Collect each search's ``hit`` values into a ``hits`` array sorted by ``result_rank``."""
    sorted_hits = sort_array(collect_list(struct("result_rank", "hit")))["hit"]
    return ranked.groupBy("search_key").agg(sorted_hits.alias("hits"))
