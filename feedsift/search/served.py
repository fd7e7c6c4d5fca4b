"""Query the serving tables, reading only the data each request needs."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, flatten

from feedsift.operators import listings
from feedsift.operators.changes import merge_counts
from feedsift.operators.listings import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_limit,
    newest_first,
)
from feedsift.operators.overview import TOTALS
from feedsift.plans.checkpoints import materialize_with_count
from feedsift.plans.joins import broadcast_if_small
from feedsift.plans.lookups import (
    ScanFilter,
    in_list_filter,
    lower_bound_filter,
    collect_distinct_if_small,
)
from feedsift.plans.ranking import NumberedRows, top_per_group
from feedsift.search import clauses, shelves
from feedsift.search.conditions import Condition
from feedsift.search.corpus import Corpus, aggregate_hits
from feedsift.search.horizons import LookbackWindow, search_with_expanding_lookback
from feedsift.search.index import IndexedText
from feedsift.search.matcher import Matcher, match_text_predicates
from feedsift.search.needs import SearchRequirement, collect_requirements
from feedsift.search.shelves import (
    BY_DATE,
    BY_LINK,
    BY_READING,
    FEED_TOTALS,
    TAG_BITMAPS,
)
from feedsift.search.slots import article_tags
from feedsift.sources.store import Snapshot

# Estimated size of one broadcast row: a search key, its limit and a slot.
_CANDIDATE_BYTES = 128


class ServedCorpus(Corpus):
    """A snapshot of the serving tables in :mod:`feedsift.search.shelves`. Results are identical to a full scan.

    Searches and listings return articles without ``html_zlib``; :meth:`whole_articles` adds it.
    """

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self.text = IndexedText(snapshot)

    @cached_property
    def articles(self) -> DataFrame:
        """All articles, including archived articles and HTML blobs."""
        return self.read_articles(None)

    def read_articles(self, scan_filter: ScanFilter | None) -> DataFrame:
        return self._snapshot.read("articles", scan_filter)

    def feed_totals(self) -> DataFrame:
        return merge_counts([self._snapshot.read(FEED_TOTALS)], TOTALS)

    def matches(
        self, condition: Condition, status: str | None = None, feed: str | None = None
    ) -> DataFrame:
        return self._part(
            [SearchRequirement.of_condition(condition)], self._horizons(BY_DATE)[-1]
        ).matches(condition, status, feed)

    def search(
        self,
        condition: Condition,
        status: str | None = None,
        feed: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        requirements = [
            SearchRequirement.of_condition(condition, validate_limit(limit))
        ]
        lookbacks = [
            lookback
            for lookback in self._horizons(BY_DATE)
            if self._is_promising(requirements, lookback)
        ]
        pages = (
            self._part(requirements, lookback).search(condition, status, feed, limit)
            for lookback in lookbacks
        )
        return _first_full_page(pages, validate_limit(limit))

    def recently_read(
        self,
        status: str | None = None,
        feed: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        # The read history has no unread articles, so expanding the lookback window would not find any.
        lookbacks = self._horizons(BY_READING)[: 1 if status == "unread" else None]
        pages = (
            listings.recently_read(
                self._since(BY_READING, lookback), status, feed, limit
            )
            for lookback in lookbacks
        )
        return _first_full_page(pages, validate_limit(limit))

    def newest_hits(self, searches: DataFrame, hit_column: Column | None) -> DataFrame:
        def search_window(
            pending: DataFrame, lookback: LookbackWindow
        ) -> DataFrame | None:
            requirements = collect_requirements(pending)
            if requirements is not None and not self._is_promising(
                requirements, lookback
            ):
                return None
            text = self.text.narrowed(requirements, lookback)
            articles = self._linked_to(text, lookback)
            tag_bitmaps = None
            if articles is None:
                articles = self._since(BY_DATE, lookback)
                tag_bitmaps = self._tag_bitmaps(pending, lookback)
            slots = NumberedRows(
                articles.select("slot", "search_id", article_tags()), lookback.count
            )
            matcher = Matcher(
                match_text_predicates(pending, text, slots), slots, tag_bitmaps
            )
            matcher.add_formulas(pending)

            candidates, count = materialize_with_count(
                matcher.first_of_each_run(pending, MAX_LIMIT)
            )
            hit = col("article_id") if hit_column is None else hit_column
            hits = articles.join(
                broadcast_if_small(candidates, count * _CANDIDATE_BYTES), "slot"
            )
            hits = hits.select(
                "search_key",
                "wanted",
                "published_epoch",
                "article_id",
                hit.alias("hit"),
            )
            ranked = top_per_group(
                hits, ["search_key"], newest_first(), MAX_LIMIT, "result_rank"
            )
            return aggregate_hits(ranked.filter("result_rank <= wanted"))

        return search_with_expanding_lookback(
            searches, self._horizons(BY_DATE), search_window
        )

    def latest_read(
        self, history_requests: DataFrame, hit_column: Column | None
    ) -> DataFrame:
        def search_window(pending: DataFrame, lookback: LookbackWindow) -> DataFrame:
            return Corpus(self._since(BY_READING, lookback), self.text).latest_read(
                pending, hit_column
            )

        return search_with_expanding_lookback(
            history_requests.filter(~col("status").eqNullSafe("unread")),
            self._horizons(BY_READING),
            search_window,
        )

    def _horizons(self, table_name: str) -> list[LookbackWindow]:
        return [
            LookbackWindow(*lookback) for lookback in self._snapshot.notes[table_name]
        ]

    def _is_promising(
        self, requirements: Sequence[SearchRequirement], lookback: LookbackWindow
    ) -> bool:
        """Return whether this is the last window, or any search's rarest terms are frequent enough to reach its limit."""
        return lookback.share == 1 or any(
            size * lookback.share >= requirement.wanted
            for requirement, (size, _) in zip(
                requirements, self.text.leads(requirements)
            )
        )

    def _part(
        self, requirements: Sequence[SearchRequirement], lookback: LookbackWindow
    ) -> Corpus:
        """Return a pruned corpus that yields exactly these searches' matches within the lookback window."""
        text = self.text.narrowed(requirements, lookback)
        linked_articles = self._linked_to(text, lookback)
        return Corpus(
            (
                self._since(BY_DATE, lookback)
                if linked_articles is None
                else linked_articles
            ).drop("slot"),
            text,
        )

    def _since(self, table_name: str, lookback: LookbackWindow) -> DataFrame:
        return self._snapshot.read(
            table_name, lower_bound_filter("day", lookback.day)
        ).drop("day")

    def _linked_to(
        self, text: IndexedText, lookback: LookbackWindow
    ) -> DataFrame | None:
        """Look up articles by candidate ``search_id``. Return None if the ids are unknown or a window scan is cheaper."""
        search_ids = text.reach.search_ids
        if (
            search_ids is None
            or len(search_ids) * shelves.LAYOUTS[BY_LINK].rows_per_page > lookback.count
        ):
            return None
        return (
            self._snapshot.read(BY_LINK, in_list_filter("search_id", search_ids))
            .filter(col("day") >= lookback.day)
            .drop("day")
        )

    def _tag_bitmaps(self, searches: DataFrame, lookback: LookbackWindow) -> DataFrame:
        predicates = searches.select(explode(flatten("clauses.all_of")).alias("test"))
        tags = collect_distinct_if_small(
            predicates.filter(~clauses.is_text_predicate(col("test")))
        )
        day_filter = lower_bound_filter("day", lookback.day)
        scan_filter = (
            day_filter
            if tags is None
            else in_list_filter("test", tags).within(day_filter)
        )
        return self._snapshot.read(TAG_BITMAPS, scan_filter).drop("day")


def _first_full_page(pages: Iterable[DataFrame], limit: int) -> DataFrame:
    """Return the first page with ``limit`` rows, or the last page if none is full."""
    for page in pages:
        page, count = materialize_with_count(page)
        if count == limit:
            break
    return page
