"""Build, update and query the positional full-text index.

Postings are range-partitioned by term, so a rare term fits in one file. A common term spans many
files, sorted by *block*. A block contains up to 1,024 adjacent search ids whose latest articles were
published on the same day. The directory of file ranges and Parquet's page statistics then enable
data skipping: a common term is read only for the most recent days, or only in the blocks that
contain a rarer term from the same search.
"""

from collections.abc import Iterable, Mapping, Sequence, Set
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    sum_distinct,
    when,
)

from feedsift.functions.arrays import bind_once, evaluate_once, constant, expand_struct
from feedsift.operators.changes import (
    merge_counts,
    get_change_log_name,
    merge_changes,
    negated,
)
from feedsift.plans import lookups
from feedsift.plans.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    to_single_partition_if_small,
)
from feedsift.plans.grouping import explode_grouped
from feedsift.plans.joins import broadcast_if_small, prepare_for_skew_join
from feedsift.plans.lookups import (
    ScanFilter,
    KeyRanges,
    in_list_filter,
    lower_bound_filter,
    collect_distinct_if_small,
    value_runs_filter,
)
from feedsift.plans.shuffles import to_narrow_row_count, repartition_by_hash
from feedsift.search import formulas, grams
from feedsift.search.conditions import PREFIX_WILDCARD, Condition
from feedsift.search.grams import token_prefixes
from feedsift.search.horizons import LAST_DAY, UNDATED, LookbackWindow
from feedsift.search.needs import (
    SearchRequirement,
    collect_requirements,
    get_required_words,
)
from feedsift.search.positions import positions_from_postings, matches_proximity
from feedsift.search.text import (
    DataFrameTransform,
    SearchableText,
    all_tokens,
    field_tokens,
)
from feedsift.sources.layouts import RangeLayout
from feedsift.sources.store import Commit, Snapshot, Store
from feedsift.sources.tables import LAYOUTS as TABLE_LAYOUTS
from feedsift.sources.tables import SEARCH_FIELDS

LAYOUTS = {
    "postings": RangeLayout(
        ["term", "block"],
        rows_per_file=4_194_304,
        rows_per_group=16_384,
        bloom_values=512,
    ),
    "term_sizes": RangeLayout(
        ["term"], rows_per_file=2_097_152, rows_per_group=8_192, bloom_values=2_048
    ),
}
# A search's rarest terms are used for pruning if they occur in at most one in this many documents.
RARE_TERM_RATIO = 16

_ID_BITS, _BLOCKS_PER_DAY = 10, 2**40
_BYTES_PER_POSTING = 6
_COUNT_COLUMNS = ("doc_count", "occurrence_count")
# Store metadata key for the approximate document count, so lookups can get it without opening a file.
_ROW_COUNT_KEY = "search_rows"
_MAX_UNICODE_CHAR = chr(0x10FFFF)


def postings(docs: DataFrame) -> DataFrame:
    """Return one row per term, document and field, with sorted zero-based ``positions`` and the document's ``block``."""
    block = col("day") * _BLOCKS_PER_DAY + pmod(
        shiftright("search_id", _ID_BITS), lit(_BLOCKS_PER_DAY)
    )
    fields = field_tokens(docs.withColumn("block", block), "search_id", "block")
    grouped = explode_grouped(fields, col("tokens"), "search_id", "block", "field")
    return grouped.selectExpr(
        "value as term",
        "search_id",
        "field",
        "size(indices) as term_count",
        "indices as positions",
        "block",
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the document count and total occurrence count for each term."""

    def build_token_struct(tokens: Column) -> Column:
        return struct(array_distinct(tokens).alias("held"), tokens.alias("bag"))

    is_distinct_entry = col("index") < size("held")
    return (
        docs.select(expand_struct(bind_once(all_tokens(), build_token_struct)))
        .select("held", posexplode(concat("held", "bag")).alias("index", "term"))
        .groupBy("term")
        .agg(
            count_if(is_distinct_entry).alias("doc_count"),
            count_if(~is_distinct_entry).alias("occurrence_count"),
        )
    )


def build_index(store: Store, docs: DataFrame) -> None:
    """Write the documents and their postings, replacing any existing index in ``store``."""
    with store.commit() as commit:
        commit.forget("vocabulary")
        commit.forget(get_change_log_name("search_docs"))
        write_index(commit, docs)


def write_index(commit: Commit, docs: DataFrame, days: DataFrame | None = None) -> None:
    """Write the documents, their postings and the posting count for each term.

    ``days`` maps each ``search_id`` to the ``day`` of its latest article. If omitted, all documents are treated as new.
    """
    if days is None:
        dated_docs = _with_last_day(docs)
    else:
        days, count = materialize_with_count(days)
        dated_docs = docs.join(
            broadcast_if_small(days, 64 * count), "search_id", "left"
        ).fillna({"day": UNDATED})
    count, text_bytes = _text_size(docs)
    narrow_row_count = to_narrow_row_count(count, text_bytes)
    stored_docs = commit.replace(
        "search_docs",
        dated_docs,
        layout=TABLE_LAYOUTS["search_docs"],
        expected_rows=narrow_row_count,
    )
    # Postings are computed twice (first to find the range boundaries), so keep the join out of their lineage.
    postings_df = postings(dated_docs if days is None else stored_docs)
    layout = LAYOUTS["postings"]
    expected_rows = text_bytes // _BYTES_PER_POSTING
    # Sorting with several tasks is faster even when the index fits in one file.
    expected_rows = expected_rows if expected_rows > layout.rows_per_file else None
    stored_postings = commit.replace(
        "postings", postings_df, layout=layout, expected_rows=expected_rows
    )
    commit.replace(
        "term_sizes",
        _count_postings_by_term(stored_postings),
        layout=LAYOUTS["term_sizes"],
    )
    commit.notes[_ROW_COUNT_KEY] = count


def ensure_vocabulary(store: Store) -> None:
    """Create the index's vocabulary table if it is missing. Subsequent updates maintain it."""
    if "vocabulary" not in store.tables():
        store.publish("vocabulary", term_counts(store.read("search_docs")))


def update_index(
    commit: Commit, changes: DataFrame, days: DataFrame | None = None
) -> None:
    """Merge document changes into a stored index, tokenizing and writing only the changed documents.

    Changed documents are treated as new. Documents whose day in ``days`` is later than their indexed
    day are also reindexed as new, because searches over recent days would otherwise miss them.
    """
    stale_docs = None if days is None else _find_docs_to_reindex(commit.store, days)
    merged = merge_changes(
        commit, "search_docs", "search_id", _with_last_day(changes), stale_docs
    )
    expected_rows = _text_size(merged.added)[1] // _BYTES_PER_POSTING
    new_postings = commit.upsert(
        "postings",
        postings(merged.added),
        ["search_id"],
        get_change_log_name("search_docs"),
        expected_rows,
    )
    commit.append(
        "term_sizes",
        _count_postings_by_term(
            to_single_partition_if_small(new_postings, merged.key_count)
        ),
        expected_rows,
    )
    commit.notes[_ROW_COUNT_KEY] = (
        commit.notes.get(_ROW_COUNT_KEY, 0) + merged.key_count
    )
    if "vocabulary" in commit.store.tables():
        decrements = negated(term_counts(merged.removed()), _COUNT_COLUMNS)
        commit.append(
            "vocabulary",
            merge_counts([term_counts(merged.added), decrements], _COUNT_COLUMNS),
        )


def read_vocabulary(store: Store) -> DataFrame:
    """Return the current term counts. The index must have a vocabulary table."""
    return merge_counts([store.read("vocabulary")], _COUNT_COLUMNS)


class PostingsScope(NamedTuple):
    """The postings required by a set of searches: those for their terms from ``first_day`` onward.

    If the terms are known, ``sizes`` maps each to its approximate posting count. Terms in ``followers``
    only need to be read in ``blocks``. If known, ``search_ids`` lists the only documents that can
    match. ``share`` is the approximate fraction of all documents in the date range.
    """

    first_day: int = UNDATED
    sizes: Mapping[str, int] | None = None
    followers: Set[str] = frozenset()
    blocks: Set[int] = frozenset()
    search_ids: Set[int] | None = None
    share: float = 1.0


class IndexedText(SearchableText):
    """Searchable documents backed by a snapshot of a stored index.

    Matching reads only the postings; the text itself is needed only for excerpts. If a ``scope`` is
    given, results are correct only for the searches it was computed for.
    """

    def __init__(self, snapshot: Snapshot, scope: PostingsScope | None = None):
        self._snapshot, self.reach = snapshot, scope
        self._sizes: dict[str, int] = {}

    @cached_property
    def docs(self) -> DataFrame:
        """The indexed documents."""
        return self.read_docs(None)

    def read_docs(self, scan_filter: ScanFilter | None) -> DataFrame:
        return self._snapshot.read("search_docs", scan_filter).drop("day")

    def for_searches(self, searches: DataFrame) -> "IndexedText":
        return self if self.reach else self.narrowed(collect_requirements(searches))

    def leads(
        self, requirements: Sequence[SearchRequirement]
    ) -> list[tuple[int, set[str]]]:
        """Return ``(approximate posting count, terms)`` for the lead (rarest) terms of each requirement."""
        posting_counts = self._sizes_of(get_required_words(requirements))
        lead_term_sets = [
            requirement.leads(posting_counts) for requirement in requirements
        ]
        return [
            (sum(map(posting_counts.get, terms)), terms) for terms in lead_term_sets
        ]

    def narrowed(
        self,
        requirements: Sequence[SearchRequirement] | None,
        lookback: LookbackWindow = LookbackWindow(),
    ) -> "IndexedText":
        """Restrict the index to ``requirements`` and a lookback window. Pass None to support any search."""
        if requirements is None:
            return IndexedText(
                self._snapshot, PostingsScope(lookback.day, share=lookback.share)
            )
        rare_lead_terms = set()
        unselective_requirements = []
        key_budget = lookups.MAX_PUSHDOWN_KEYS / 2
        for (count, lead_terms), requirement in sorted(
            zip(self.leads(requirements), requirements), key=lambda pair: pair[0][0]
        ):
            key_budget -= count * lookback.share
            if key_budget >= 0 and count * RARE_TERM_RATIO <= self._snapshot.notes.get(
                _ROW_COUNT_KEY, 0
            ):
                rare_lead_terms |= lead_terms
            else:
                unselective_requirements.append(requirement)
        scope = PostingsScope(
            lookback.day,
            self._sizes_of(get_required_words(requirements)),
            share=lookback.share,
        )
        pruning_threshold = 4 * LAYOUTS["postings"].rows_per_page
        frequent_terms = {
            term
            for term, count in scope.sizes.items()
            if count * lookback.share > pruning_threshold
        }
        prunable_terms = (
            frequent_terms
            - rare_lead_terms
            - get_required_words(unselective_requirements)
        )
        if prunable_terms or not unselective_requirements:
            lead_postings = self._snapshot.read(
                "postings",
                _build_term_selection(rare_lead_terms).within(_since(lookback.day)),
            )
            if (
                candidates := collect_distinct_if_small(
                    lead_postings.select(struct("block", "search_id").alias("place"))
                )
            ) is not None:
                blocks = {row.block for row in candidates}
                ids = {row.search_id for row in candidates}
                scope = scope._replace(
                    followers=prunable_terms,
                    blocks=blocks,
                    search_ids=None if unselective_requirements else ids,
                )
        return IndexedText(self._snapshot, scope)

    def labelled(self, conditions: Mapping[str, Condition]) -> DataFrame:
        if not self.reach:
            return self.narrowed(
                list(map(SearchRequirement.of_condition, conditions.values()))
            ).labelled(conditions)
        leaves, programs = formulas.compile_conditions(conditions.values())
        # If every leaf is a single word, only its first position in each field is needed.
        positions = (
            col("positions")
            if any(len(leaf.words) > 1 for leaf in leaves)
            else F.slice("positions", 1, 1)
        )

        def matches_leaf(probe: Column) -> Column:
            leaf = probe["leaf"]

            def matches_field(field: Column) -> Column:
                get_positions = positions_from_postings(
                    F.filter("found", lambda posting: posting["field"] == field)
                )
                return matches_proximity(
                    leaf["phrases"], leaf["distance"], leaf["initial"], get_positions
                )

            may_match = exists(
                "found", lambda posting: posting["term"].startswith(probe["stem"])
            )
            return may_match & exists(
                array_intersect(leaf["fields"], "found.field"), matches_field
            )

        postings_df = self._postings_of(
            {word for leaf in leaves for word in leaf.words}
        )
        postings_by_doc = (
            self._snapshot.still_current("postings", postings_df)
            .repartition("search_id")
            .groupBy("search_id")
            .agg(
                collect_list(
                    struct("field", "term", positions.alias("positions"))
                ).alias("found")
            )
        )
        probes = [
            {
                "leaf": vars(leaf),
                "stem": max(leaf.words, key=len).removesuffix(PREFIX_WILDCARD),
            }
            for leaf in leaves
        ]
        flags = F.transform(
            constant(
                probes, f"array<struct<leaf: {formulas.LEAF_TYPE}, stem: string>>"
            ),
            matches_leaf,
        )
        labels = formulas.labels_from_flags(dict(zip(conditions, programs)), flags)
        return prepare_for_skew_join(
            postings_by_doc.select("search_id", explode(labels).alias("label"))
        )

    def passes(
        self, leaves: DataFrame, transform: DataFrameTransform | None = None
    ) -> DataFrame:
        """Reconstruct each field from the postings of the leaves' terms, then evaluate the leaves as a scan would.

        Each posting is shuffled once, however many leaves use its term. Superseded text is filtered out
        afterward, because a join with many superseded ids would shuffle and sort the postings again.
        """
        leaves = materialize(leaves)
        query_terms = leaves.select(explode("words").alias("term"))
        posting_counts = self.reach and self.reach.sizes
        if (
            posting_counts is None
            and (collected_terms := collect_distinct_if_small(query_terms)) is not None
        ):
            posting_counts = self._sizes_of(set(collected_terms))
        if posting_counts is None:
            postings_df, count = self._postings_for(query_terms)
        else:
            postings_df = self._postings_of(posting_counts.keys())
            count = sum(posting_counts.values())
        fields = _reconstruct_fields(
            postings_df, int(count * (self.reach or PostingsScope()).share)
        )
        fields = self._snapshot.still_current("postings", fields)
        fields = transform(fields) if transform else fields
        return grams.passes(
            leaves,
            fields.select("*", evaluate_once(split("spaced", " "), "tokens")).drop(
                "spaced"
            ),
        )

    def _sizes_of(self, terms: Set[str]) -> dict[str, int]:
        """Return the approximate posting count for each term or prefix."""
        if uncached_terms := set(terms) - self._sizes.keys():
            term_sizes = _explode_matching_terms(
                self._snapshot.read(
                    "term_sizes", _build_term_selection(uncached_terms)
                ),
                uncached_terms,
            )
            self._sizes |= dict.fromkeys(uncached_terms, 0) | dict(
                term_sizes.groupBy("term").sum("postings").collect()
            )
        return {term: self._sizes[term] for term in terms}

    def _postings_for(self, query_terms: DataFrame) -> tuple[DataFrame, int]:
        """Return the distinct postings for a large table of terms and prefixes, and their approximate index-wide count."""
        prefix_length = when(col("term").endswith(PREFIX_WILDCARD), length("term") - 1)
        size_bytes = expr("coalesce(sum(octet_length(term) + 50), 0)")
        query_terms, (query_bytes, prefix_lengths) = materialize_with_metrics(
            query_terms.distinct(), size_bytes, collect_set(prefix_length)
        )
        term_sizes = self._snapshot.read("term_sizes").withColumn(
            "stored_term", col("term")
        )
        matched = _with_prefixes(term_sizes, prefix_lengths).join(
            broadcast_if_small(query_terms, query_bytes), "term", "left_semi"
        )
        terms = matched.groupBy(col("stored_term").alias("term")).agg(
            sum_distinct("postings").alias("postings")
        )
        terms, (term_bytes, count) = materialize_with_metrics(
            terms, size_bytes, F.sum("postings")
        )
        term_keys = broadcast_if_small(terms.select("term"), term_bytes)
        return self._postings_of(None).join(term_keys, "term", "left_semi"), count or 0

    def _postings_of(self, terms: Set[str] | None) -> DataFrame:
        """Read in-scope postings, including superseded ones, for the given terms and prefixes (all terms if None)."""
        scope = self.reach or PostingsScope()
        scan_filter = _since(scope.first_day)
        if terms is not None:
            block_pruned_filter = _build_term_selection(terms & scope.followers).within(
                value_runs_filter("block", scope.blocks)
            )
            scan_filter = (
                _build_term_selection(terms - scope.followers).within(scan_filter)
                | block_pruned_filter
            )
        return self._snapshot.written("postings", scan_filter).select(
            "term", "search_id", "field", "positions", "commit"
        )


def _reconstruct_fields(postings_df: DataFrame, expected_rows: int) -> DataFrame:
    """Rebuild field text from postings as ``search_id, field, commit, spaced``, with word n after the n-th space."""
    words = array_repeat("term", size("positions"))
    sorted_tokens = expr(
        "sort_array(arrays_zip(flatten(found.positions), flatten(found.words)))"
    )
    gaps = "zip_with(places['0'], array_prepend(places['0'], 0), (at, before) -> space(at - before))"
    padded_text = expr(
        f"array_join(zip_with({gaps}, places['1'], (gap, word) -> gap || word), '')"
    )
    return (
        repartition_by_hash(postings_df, ["search_id"], expected_rows)
        .groupBy("search_id", "field", "commit")
        .agg(collect_list(struct("positions", words.alias("words"))).alias("found"))
        # Emitting ``commit`` from a generator stops Spark from pushing a join on it down to individual postings.
        .select(
            "search_id",
            "field",
            expand_struct(struct("commit", sorted_tokens.alias("places"))),
        )
        .select("search_id", "field", "commit", padded_text.alias("spaced"))
    )


def _text_size(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and total text size in bytes."""
    count, size_bytes = docs.agg(
        F.count("*"), F.sum(octet_length(concat_ws(" ", *SEARCH_FIELDS)))
    ).first()
    return count, size_bytes or 0


def _with_last_day(docs: DataFrame) -> DataFrame:
    return docs.withColumn("day", lit(LAST_DAY).cast("long"))


def _find_docs_to_reindex(store: Store, days: DataFrame) -> DataFrame | None:
    """Return documents indexed under an earlier day than in ``days``, marked as new, or None if there are none."""
    linked_docs = lookups.lookup(
        partial(store.read, "search_docs"), days.select("search_id")
    )
    with_latest_day = linked_docs.join(
        days.withColumnRenamed("day", "newest"), "search_id"
    )
    stale_docs, count = materialize_with_count(
        _with_last_day(with_latest_day.filter("day < newest").drop("newest"))
    )
    return stale_docs if count else None


def _count_postings_by_term(postings_df: DataFrame) -> DataFrame:
    """Count ``postings`` per term. The counts only guide lookups, so superseded rows are never subtracted."""
    return postings_df.groupBy("term").agg(F.count("*").alias("postings"))


def _since(day: int) -> ScanFilter:
    return lower_bound_filter("block", day * _BLOCKS_PER_DAY)


def _build_term_selection(terms: Set[str]) -> ScanFilter:
    """Build a scan filter on ``term`` that matches plain terms exactly and wildcard terms by prefix."""
    prefixes = sorted(
        term.removesuffix(PREFIX_WILDCARD)
        for term in terms
        if term.endswith(PREFIX_WILDCARD)
    )
    exact_terms = [term for term in terms if not term.endswith(PREFIX_WILDCARD)]
    predicates = [
        in_list_filter("term", exact_terms).condition,
        *[f"startswith(term, {lookups.literal(prefix)})" for prefix in prefixes],
    ]
    key_ranges = KeyRanges(
        [
            *zip(exact_terms, exact_terms),
            *[(prefix, prefix + _MAX_UNICODE_CHAR) for prefix in prefixes],
        ]
    )
    return lookups.key_range_filter("term", key_ranges, lookups.any_of(predicates))


def _with_prefixes(df: DataFrame, lengths: Iterable[int]) -> DataFrame:
    return df.withColumn(
        "term", explode(array("term", *token_prefixes("term", sorted(lengths))))
    )


def _explode_matching_terms(df: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Emit each row selected by :func:`_build_term_selection` once per term or prefix that its ``term`` matches."""
    lengths = {len(term) - 1 for term in terms if term.endswith(PREFIX_WILDCARD)}
    return (
        _with_prefixes(df, lengths).filter(in_list_filter("term", terms).condition)
        if lengths
        else df
    )
