"""Match a table of searches against a table of rows in bulk.

Each row is assigned a number (slot), and the slots that satisfy a predicate (the ``test`` column) are
stored as bitmaps. Each distinct predicate is looked up once, however many searches use it. Search
clauses are then joined to these bitmaps, so each joined row evaluates a whole block of rows. For
large inputs, first matches are found with :mod:`feedsift.search.tiles` instead.

A table of searches has ``search_key``, ``clauses`` and an optional ``formula``, as described in
:mod:`feedsift.search.clauses`.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from feedsift.functions import bitmaps
from feedsift.plans import joins
from feedsift.plans.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from feedsift.plans.ranking import NumberedRows, top_per_group
from feedsift.search import clauses, formulas, tiles
from feedsift.search.text import SearchableText

# These settings affect performance only, not results.
# Minimum row count at which it is worth pruning blocks where a clause cannot match.
PRUNING_FROM = 131_072
# The skewed join between a common predicate and its clauses is split into one task per this many rows.
ROWS_PER_STRIPE = 64 * 1_048_576
# Number of blocks in the first tier searched for first matches. Later tiers grow geometrically.
FIRST_TIER = 128
TIER_GROWTH = 32
# Searches with more candidate blocks than this are broadcast and counted in the blocks' partitions.
FEW_BLOCKS = 64
# Minimum row count at which first matches are found using tiles.
MANY_ROWS = 65_536
# With this many predicates, a row's matches are larger than its text, so the text is shuffled by block instead.
MANY_TESTS = 2_000
BLOCKS_PER_TASK = 8

# Slots may be numbered in several runs, each of which starts at a multiple of this.
RUN_SLOTS = 2**40

_LITERAL = ("test", "negated")
_CLAUSE = ("clause_no", "required")


def search_key(*parts: Column) -> Column:
    """Hash ``parts`` into a compact key shared only by identical searches."""
    return unhex(sha2(to_json(struct(*parts)), 256))


def match_text_predicates(
    searches: DataFrame, text: SearchableText, slots: NumberedRows | None = None
) -> DataFrame:
    """Return ``search_id, test`` matches for the searches' text predicates, in one pass over the text or its index.

    With many ``slots`` and many predicates, rows are evaluated block by block. The output then includes
    each row's ``block`` and its ``slots`` in that block, so it can be packed into bitmaps without a shuffle.
    """
    predicates = flatten(concat("clauses.all_of", "clauses.none_of"))
    if "formula" in searches.columns:
        predicates = coalesce("formula.tests", predicates)
    all_predicates = searches.select(explode_outer(predicates).alias("test"))
    text_predicates = all_predicates.filter(
        clauses.is_text_predicate(col("test"))
    ).distinct()
    transform = None
    if slots is not None and slots.total >= MANY_ROWS:
        text_predicates, count = materialize_with_count(text_predicates)
        transform = (
            partial(_partition_by_block, slots=slots) if count >= MANY_TESTS else None
        )
    return text.for_searches(searches).passes(
        clauses.parse_leaf_predicates(text_predicates), transform
    )


class Matcher:
    """Evaluate searches against bitmaps of text predicate matches (``passes``) and row tags.

    ``slots`` contains each row's ``slot``, ``search_id`` and ``tags`` array. The tags
    are ignored if precomputed ``tag_bitmaps`` are given.
    """

    def __init__(
        self,
        passes: DataFrame,
        slots: NumberedRows,
        tag_bitmaps: DataFrame | None = None,
    ):
        bitmap_dfs, slot_dfs = [], []
        if "slots" in passes.columns:
            bitmap_dfs.append(
                _pack_bitmaps(
                    passes.select("test", "block", explode("slots").alias("slot"))
                )
            )
        else:
            slot_dfs.append(passes.join(slots.rows, "search_id").select("slot", "test"))
        if tag_bitmaps is None:
            slot_dfs.append(
                slots.rows.select("slot", explode("tags").alias("test")).dropna()
            )
        if slot_dfs:
            # Each task's slots are spread across blocks, so packing them before the shuffle would only widen the rows.
            matched_slots = reduce(DataFrame.union, slot_dfs).withColumn(
                "block", bitmaps.block_index("slot")
            )
            bitmap_dfs.append(_pack_bitmaps(matched_slots.repartition("test", "block")))
        self._passing = materialize(reduce(DataFrame.union, bitmap_dfs))
        if tag_bitmaps is not None:
            self._passing = self._passing.unionByName(tag_bitmaps)
        self._slot_count = slots.total

    def add_formulas(self, searches: DataFrame) -> None:
        """Evaluate nested searches of any depth so that clauses can reference them as predicates."""
        if "formula" not in searches.columns:
            return
        distinct_formulas = (
            searches.select("formula.*").dropna().dropDuplicates(["name"])
        )
        by_block = (
            distinct_formulas.select(
                "name", posexplode("tests").alias("number", "test")
            )
            .join(self._passing, "test")
            .groupBy("name", "block")
            .agg(
                map_from_entries(collect_list(struct("number", "bits"))).alias(
                    "leaf_bits"
                )
            )
            .join(joins.prepare_for_skew_join(distinct_formulas), "name")
        )
        bits = formulas.bitmap_from_leaves("steps", "leaf_bits")
        formula_bitmaps = by_block.select(
            col("name").alias("test"), "block", bits.alias("bits")
        )
        self._passing = self._passing.union(materialize(formula_bitmaps))

    def matches(
        self, searches: DataFrame, blocks: tuple[int, int] | None = None
    ) -> DataFrame:
        """Return matching ``bits`` and ``match_count`` per search and ``block``, optionally within a block range.

        All columns of ``searches`` except ``clauses`` are preserved.
        """
        predicate_bitmaps = self._within(blocks)
        literals = _explode_literals(searches)
        if self._slot_count >= PRUNING_FROM:
            literal_bitmaps = _find_candidate_blocks(
                literals, predicate_bitmaps, self._slot_count
            ).join(predicate_bitmaps, ["test", "block"])
        else:
            literal_bitmaps = literals.join(predicate_bitmaps, "test")
        return _combine_bitmaps(
            literal_bitmaps.repartition("search_key", "block"),
            searches.drop("clauses").columns,
        )

    def first_matches(self, searches: DataFrame, max_results: int) -> DataFrame:
        """Return ``search_key, result_rank, slot`` for each search's lowest matching slots, up to its ``wanted`` limit.

        A search that reaches its limit in one tier of blocks skips the remaining tiers. Broad searches
        stop early, and the selective ones that continue have few matches.
        """
        pending = searches.select(
            "search_key", "wanted", "clauses", lit(0).alias("found")
        )
        hits = []
        for blocks in (tiers := self.tiers()):
            hits.append(self.first_within(pending, max_results, blocks))
            if blocks != tiers[-1]:
                hits[-1] = materialize(hits[-1])
                pending, pending_count = materialize_with_count(
                    _update_pending_searches(pending, hits[-1])
                )
                if not pending_count:
                    break
        return reduce(DataFrame.unionByName, hits)

    def tiers(self) -> list[tuple[int, int]]:
        """Return block ranges of increasing size that together cover all slots."""
        return list(_iter_block_ranges(-(-self._slot_count // bitmaps.BLOCK_SIZE)))

    def first_within(
        self, searches: DataFrame, max_results: int, blocks: tuple[int, int]
    ) -> DataFrame:
        """Like :meth:`first_matches` for one range of ``blocks``, with ranks offset by the hits already ``found``."""
        return _unpack_top_slots(
            self._first_blocks(searches, blocks), ["search_key"], max_results
        ).drop("wanted")

    def first_of_each_run(self, searches: DataFrame, max_results: int) -> DataFrame:
        """Return ``search_key, wanted, slot`` for the lowest matching slots, up to ``wanted`` per search and run."""
        matches = self._first_blocks(
            searches.select("search_key", "wanted", "clauses", lit(0).alias("found"))
        )
        by_run = matches.withColumn(
            "run", expr(f"block div {RUN_SLOTS // bitmaps.BLOCK_SIZE}")
        )
        return _unpack_top_slots(by_run, ["search_key", "run"], max_results).drop(
            "result_rank"
        )

    def counts(self, searches: DataFrame) -> DataFrame:
        """Return ``search_key, match_count``, shuffling few rows per search. Searches with no match may be omitted.

        Single-predicate searches reuse that predicate's total. Searches with few candidate blocks are
        joined to those blocks. The rest are broadcast in size-limited batches to tasks that hold
        whole blocks and aggregate their counts before any shuffle.
        """
        is_single_predicate = expr(
            "size(flatten(clauses.all_of || clauses.none_of)) = 1"
        )
        is_broad = ~is_single_predicate & (col("blocks") > FEW_BLOCKS)
        size_bytes = expr(
            "octet_length(to_json(clauses)) + 120 * size(flatten(clauses.all_of || clauses.none_of))"
        )
        with_bounds, (broadcast_bytes,) = materialize_with_metrics(
            self._with_bounds(searches), F.sum(when(is_broad, size_bytes))
        )

        def filter_searches(condition: Column) -> DataFrame:
            return with_bounds.filter(condition).select("search_key", "clauses")

        count_dfs = [
            with_bounds.filter(is_single_predicate).select(
                "search_key", col("members").alias("match_count")
            )
        ]
        count_dfs.append(
            _sum_match_counts(
                self.matches(filter_searches(~is_single_predicate & ~is_broad))
            )
        )
        num_batches = -(-(broadcast_bytes or 0) // joins.BROADCAST_BYTES)
        for batch in range(num_batches):
            literals = broadcast(
                _explode_literals(
                    filter_searches(
                        is_broad
                        & (pmod(F.hash("search_key"), lit(num_batches)) == batch)
                    )
                )
            )
            by_block = self._passing.join(literals, "test", "left_semi").repartition(
                "block"
            )
            count_dfs.append(
                materialize(
                    _sum_match_counts(
                        _combine_bitmaps(
                            by_block.join(literals, "test"), ["search_key"]
                        )
                    )
                )
            )
        return reduce(DataFrame.unionByName, count_dfs)

    def _within(self, blocks: tuple[int, int] | None) -> DataFrame:
        return (
            self._passing.filter(f"block >= {blocks[0]} and block < {blocks[1]}")
            if blocks
            else self._passing
        )

    def _first_blocks(
        self, searches: DataFrame, blocks: tuple[int, int] | None = None
    ) -> DataFrame:
        """Return at least the rows of :meth:`matches` that contain each search's first matches in each run."""
        if self._slot_count < MANY_ROWS:
            return self.matches(searches, blocks)
        return tiles.find_first_matching_blocks(searches, self._within(blocks))

    def _with_bounds(self, searches: DataFrame) -> DataFrame:
        """Return searches that may match, with upper bounds on ``blocks`` and ``members`` from their rarest predicates."""
        aggregates = F.count("*").alias("blocks"), F.sum(bitmaps.size("bits")).alias(
            "members"
        )
        totals = self._passing.groupBy("test").agg(*aggregates)
        bounds = (
            _explode_literals(searches)
            .filter("not negated")
            .join(joins.prepare_for_skew_join(totals), "test")
            .repartition("search_key")
            .groupBy("search_key", *_CLAUSE)
            .agg(
                F.count("*").alias("present"),
                F.min("blocks").alias("blocks"),
                F.min("members").alias("members"),
            )
            .filter("present = required")
            .groupBy("search_key")
            .agg(F.sum("blocks").alias("blocks"), F.sum("members").alias("members"))
        )
        return searches.join(bounds, "search_key")


def _partition_by_block(texts: DataFrame, slots: NumberedRows) -> DataFrame:
    """Emit each text once per ``block`` in which it has ``slots``, with a few whole blocks per partition."""
    grouped = slots.rows.dropna(subset="search_id").groupBy(
        "search_id", bitmaps.block_index("slot").alias("block")
    )
    block_slots = joins.prepare_for_skew_join(
        grouped.agg(collect_list("slot").alias("slots"))
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        3 * parallelism, slots.total // (BLOCKS_PER_TASK * bitmaps.BLOCK_SIZE)
    )
    return texts.join(block_slots.hint("shuffle_hash"), "search_id").repartition(
        num_partitions, "block"
    )


def _pack_bitmaps(matched_slots: DataFrame) -> DataFrame:
    return matched_slots.groupBy("test", "block").agg(
        bitmaps.bitmap_agg("slot").alias("bits")
    )


def _explode_literals(searches: DataFrame) -> DataFrame:
    """Return one row per predicate in each clause, with the clause's non-negated predicate count as ``required``."""
    search_columns = searches.drop("clauses").columns
    return (
        searches.selectExpr(
            *search_columns, "posexplode(clauses) as (clause_no, clause)"
        )
        .selectExpr("*", "size(clause.all_of) as required")
        .selectExpr(
            "*", "posexplode(concat(clause.all_of, clause.none_of)) as (test_no, test)"
        )
        .selectExpr(*search_columns, *_CLAUSE, "test", "test_no >= required as negated")
    )


def _combine_bitmaps(literal_bitmaps: DataFrame, search: list[str]) -> DataFrame:
    """Intersect the literal bitmaps within each clause, then union the clause bitmaps within each search."""
    return (
        literal_bitmaps.groupBy(*search, *_CLAUSE, "block")
        .agg(
            expr("count_if(not negated) as present"),
            bitmaps.intersection("bits", invert="negated").alias("bits"),
        )
        .filter("present = required")
        .groupBy(*search, "block")
        .agg(bitmaps.union("bits").alias("bits"))
        .withColumn("match_count", bitmaps.size("bits"))
        .filter("match_count > 0")
    )


def _sum_match_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("search_key").agg(F.sum("match_count").alias("match_count"))


def _find_candidate_blocks(
    literals: DataFrame, predicate_bitmaps: DataFrame, slot_count: int
) -> DataFrame:
    """Emit each literal once per ``block`` that has matches for all required predicates of its clause.

    Pruning uses second-level bitmaps with one bit per block, so a clause with a rare predicate
    is never joined to every block of its common predicates.
    """
    clause_columns = [name for name in literals.columns if name not in _LITERAL]
    num_stripes = 1 + slot_count // ROWS_PER_STRIPE
    regions = (
        predicate_bitmaps.groupBy("test", bitmaps.block_index("block").alias("region"))
        .agg(bitmaps.bitmap_agg("block").alias("blocks"))
        .selectExpr("*", f"region % {num_stripes} as stripe")
    )
    return (
        literals.selectExpr("*", f"explode(sequence(0L, {num_stripes - 1})) as stripe")
        .join(regions, ["test", "stripe"])
        .groupBy(*clause_columns, "region")
        .agg(
            expr("count_if(not negated) as present"),
            bitmaps.intersection("blocks", skip="negated").alias("blocks"),
            collect_list(struct(*_LITERAL)).alias("literals"),
        )
        .filter("present = required")
        .select(
            *clause_columns,
            "literals",
            explode(bitmaps.members("region", "blocks")).alias("block"),
        )
        .select(*clause_columns, "block", inline("literals"))
    )


def _iter_block_ranges(block_count: int) -> Iterator[tuple[int, int]]:
    """Yield block ranges of increasing size, merging a small remainder into the last to avoid an extra pass."""
    start, stop = 0, FIRST_TIER
    while 2 * stop < block_count:
        yield start, stop
        start, stop = stop, stop * TIER_GROWTH
    yield start, block_count


def _unpack_top_slots(
    matches: DataFrame, group: list[str], max_results: int
) -> DataFrame:
    """Unpack only as many bitmaps as each search needs, offsetting ranks by the hits already ``found``."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_per_group(matches, group, ["block"], max_results, "block_rank")
        .withColumn(
            "before", coalesce(F.sum("match_count").over(preceding_window), lit(0))
        )
        .filter("found + before < wanted")
        .select(
            "*", posexplode(bitmaps.members("block", "bits")).alias("index", "slot")
        )
        .withColumn("result_rank", expr("int(found + before + index + 1)"))
        .filter("result_rank <= wanted")
        .select("search_key", "wanted", "result_rank", "slot")
    )


def _update_pending_searches(pending: DataFrame, hits: DataFrame) -> DataFrame:
    max_ranks = hits.groupBy("search_key").agg(F.max("result_rank").alias("reached"))
    updated = pending.join(max_ranks, "search_key", "left").withColumn(
        "found", coalesce("reached", "found")
    )
    return updated.filter(col("found") < col("wanted")).drop("reached")
