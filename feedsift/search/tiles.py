"""Find the first matches for a batch of searches using tiled bitmap evaluation.

A join would replicate each bitmap for every clause that references its predicate. Instead, blocks are
range-partitioned by ``stripe`` and searches are hash-bucketed by ``share``. Each (stripe, bucket) pair is
one *tile*. A bitmap is then shuffled once per bucket that uses it, and a search once per stripe.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, size

from feedsift.functions.arrays import constant
from feedsift.functions.bitmaps import WORDS
from feedsift.plans.checkpoints import materialize_with_metrics

# These limits bound memory usage per tile. They do not affect results.
BLOCKS_PER_STRIPE = 64
LITERALS_PER_TILE = 400_000
BITMAPS_PER_TILE = 1_000_000

_MATCHES = "search_key binary, wanted int, found int, block long, bits array<long>, match_count int"


def find_first_matching_blocks(searches: DataFrame, passing: DataFrame) -> DataFrame:
    """Return the ``bits`` and ``match_count`` of the first matching blocks per search and stripe.

    The blocks contain at least ``wanted - found`` matches, or all of the stripe's matches if it has fewer.
    """
    literals = expr("flatten(clauses.all_of || clauses.none_of)")
    searches = searches.selectExpr(
        "search_key", "int(wanted) as wanted", "int(found) as found", "clauses"
    )
    searches, (literal_count,) = materialize_with_metrics(
        searches, F.sum(size(literals))
    )
    striped = passing.selectExpr(
        f"block div {BLOCKS_PER_STRIPE} as stripe", "test", "block", "bits"
    )
    stripe_sizes = dict(striped.groupBy("stripe").count().collect())
    max_stripe_size = max(stripe_sizes.values(), default=0)
    num_buckets = math.ceil(
        max(
            1,
            (literal_count or 0) / LITERALS_PER_TILE,
            max_stripe_size / BITMAPS_PER_TILE,
        )
    )

    searches = searches.withColumn(
        "share", pmod(F.hash("search_key"), lit(num_buckets))
    )
    tile_keys = ["stripe", "share"] if num_buckets > 1 else ["stripe"]
    if num_buckets > 1:
        bucket_predicates = searches.select(
            "share", explode(literals).alias("test")
        ).distinct()
        striped = striped.join(
            bucket_predicates.hint("shuffle_hash"), "test"
        ).withColumn("share", col("share"))
    searches = searches.withColumn(
        "stripe", explode(constant(list(stripe_sizes), "array<bigint>"))
    )
    num_partitions = max(1, num_buckets * len(stripe_sizes))
    grouped_searches, grouped_bitmaps = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (searches, striped)
    )
    return grouped_searches.cogroup(grouped_bitmaps).applyInArrow(_match_tile, _MATCHES)


def _match_tile(searches: pa.Table, passing: pa.Table) -> pa.Table:
    """Scan a stripe's blocks in order, evaluating only the searches that still need matches."""
    predicates = passing["test"].combine_chunks().dictionary_encode()
    blocks = passing["block"].to_numpy()
    bits = passing["bits"].combine_chunks().flatten().to_numpy().reshape(-1, WORDS)
    clauses = searches["clauses"].combine_chunks()
    clause_to_search = pc.list_parent_indices(clauses).to_numpy()
    literal_to_clause, literal_to_predicate, negated = _encode_literals(
        clauses.flatten(), predicates.dictionary
    )
    remaining = searches["wanted"].to_numpy() - searches["found"].to_numpy()

    matches = [(clause_to_search[:0], blocks[:0], bits[:0], remaining[:0])]
    for block in np.unique(blocks):
        block_rows = np.flatnonzero(blocks == block)
        predicate_to_row = np.full(len(predicates.dictionary) + 1, -1)
        predicate_to_row[predicates.indices.to_numpy()[block_rows]] = block_rows
        literal_rows = predicate_to_row[literal_to_predicate]
        clause_mask = remaining[clause_to_search] > 0
        clause_mask[literal_to_clause[(literal_rows < 0) & ~negated]] = False
        active_literals = np.flatnonzero(
            clause_mask[literal_to_clause] & (literal_rows >= 0)
        )
        operands = bits[literal_rows[active_literals]] ^ -negated[
            active_literals, None
        ].astype(np.int64)
        evaluated_clauses, clause_bits = _reduce_by_sorted_key(
            np.bitwise_and, literal_to_clause[active_literals], operands
        )
        has_match = clause_bits.any(axis=1)
        matched_searches, search_bits = _reduce_by_sorted_key(
            np.bitwise_or,
            clause_to_search[evaluated_clauses[has_match]],
            clause_bits[has_match],
        )
        counts = np.bitwise_count(search_bits.view(np.uint64)).sum(
            axis=1, dtype=np.int32
        )
        remaining[matched_searches] -= counts
        matches.append(
            (
                matched_searches,
                np.full(len(matched_searches), block),
                search_bits,
                counts,
            )
        )

    matched_searches, blocks, search_bits, counts = map(np.concatenate, zip(*matches))
    packed_bits = pa.ListArray.from_arrays(
        np.arange(len(search_bits) + 1) * WORDS, search_bits.ravel()
    )
    search_columns = {
        name: searches[name].take(matched_searches)
        for name in ("search_key", "wanted", "found")
    }
    return pa.table(
        search_columns | {"block": blocks, "bits": packed_bits, "match_count": counts}
    )


def _encode_literals(
    clauses: pa.StructArray, predicates: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each literal's clause index, predicate index and negation flag, sorted by clause.

    Literals missing from ``predicates`` get the predicate index ``len(predicates)``.
    """
    literal_lists = [clauses.field("all_of"), clauses.field("none_of")]
    parent_indices = [
        pc.list_parent_indices(literals).to_numpy() for literals in literal_lists
    ]
    literal_to_predicate = pc.index_in(
        pa.concat_arrays([literals.flatten() for literals in literal_lists]), predicates
    ).fill_null(len(predicates))
    literal_to_clause = np.concatenate(parent_indices)
    order = np.argsort(literal_to_clause, kind="stable")
    return (
        literal_to_clause[order],
        literal_to_predicate.to_numpy()[order],
        order >= len(parent_indices[0]),
    )


def _reduce_by_sorted_key(
    operation: np.ufunc, keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the reduced ``rows`` for each. ``keys`` must be sorted in ascending order."""
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], operation.reduceat(rows, group_starts)
