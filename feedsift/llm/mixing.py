"""Mix sources to target weights using hash-threshold sampling.

Every document gets a deterministic sampling hash (``place``). A source's target is met by full passes
over the source, plus the documents whose hash is below a threshold. The threshold is found from
histograms of sizes by hash bucket. Only the boundary bucket is refined, so documents are never
sorted. All budgets use the same hashes, so a smaller budget's mix is a subset of every larger mix.

Only built-in DataFrame functions are used, and no table of sources is collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedsift.llm.rows import document_key, get_unused_column_name, with_struct_fields
from feedsift.llm.words import WORD_PATTERN
from feedsift.plans.checkpoints import materialize, materialize_with_metrics
from feedsift.plans.joins import broadcast_if_small
from feedsift.plans.ranking import number_rows

HASH_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_passes: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, adding ``size``, ``source_size``, ``target`` and ``copies``.

    The budget is ``share`` times the total size, allocated across sources by ``weights``. Weights are
    either a mapping by source, defaulting to 0, or a sequence assigned round-robin to the sources
    in code point order, nulls last. Each target is capped at ``max_passes`` times its source's
    size, and the excess is redistributed by weight. ``size`` defaults to the word count.

    Sampling is deterministic, and each source ends up within half a document of its target. A null
    source is its own group, and null or empty text has size 0. Duplicate rows each count towards the
    size and get the same number of copies. Empty input returns an empty result.
    Very long texts count at their full size and are never split or truncated. Other columns pass
    through unless their names collide with the four added columns.
    """
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), document_key()), 64 - HASH_BITS
    )
    hashed_docs = materialize(
        documents.select("source", size.alias("size"), sample_hash.alias("place"))
    )
    thresholds = find_thresholds(
        hashed_docs, source_targets(hashed_docs, weights, [share], max_passes)
    )

    plan_col = get_unused_column_name(documents, "cut")
    source_plan = col(plan_col)
    joined = documents.join(
        thresholds.select(struct("*").alias(plan_col)),
        col("source").eqNullSafe(source_plan["source"]),
    )
    copies = source_plan["passes"] + (sample_hash < source_plan["threshold"]).cast(
        "long"
    )
    output_fields = struct(
        size.alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.alias("copies"),
    )
    return with_struct_fields(joined, output_fields).drop(plan_col)


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the input rows unchanged, each repeated by its ``copies`` count from :func:`plan_mix`."""
    row_col = get_unused_column_name(documents, "row")
    planned = plan_mix(documents.withColumn(row_col, struct("*")), weights, **options)
    repeated = array_repeat(lit(0), col("copies").cast("int"))
    return planned.select(col(row_col).alias("row"), explode(repeated)).select("row.*")


def source_targets(
    hashed_docs: DataFrame, weights: Weights, shares: Sequence[float], max_passes: float
) -> DataFrame:
    """Return ``source, source_size, share, target`` for each source in ``hashed_docs`` and budget in ``shares``."""
    if max_passes <= 0 or min(shares) < 0:
        raise ValueError("max_passes must be positive, and no share may be negative")
    source_sizes = hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, (total_size,) = materialize_with_metrics(
        _with_weights(source_sizes, weights), F.sum("source_size")
    )
    size_cap = col("source_size") * float(max_passes)

    def build_target(share: float) -> Column:
        level = _water_filling_level(sources, size_cap, share * (total_size or 0))
        return struct(
            lit(float(share)).alias("share"),
            least(size_cap, col("weight") * level).alias("target"),
        )

    return sources.select(
        "source", "source_size", inline(array(*map(build_target, shares)))
    )


def find_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``passes`` and the hash ``threshold`` below which rows get an extra copy.

    ``hashed_docs`` has columns ``source, size, place``. Each iteration refines every unresolved threshold
    by ``BUCKET_BITS`` bits. A threshold is resolved once its boundary bucket holds one distinct hash.
    """
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining = col("target") - passes * col("source_size")
    thresholds = targets.withColumns(
        {"passes": passes, "threshold": lit(0).cast("long"), "wanted": remaining}
    )
    unresolved_bits = HASH_BITS
    while True:
        row_bytes = coalesce(octet_length(col("source").cast("string")), lit(0)) + 100
        materialized, (num_unresolved, total_bytes) = materialize_with_metrics(
            thresholds, count_if(col("wanted") > 0), F.sum(row_bytes)
        )
        lookup = broadcast_if_small(materialized, total_bytes or 0)
        if not num_unresolved:
            return lookup.drop("wanted")
        narrowed = _narrow_boundary_buckets(
            hashed_docs, lookup.filter(col("wanted") > 0), unresolved_bits
        )
        thresholds = materialized.filter(col("wanted") <= 0).unionByName(narrowed)
        unresolved_bits -= BUCKET_BITS


def _narrow_boundary_buckets(
    hashed_docs: DataFrame, thresholds: DataFrame, unresolved_bits: int
) -> DataFrame:
    """Split each boundary bucket, whose hashes differ in their low ``unresolved_bits``, and find the new boundary."""
    same_bucket = shiftright("place", unresolved_bits) == shiftright(
        "threshold", unresolved_bits
    )
    documents = hashed_docs.filter(col("size") > 0).withColumnRenamed(
        "source", "own_source"
    )
    boundary_docs = documents.join(
        thresholds, col("own_source").eqNullSafe(col("source")) & same_bucket
    )
    histogram = boundary_docs.groupBy(
        *thresholds.columns,
        shiftright("place", unresolved_bits - BUCKET_BITS).alias("bucket"),
    ).agg(
        F.sum("size").alias("size"),
        F.min("place").alias("lowest"),
        F.max("place").alias("highest"),
    )

    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    ) - col("size")
    remaining = col("wanted")
    boundary = histogram.withColumn("wanted", remaining - preceding_size).filter(
        (remaining > 0) & (remaining <= col("size"))
    )
    is_single_hash = col("lowest") == col("highest")
    should_round_up = is_single_hash & (2 * remaining >= col("size"))
    return boundary.withColumns(
        {
            "threshold": col("lowest") + should_round_up.cast("long"),
            "wanted": when(is_single_hash, 0.0).otherwise(remaining),
        }
    ).select(*thresholds.columns)


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("At least one weight is needed, and none may be negative")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = source_sizes.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        joined = source_sizes.join(
            weight_lookup, col("source").eqNullSafe(col("named")), "left"
        )
        return joined.drop("named").fillna({"weight": 0.0})
    ranked = number_rows(source_sizes, [asc_nulls_last("source")], "rank").rows
    weight_array = array(*[lit(float(weight)) for weight in values])
    return ranked.withColumn("weight", weight_array[col("rank") % len(values)]).drop(
        "rank"
    )


def _water_filling_level(sources: DataFrame, size_cap: Column, budget: float) -> float:
    """Find the size per unit of weight at which the capped targets use as much of the budget as possible."""
    level = 0.0
    while True:
        is_capped = size_cap <= col("weight") * level
        totals = sources.agg(
            F.sum(when(is_capped, size_cap)), F.sum(when(~is_capped, col("weight")))
        )
        capped_size, uncapped_weight = totals.first()
        next_level = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
