"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum
hash in each sliding window. Identical passages have identical minima, so joining documents to
benchmark items on these fingerprints finds every shared passage of window length. Each match is then
extended to the surrounding windows, which are compared word for word, so the result is exact.

Only built-in DataFrame functions are used, and the documents are read once. Benchmark fingerprints
are broadcast if they are small enough; otherwise a Bloom filter of them is broadcast, so that only
the words around candidate matches are shuffled.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedsift.functions.arrays import evaluate_once
from feedsift.llm.rows import KEY_BYTES, document_key, get_unused_column_name
from feedsift.plans import joins
from feedsift.plans.bloom import BloomFilter
from feedsift.plans.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from feedsift.plans.joins import broadcast_if_small, prepare_for_skew_join

# After ASCII lowercasing, a word is a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
GRAM_WORDS = 5


class _BenchmarkIndex(NamedTuple):
    """Distinct benchmark windows with their ``items``, their fingerprints, and the span lengths in use.

    ``screen`` is a Bloom filter, set only when the fingerprints are too large to broadcast.
    """

    windows: DataFrame
    fingerprints: DataFrame
    spans: list[int]
    screen: BloomFilter | None


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id, key, n_words, n_hit, hit_words, item_ids, contaminated`` for each row of ``documents``.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. ``hit_words``
    holds the ascending positions of the ``n_hit`` words covered by any matching window, and
    ``item_ids`` holds the distinct ids of the matched items as sorted strings.

    Null or empty text has no words, in either input. Items with a null id still match but are not
    listed, and duplicate items count once. Duplicate documents each get an output row. An empty
    benchmark flags nothing. Text is never truncated, other columns are ignored,
    and empty ``documents`` give an empty result.
    """
    index = _index_benchmark(benchmark, window)
    seeds = _find_seeds(documents, index, window)
    hit_positions = transform(
        "passages", lambda passage: sequence(passage["first"], passage["last"])
    )
    hits = (
        _extend_seeds(seeds, index)
        .groupBy("key")
        .agg(
            collect_set(struct("first", "last")).alias("passages"),
            collect_set("items").alias("items"),
        )
        .select(
            "key",
            _sorted_union(hit_positions).alias("hit_words"),
            _sorted_union(col("items")).alias("item_ids"),
        )
    )
    joined_df = (
        seeds.filter("opens_row")
        .select("doc_id", "key", "n_words")
        .join(prepare_for_skew_join(hits), "key", "left")
    )
    hit_words = coalesce("hit_words", array())
    return joined_df.select(
        "doc_id",
        "key",
        "n_words",
        size(hit_words).cast("long").alias("n_hit"),
        hit_words.alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    key_col = get_unused_column_name(documents, "leaked")
    contaminated_df = find_contamination(documents, benchmark, window).filter(
        "contaminated"
    )
    contaminated_keys, count = materialize_with_count(
        contaminated_df.select(col("key").alias(key_col)).distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated_keys, KEY_BYTES * count),
        document_key() == col(key_col),
        "left_anti",
    )


def _words() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _ngram_hashes(words: str, gram: Column | int) -> Column:
    """Hash the ``gram`` words starting at each position. Trailing n-grams are incomplete and never used."""
    return transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, gram)))


def _index_benchmark(benchmark: DataFrame, window: int) -> _BenchmarkIndex:
    """Fingerprint each distinct window with the minimum k-gram hash of its first ``span`` words.

    The span is normally the whole window. For short items it is rounded down to a power of two, so that
    documents are winnowed at only a few spans regardless of how many item lengths there are.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), evaluate_once(_words(), "words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    length, span = size("passage"), col("span")
    powers_of_two = [
        when(length >= 1 << bits, 1 << bits) for bits in range(window.bit_length())
    ]
    gram = least(span, lit(GRAM_WORDS))
    distinct_windows = (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window).alias("passage"))
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("span", greatest(when(length == window, window), *powers_of_two))
        .select(
            "items",
            "span",
            length.alias("length"),
            array_min(F.slice(_ngram_hashes("passage", gram), 1, span - gram + 1))
            .bitwiseXOR(span)
            .alias("print"),
            array_join("passage", " ").alias("passage"),
        )
    )
    row_bytes = (
        octet_length("passage") + octet_length(array_join("items", " " * 16)) + 100
    )
    metrics = F.sum(row_bytes), F.count("*"), collect_set("span")
    windows, (total_bytes, count, spans) = materialize_with_metrics(
        distinct_windows, *metrics
    )
    fingerprints = materialize(
        windows.groupBy("print").agg(collect_set("length").alias("lengths"))
    )
    return _BenchmarkIndex(
        broadcast_if_small(windows.select("passage", "items"), total_bytes or 0),
        broadcast_if_small(fingerprints, KEY_BYTES * count),
        sorted(spans) or [window],
        (
            BloomFilter.of(fingerprints.select("print"), count)
            if KEY_BYTES * count > joins.BROADCAST_BYTES
            else None
        ),
    )


def _winnow(documents: DataFrame, span: int, max_length: int) -> DataFrame:
    """Compute document fingerprints for windows of ``span`` words, with the context needed to extend them.

    A window's minimum hash is emitted when it differs from the previous window's minimum, or when that
    minimum has just left the window. Each fingerprint therefore covers at most ``reach`` windows from ``start``,
    and ``context`` holds ``max_length`` words for each of them. Every document has a row with start 0.
    """
    gram = min(span, GRAM_WORDS)
    grams_per_window = span - gram + 1
    start = col("start")

    def get_min_hash(window_start: Column) -> Column:
        return reduce(
            least,
            [get("grams", window_start + offset) for offset in range(grams_per_window)],
        )

    is_new_minimum = (col("minimum") != get_min_hash(start - 1)) | (
        col("minimum") == get("grams", start - 1)
    )
    return (
        documents.select("doc_id", "text", evaluate_once(document_key(), "key"))
        .select("doc_id", "key", evaluate_once(_words(), "words"))
        .select("*", evaluate_once(_ngram_hashes("words", gram), "grams"))
        .withColumn(
            "start", explode(sequence(lit(0), greatest(size("words") - span, lit(0))))
        )
        .withColumn("minimum", get_min_hash(start))
        .filter((start == 0) | is_new_minimum)
        .select(
            "doc_id",
            "key",
            size("words").cast("long").alias("n_words"),
            "start",
            lit(grams_per_window).alias("reach"),
            col("minimum").bitwiseXOR(lit(span)).alias("print"),
            F.slice("words", start + 1, grams_per_window + max_length - 1).alias(
                "context"
            ),
        )
    )


def _find_seeds(documents: DataFrame, index: _BenchmarkIndex, window: int) -> DataFrame:
    """Return the fingerprints that match the benchmark, plus one flagged ``opens_row`` for each input row."""

    def filter_matches(df: DataFrame, is_match: Column, context: Column) -> DataFrame:
        return df.filter(is_match | col("opens_row")).withColumn(
            "context", when(is_match, context)
        )

    def find_seeds_for_span(span: int) -> DataFrame:
        is_first = (col("start") == 0) & lit(span == index.spans[0])
        fingerprints = _winnow(documents, span, min(2 * span - 1, window)).withColumn(
            "opens_row", is_first
        )
        if index.screen:
            fingerprints = filter_matches(
                index.screen.mark(fingerprints, "print", "is_likely"),
                col("is_likely"),
                col("context"),
            )
        joined_df = fingerprints.join(index.fingerprints, "print", "left")
        return filter_matches(
            joined_df, col("lengths").isNotNull(), array_join("context", " ")
        ).drop("print", "is_likely")

    return materialize(
        reduce(DataFrame.unionByName, map(find_seeds_for_span, index.spans))
    )


def _extend_seeds(seeds: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Extend seeds to full windows and return the exact benchmark matches with ``key, first, last, items``."""
    step, length = col("step"), col("length")
    return (
        seeds.withColumn("words", split("context", " "))
        .withColumn("length", explode("lengths"))
        .withColumn("step", explode(sequence(lit(0), col("reach") - 1)))
        .filter(step + length <= size("words"))
        .select(
            "key",
            (col("start") + step).alias("first"),
            (col("start") + step + length - 1).alias("last"),
            array_join(F.slice("words", step + 1, length), " ").alias("passage"),
        )
        .join(index.windows, "passage")
    )
