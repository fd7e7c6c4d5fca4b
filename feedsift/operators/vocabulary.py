"""Keyword suggestions: prefix completions, spelling corrections and frequent phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    left,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    spark_partition_id,
    substr,
    substring,
    transform,
    when,
)

from feedsift.functions.arrays import bind_once, evaluate_once
from feedsift.functions.tokens import tokens
from feedsift.plans.checkpoints import materialize
from feedsift.plans.ranking import top_per_group
from feedsift.search.text import field_tokens

PREFIX_LENGTHS = (2, 3, 4)
MAX_COMPLETIONS = 5

# A phrase is reported if it has at least this share of all occurrences. The sketch has enough counters to keep
# count errors within a tenth of that threshold, and is merged in two stages using at most SKETCH_GROUPS groups.
FREQUENT_SHARE = 0.00045
SKETCH_COUNTERS = 90_000
SKETCH_GROUPS = 256

_WILDCARD = "?"
_DIGEST_LENGTH = 64


def build_token_table(docs: DataFrame) -> DataFrame:
    """Return four rows per document, one per field, with the field's tokens joined by spaces."""
    return field_tokens(docs, "search_id").select(
        "search_id",
        "field",
        size("tokens").alias("token_count"),
        array_join("tokens", " ").alias("tokens"),
    )


def prefix_completions(terms: DataFrame) -> DataFrame:
    """Return the top completions for each short prefix, ranked by document frequency."""
    prefixes = [
        when(F.length("term") >= length, substring("term", 1, length))
        for length in PREFIX_LENGTHS
    ]
    candidates = terms.select(
        explode(array(*prefixes)).alias("prefix"), "term", "doc_count"
    ).dropna()
    ranked_df = top_per_group(
        candidates,
        ["prefix"],
        [desc("doc_count"), "term"],
        MAX_COMPLETIONS,
        "term_rank",
    )
    return ranked_df.select("prefix", "term_rank", "term", "doc_count")


def spelling_suggestions(search_requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary query word with its best correction at edit distance 1, if any.

    Words and terms are joined on single-edit patterns and ranked by document frequency. Only the top
    term for each pattern is kept, so a word never has more candidates than it has patterns.
    """
    term, word = col("term"), col("word")
    terms = materialize(terms.select("term", "doc_count"))
    query_text = concat_ws(" ", flatten(array_compact(col("clauses.all_of"))))
    unknown_words = materialize(
        search_requests.select("request_id", query_text.alias("wanted"))
        .distinct()
        .select(explode(array_distinct(tokens(col("wanted")))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("request_count"))
        .join(terms, word == term, "left_anti")
    )

    term_patterns = concat(
        array(_hash_if_long(term)), _generate_edits(term, 1, _WILDCARD)
    )
    word_patterns = concat(
        _generate_edits(word, 1, ""),
        _generate_edits(word, 1, _WILDCARD),
        _generate_edits(word, 0, _WILDCARD),
    )
    exploded_terms = _filter_by_similar_length(
        terms, term, unknown_words, word
    ).withColumn("pattern", explode(term_patterns))
    exploded_words = _filter_by_similar_length(
        unknown_words, word, terms, term
    ).withColumn("pattern", explode(word_patterns))

    rank_order = [desc("doc_count"), "term"]
    candidates = exploded_words.join(
        top_per_group(exploded_terms, ["pattern"], rank_order, 1, "pattern_rank"),
        "pattern",
    )
    suggestions = top_per_group(candidates, ["word"], rank_order, 1, "word_rank")
    return unknown_words.join(
        suggestions.select("word", term.alias("suggestion"), "doc_count"),
        "word",
        "left",
    )


def _filter_by_similar_length(
    df: DataFrame, text: Column, other_df: DataFrame, other_text: Column
) -> DataFrame:
    """Keep rows whose ``text`` length is within one character of any ``other_text`` length in ``other_df``.

    Producing n distinct lengths takes about n^2/2 characters, so the set of lengths is small enough to broadcast.
    """
    lengths = sequence(F.length(other_text) - 1, F.length(other_text) + 1)
    allowed_lengths = other_df.select(explode(lengths).alias("length")).distinct()
    return df.join(
        broadcast(allowed_lengths), F.length(text) == col("length"), "left_semi"
    )


def _generate_edits(word: Column, delete_count: int, replacement: str) -> Column:
    """Generate one variant of ``word`` per position, replacing ``delete_count`` characters with ``replacement``."""

    def edit_at(position: Column) -> Column:
        return _hash_if_long(
            concat(
                left(word, position),
                lit(replacement),
                substr(word, position + delete_count + 1),
            )
        )

    return transform(sequence(lit(0), F.length(word) - delete_count), edit_at)


def _hash_if_long(pattern: Column) -> Column:
    """Replace a long pattern with its SHA-256 digest, so that very long tokens do not exhaust memory."""
    return bind_once(
        pattern,
        lambda text: when(F.length(text) < _DIGEST_LENGTH, text).otherwise(
            sha2(text, 256)
        ),
    )


def approx_frequent_phrases(docs: DataFrame) -> DataFrame:
    """Estimate the most frequent bigrams in document bodies, using a top-k sketch to avoid shuffling them."""
    phrases = (
        docs.select(evaluate_once(tokens(col("body")), "tokens"))
        .select("tokens", posexplode("tokens").alias("position", "word"))
        .select(
            concat("word", lit(" "), get("tokens", col("position") + 1)).alias("phrase")
        )
        .dropna()
    )
    partial_sketch = expr(f"approx_top_k_accumulate(phrase, {SKETCH_COUNTERS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})")
    return (
        phrases.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total"))
        # approx_top_k_combine fails on empty input. Grouping by a constant means it never runs in that case.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {int(2 / FREQUENT_SHARE)})")),
        )
        .filter(col("count") >= FREQUENT_SHARE * col("total"))
        .select(col("item").alias("phrase"), col("count").alias("count_estimate"))
    )
