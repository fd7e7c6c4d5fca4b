"""Search analytics: facets, trends, relevance ranking and related terms."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from feedsift.functions import display
from feedsift.functions.arrays import bind_once, expand_struct
from feedsift.functions.times import format_utc_month
from feedsift.functions.tokens import tokenize_string
from feedsift.operators import filters
from feedsift.operators.listings import MAX_LIMIT, validate_limit
from feedsift.plans.checkpoints import materialize_with_metrics
from feedsift.plans.ranking import top
from feedsift.search.conditions import Condition
from feedsift.search.corpus import Corpus
from feedsift.search.text import all_tokens, matching_labels

# Standard BM25 parameters, and the fallback IDF for terms that occur in at least half of all documents.
BM25_K1 = 1.2
BM25_B = 0.75
MIN_WEIGHT = 0.000001
SCORE_DECIMALS = 9

_ALL_ROWS_KEY = ""


def search_facets(corpus: Corpus, condition: Condition) -> DataFrame:
    """Count search matches by feed, author, read status and starred status."""
    facets = {
        "feed": display.or_else("feed_name"),
        "author": display.or_else("author"),
        "status": display.status_label(),
        "starred": display.starred_label(),
    }
    facet_values = corpus.matches(condition).select(
        *[value.alias(name) for name, value in facets.items()]
    )
    unpivoted = facet_values.unpivot([], list(facets), "facet", "facet_value")
    return unpivoted.groupBy("facet", "facet_value").agg(
        count("*").alias("match_count")
    )


def keyword_trend(corpus: Corpus, topics: Mapping[str, Condition]) -> DataFrame:
    """Compute the count and share of searchable articles that mention each topic, per UTC month."""
    mentions = corpus.text.docs.select(
        "search_id", matching_labels(topics).alias("topics")
    )

    def count_matches(topic: str) -> Column:
        match_count = count_if(array_contains("topics", topic))
        return struct(lit(topic).alias("topic"), match_count.alias("match_count"))

    return (
        filters.live(corpus.articles)
        .select(
            "search_id",
            format_utc_month(col("published_epoch")).alias("published_month"),
        )
        .dropna()
        .join(mentions, "search_id")
        .groupBy("published_month")
        .agg(
            count("*").alias("article_count"),
            array(*map(count_matches, topics)).alias("tallies"),
        )
        .select("published_month", "article_count", inline("tallies"))
        .select("topic", "published_month", "article_count", "match_count")
        .withColumn("match_share", col("match_count") / col("article_count"))
    )


def ranked_search(
    corpus: Corpus, keywords: Sequence[str], limit: int = MAX_LIMIT
) -> DataFrame:
    """Return the top articles containing any of ``keywords``, ranked by BM25 over all four fields."""
    limit = validate_limit(limit)
    terms = list(dict.fromkeys(tokenize_string(" ".join(keywords))))

    def compute_doc_stats(tokens: Column) -> Column:
        term_counts = [
            size(tokens) - size(array_remove(tokens, term)) for term in terms
        ]
        return struct(
            size(tokens).alias("length"),
            array(*term_counts).cast("array<int>").alias("counts"),
        )

    term_freqs = [col("counts")[index] for index in range(len(terms))]
    doc_stats, (doc_count, avg_doc_length, *doc_freqs) = materialize_with_metrics(
        corpus.text.docs.select(
            "search_id", expand_struct(bind_once(all_tokens(), compute_doc_stats))
        ),
        count("*"),
        avg("length"),
        *[count_if(term_freq > 0) for term_freq in term_freqs],
    )

    def score_term(term_freq: Column, doc_freq: int) -> Column:
        idf = math.log((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * col("length") / (avg_doc_length or 1)
        )
        return (
            (idf if idf > 0 else MIN_WEIGHT)
            * term_freq
            * (BM25_K1 + 1)
            / (term_freq + length_norm)
        )

    score = sum(map(score_term, term_freqs, doc_freqs), lit(0.0))
    scored = doc_stats.filter(array_max("counts") > 0).select(
        "search_id", score.alias("score")
    )
    matches = (
        filters.live(corpus.articles)
        .join(scored, "search_id")
        .select("article_id", "score")
    )
    return top(
        matches,
        [F.round("score", SCORE_DECIMALS).desc(), "article_id"],
        limit,
        "result_rank",
    )


def related_terms(docs: DataFrame, condition: Condition, limit: int = 20) -> DataFrame:
    """Return the terms whose share of matching documents most exceeds their share of all documents."""
    # Append an empty sentinel term to every document, so the maximum counts equal the matching and overall totals.
    doc_terms = array_append(array_distinct(all_tokens()), _ALL_ROWS_KEY)
    is_match = size(matching_labels({"match": condition})) > 0
    doc_freqs, (match_count, doc_count) = materialize_with_metrics(
        docs.select(
            expand_struct(struct(is_match.alias("is_match"), doc_terms.alias("terms")))
        )
        .select("is_match", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if("is_match").alias("match_docs"), count("*").alias("all_docs")),
        F.max("match_docs"),
        F.max("all_docs"),
    )

    query_terms = {term for leaf in condition.leaves() for term in leaf.words}
    candidates = doc_freqs.filter(
        (col("match_docs") > 0) & ~col("term").isin(_ALL_ROWS_KEY, *query_terms)
    )
    exact_excess = (
        col("match_docs").cast("decimal(19)") * doc_count
        - col("all_docs").cast("decimal(19)") * match_count
    )
    return top(
        candidates, [exact_excess.desc(), "term"], limit, "term_rank"
    ).withColumn(
        "excess_share",
        try_divide("match_docs", lit(match_count))
        - try_divide("all_docs", lit(doc_count)),
    )
