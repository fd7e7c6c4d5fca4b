"""Predict how likely the reader is to star an article from its words, feed and author.

The model is a damped naive Bayes: each feature's weight is the log-odds ratio between its star
rate and the overall star rate. The weights are computed in one aggregation and stored as a table,
so the feature set can cover the entire corpus vocabulary.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    size,
    sqrt,
    struct,
    transform,
)

from feedsift.functions.arrays import bind_once
from feedsift.search.text import all_tokens
from feedsift.sources.store import Store

# Pseudo-count that smooths each feature's star rate towards the overall rate.
PRIOR_ARTICLES = 20

# The author is strongly correlated with the feed, so it is down-weighted.
FEED_STRENGTH = 1.0
AUTHOR_STRENGTH = 0.5

_BASELINE_PREFIX = "baseline:"


def _features() -> Column:
    """Build an article's features as ``array<struct<feature, strength>>``.

    Words are far from independent, so each is scaled by 1 / sqrt(number of distinct words).
    """

    def make_feature(name: Column, strength: Column | float) -> Column:
        return struct(name.alias("feature"), lit(strength).alias("strength"))

    def make_word_features(words: Column) -> Column:
        return transform(words, lambda word: make_feature(word, 1 / sqrt(size(words))))

    source_features = array(
        make_feature(concat(lit("feed:"), "feed_name"), FEED_STRENGTH),
        make_feature(concat(lit("author:"), "author"), AUTHOR_STRENGTH),
    )
    return concat(
        source_features,
        bind_once(array_distinct(all_tokens(["title", "summary"])), make_word_features),
    )


def train_star_model(store: Store, articles: DataFrame) -> None:
    """Train on the articles whose star flag is 0 or 1, and save the model in ``store``.

    If either class is missing, the model gives every article the same score.
    """
    labelled = articles.filter(col("starred_flag").isin(0, 1))
    is_starred = col("starred_flag") == 1
    total_count, starred_count = labelled.agg(count("*"), count_if(is_starred)).first()
    prior_rate = (starred_count + 1) / (total_count + 2)
    baseline = math.log(prior_rate / (1 - prior_rate))

    smoothed_rate = (count_if(is_starred) + PRIOR_ARTICLES * prior_rate) / (
        count("*") + PRIOR_ARTICLES
    )
    weights = (
        labelled.select("starred_flag", inline(_features()))
        .filter(col("feature").isNotNull() & lit(0 < starred_count < total_count))
        .groupBy("feature")
        .agg((log(smoothed_rate / (1 - smoothed_rate)) - baseline).alias("weight"))
    )
    baseline_row = store.spark.range(1, numPartitions=1).select(
        lit(_BASELINE_PREFIX), lit(baseline)
    )
    store.publish("star_model", weights.union(baseline_row))


def star_scores(store: Store, articles: DataFrame) -> DataFrame:
    """Compute each article's ``star_score`` (0 to 1) with the saved model. Unseen features have zero weight."""
    model = store.read("star_model")
    baseline = model.filter(col("feature") == _BASELINE_PREFIX).first()["weight"]
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_sum = F.sum(
        (coalesce("weight", lit(0.0)) * col("strength")).cast("decimal(18, 12)")
    )
    return (
        articles.select("article_id", inline(_features()))
        .join(model, "feature", "left")
        .groupBy("article_id")
        .agg((1 / (1 + exp(-baseline - weighted_sum))).alias("star_score"))
    )
