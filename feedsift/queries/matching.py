"""Queries that run individual searches or small sets of searches over the full corpus."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsift.jobs import maintenance
from feedsift.jobs import searches as search_jobs
from feedsift.operators import content, insights, listings
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.queries.examples import (
    ARTIFICIAL_INTELLIGENCE,
    CLIMATE_CHANGE,
    CYCLING,
    CYCLING_WORDS,
    LARGEST_FEED,
)
from feedsift.search.conditions import Condition, near, phrase, prefix, starts, term
from feedsift.search.corpus import Corpus
from feedsift.sources.tables import read_table

_MATCH_COLUMNS = ("article_id", "search_id", "title")


def _select_matches(corpus: Corpus, condition: Condition) -> DataFrame:
    return corpus.matches(condition).select(*_MATCH_COLUMNS)


def _select_labelled_matches(
    corpus: Corpus, label: str, conditions: Mapping[str, Condition]
) -> DataFrame:
    return corpus.labelled_matches(conditions).select(
        col("label").alias(label), *_MATCH_COLUMNS
    )


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest starred articles matching ``AI OR artificial intelligence``, with excerpts."""
    return search_jobs.search(
        spark, data_dir, ARTIFICIAL_INTELLIGENCE, status="starred", limit=5
    )


def search_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest articles matching ``bike`` in the largest feed."""
    return listings.listing(
        Corpus.open(spark, data_dir).search(term("bike"), feed=LARGEST_FEED)
    )


def search_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest articles about cycling with their full text."""
    corpus = Corpus.open(spark, data_dir)
    articles = content.with_content(
        corpus.whole_articles(corpus.search(CYCLING, limit=5))
    )
    return articles.select(
        "result_rank", "article_id", content.shown_title(), "content_source", "content"
    )


def search_each_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest articles matching ``bike`` per feed."""
    ranked = Corpus.open(spark, data_dir).search_each_feed(term("bike"))
    return ranked.select("feed_name", "result_rank", "article_id", "title")


def searchable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles available to keyword search, using tables bucketed on the join key."""
    return maintenance.bucket_corpus(
        spark, data_dir, new_scratch_path(spark, "linked")
    ).select(*_MATCH_COLUMNS)


def match_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching articles for each of three single-term queries."""
    conditions = {word: term(word) for word in ("bicycle", "Café", "gravel")}
    return _select_labelled_matches(
        Corpus.open(spark, data_dir), "search_word", conditions
    )


def match_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles matching ``gravel AND bicycle``."""
    return _select_matches(
        Corpus.open(spark, data_dir), term("gravel") & term("bicycle")
    )


def match_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles matching ``bicycle OR bike OR cycling``."""
    return _select_matches(Corpus.open(spark, data_dir), CYCLING)


def match_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles matching ``javascript NOT react``."""
    return _select_matches(
        Corpus.open(spark, data_dir), term("javascript") - term("react")
    )


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles holding the phrase ``"climate change"``."""
    return _select_matches(Corpus.open(spark, data_dir), CLIMATE_CHANGE)


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles matching a term-prefix or phrase-prefix query."""
    patterns = {"bik*": prefix("bik"), "steel + fra*": prefix("steel fra")}
    return _select_labelled_matches(Corpus.open(spark, data_dir), "pattern", patterns)


def match_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles matching proximity queries on terms or phrases."""
    patterns = {
        "NEAR(bicycle steel)": near("bicycle", "steel"),
        'NEAR("climate change" ocean carbon, 5)': near(
            "climate change", "ocean", "carbon", distance=5
        ),
    }
    return _select_labelled_matches(Corpus.open(spark, data_dir), "pattern", patterns)


def match_in_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles containing ``bike`` within or outside selected fields."""
    bike = term("bike")
    scopes = {
        "title": bike.within("title"),
        "author_or_feed": bike.within("author", "feed_name"),
        "outside_title": bike.outside("title"),
        "nested": bike.within("title", "body").within("author", "body"),
    }
    return _select_labelled_matches(Corpus.open(spark, data_dir), "scope", scopes)


def match_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles in which a field starts with a given term or phrase."""
    patterns = {"^the": starts("the"), '^"climate change"': starts("climate change")}
    return _select_labelled_matches(Corpus.open(spark, data_dir), "pattern", patterns)


def match_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles matching nested term, phrase, prefix, proximity, field and negated conditions."""
    ai_condition = term("ai") | phrase("artificial intelligence")
    subtopic_condition = prefix("mod").within("title") | near(
        "robot", "data", distance=3
    )
    return _select_matches(
        Corpus.open(spark, data_dir),
        (ai_condition & subtopic_condition) - (term("chip") & term("vision")),
    )


def match_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for four query types, using a newly built index instead of scanning the text."""
    index_dir = new_scratch_path(spark, "index")
    maintenance.build_index(spark, data_dir, index_dir)
    patterns = {
        "javascript NOT react": term("javascript") - term("react"),
        '"climate change"': CLIMATE_CHANGE,
        "title : bik*": prefix("bik").within("title"),
        "NEAR(bicycle steel)": near("bicycle", "steel"),
    }
    return _select_labelled_matches(
        Corpus.open(spark, data_dir, index_dir), "pattern", patterns
    )


def match_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a highlighted body snippet for each article about cycling."""
    snippets = Corpus.open(spark, data_dir).snippets(CYCLING)
    return snippets.select(
        "article_id",
        col("hit_count").alias("body_hits"),
        "excerpt_tokens",
        "matched_text",
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles about cycling by feed, author, read status and starred status."""
    return insights.search_facets(Corpus.open(spark, data_dir), CYCLING)


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that mention each of three topics per month."""
    topics = {topic: phrase(topic) for topic in ("ai", "climate change", "javascript")}
    return insights.keyword_trend(Corpus.open(spark, data_dir), topics)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 articles about cycling by BM25 score."""
    return insights.ranked_search(Corpus.open(spark, data_dir), CYCLING_WORDS)


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty terms most typical of the search rows about climate change."""
    return insights.related_terms(
        read_table(spark, data_dir, "search_docs", spread=True), CLIMATE_CHANGE
    )
