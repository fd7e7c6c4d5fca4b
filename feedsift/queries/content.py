"""Queries that extract, export and fetch articles' full text."""

from pyspark.sql import Column, DataFrame, SparkSession

from feedsift.functions import markup
from feedsift.jobs import articles as article_jobs
from feedsift.operators import content
from feedsift.plans.checkpoints import new_scratch_path
from feedsift.queries.examples import POPULAR_ARTICLE
from feedsift.sources.tables import read_table


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread=True)


def _extract_html_text() -> Column:
    return markup.strip_tags(markup.inflate("html_zlib")["html"])


def inflate_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress each article's HTML, reporting the reason for any failure."""
    return content.inflated_html(_read_articles(spark, data_dir))


def untagged_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text after the first extraction step: replacing HTML tags with spaces."""
    return _read_articles(spark, data_dir).select(
        "article_id", _extract_html_text().alias("text")
    )


def decoded_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text after the second extraction step: decoding HTML entities."""
    return _read_articles(spark, data_dir).select(
        "article_id", markup.decode_entities(_extract_html_text()).alias("text")
    )


def collapsed_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text after the final extraction step: collapsing whitespace."""
    normalized_text = markup.collapse_whitespace(
        markup.decode_entities(_extract_html_text())
    )
    return _read_articles(spark, data_dir).select(
        "article_id", normalized_text.alias("text")
    )


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of all articles to a table and read it back."""
    return article_jobs.extract_text(spark, data_dir, new_scratch_path(spark, "texts"))


def resolve_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text from its HTML, falling back to its summary and then a placeholder message."""
    return content.with_content(_read_articles(spark, data_dir)).select(
        "article_id", "content_source", "content"
    )


def article_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each article as a formatted document and read the export back."""
    return article_jobs.export_documents(
        spark, data_dir, new_scratch_path(spark, "documents")
    )


def content_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per feed with full text, only a summary, no content, or a corrupt blob."""
    return content.content_health(_read_articles(spark, data_dir))


def fetch_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the most requested article with its formatted document."""
    return content.fetch(read_table(spark, data_dir, "articles"), POPULAR_ARTICLE)


def fetch_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all requested articles with their content."""
    return article_jobs.fetch_many(
        spark, data_dir, data_dir, new_scratch_path(spark, "fetched")
    )


def fetch_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched fetch requests with their failure reasons."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return content.fetch_missing(requests, read_table(spark, data_dir, "articles"))
