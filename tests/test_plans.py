"""Tests for the query plan properties needed to scale to a very large corpus."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, spark_partition_id

from feedsift import Corpus, Store, read_table, term
from feedsift.functions import bitmaps
from feedsift.plans import checkpoints, joins
from feedsift.plans.ranking import number_rows
from feedsift.queries import articles, content, feeds, indexing, matching
from feedsift.search import index
from feedsift.search.text import ScannedText
from tests.odd_rows import article
from tests.support import assert_same_rows, column, physical_plan


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_search_pushes_down_filters_and_avoids_python_udfs_and_blobs(
    spark, sample, checkpointed_plans
):
    excerpt_plan = physical_plan(matching.search_articles(spark, sample.path))
    (page_plan,) = checkpointed_plans
    assert (
        "EqualTo(archived_flag,0)" in page_plan
        and "EqualTo(starred_flag,1)" in page_plan
    )
    assert "TakeOrderedAndProject" in page_plan
    assert not re.search(
        "Python|html_zlib|rangepartitioning|Cartesian|NestedLoop",
        page_plan + excerpt_plan,
    )


def test_result_page_ids_are_pushed_down_to_body_and_blob_scans(spark, sample):
    body_plan = physical_plan(matching.search_articles(spark, sample.path))
    assert re.search(r"PushedFilters: .*In\(search_id.*body", body_plan)
    blob_plan = physical_plan(matching.search_with_content(spark, sample.path))
    assert re.search(r"PushedFilters: .*In\(article_id.*html_zlib", blob_plan)


@pytest.mark.parametrize("options", [{"status": "starred"}, {"feed": "Tech"}])
def test_filtered_search_does_not_shuffle_body_text(
    spark, sample, plan_of, plain_shuffles, options
):
    text = ScannedText(read_table(spark, sample.path, "search_docs"))
    corpus = Corpus(read_table(spark, sample.path, "articles"), text)
    exchanges = re.findall(
        r"\) Exchange\nInput .*", plan_of(corpus.search(term("bike"), **options))
    )
    assert len(exchanges) == 2 and "body" not in "".join(exchanges)


@pytest.mark.parametrize(
    "query",
    [
        matching.match_nested,
        matching.match_term,
        matching.keyword_trend,
        indexing.term_dictionary,
    ],
)
def test_text_is_tokenized_once(spark, sample, plan_of, query):
    assert plan_of(query(spark, sample.path)).count("regexp_extract_all") == 1


def test_extraction_evaluates_python_udf_once(spark, sample, plan_of):
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                plan_of(content.content_health(spark, sample.path)),
            )
        )
        == 1
    )


def test_feed_counts_prunes_unused_columns(spark, sample, plan_of):
    assert "struct<feed_name:string,read_flag:int,archived_flag:int>" in plan_of(
        feeds.feed_counts(spark, sample.path)
    )


def test_per_feed_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        matching.search_each_feed(spark, sample.path)
    )


def test_reading_history_avoids_single_partition_window(
    spark, sample, plan_of, plain_shuffles
):
    history = articles.read_history(spark, sample.path)
    assert "Window" not in plan_of(history) and history.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    "feed, indexed", [(None, False), ("Tech", False), (None, True)]
)
def test_hot_search_id_triggers_skew_join(
    spark, tmp_path, plan_of, plain_shuffles, feed, indexed
):
    skewed_articles = spark.range(20_000).selectExpr(
        "md5(string(id)) as article_id",
        "if(id % 3 = 0, id, 0) as search_id",
        "'Tech' feed_name",
        "0 archived_flag",
    )
    docs = spark.range(9).selectExpr(
        "id as search_id", "'' title", "'' author", "'' feed_name", "'bike' body"
    )
    text = ScannedText(docs)
    if indexed:
        index.build_index(Store(spark, str(tmp_path)), docs)
        text = index.IndexedText(Store(spark, str(tmp_path)).snapshot())
    matches = Corpus(skewed_articles, text).matches(term("bike"), feed=feed)
    assert len(matches.collect()) == skewed_articles.filter("search_id < 9").count()
    assert "skew=true" in plan_of(matches)


def test_number_rows_distributes_equal_values_across_partitions(spark, plain_shuffles):
    df = spark.range(4000).select("id", (col("id") % 3 == 0).alias("is_third"))
    numbered, row_count = number_rows(df, ["is_third", desc("id")], "number")
    assert row_count == 4000 and max(numbered.rdd.glom().map(len).collect()) < 1000
    expected = sorted(range(4000), key=lambda value: (value % 3 == 0, -value))
    assert_same_rows(numbered.select("number", "id"), enumerate(expected))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys(
    spark, monkeypatch, plain_shuffles, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SPLIT", 50)
    skewed = spark.range(6000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )
    lookup = spark.range(0, 6000, 2).selectExpr("id as key", "-id as value")
    joined = joins.salted_join(skewed, lookup, "key", how, spread_by="id")
    assert_same_rows(joined, skewed.join(lookup, "key", how))
    partition_sizes = Counter(
        column(joined.withColumn("task", spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_bitmaps_round_trip_distinct_values(spark):
    numbers = [0, 63, 64, bitmaps.BLOCK_SIZE - 1, bitmaps.BLOCK_SIZE, 2**40 + 127]
    df = spark.createDataFrame([(number,) for number in numbers * 2], "number long")
    blocks = df.groupBy(bitmaps.block_index("number").alias("block")).agg(
        bitmaps.bitmap_agg("number").alias("bits")
    )
    assert (
        sorted(column(blocks.select(explode(bitmaps.members("block", "bits"))), "col"))
        == numbers
    )
    assert blocks.agg(F.sum(bitmaps.size("bits"))).first()[0] == len(numbers)


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in checkpoints.new_scratch_path(
        spark, "trial"
    )


def test_checkpoint_directory_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(checkpoints, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    with pytest.raises(RuntimeError, match="every executor"):
        checkpoints.materialize(spark.range(1))
