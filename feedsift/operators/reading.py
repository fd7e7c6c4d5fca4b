"""Reading activity metrics over time and per feed."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from feedsift.functions.times import is_finite, utc_day, format_utc_month
from feedsift.operators import filters
from feedsift.plans.ranking import number_rows

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Percentiles have a relative rank error of at most 1/2,000, and an HLL sketch with 2^16 buckets has a
# standard error of 0.4%.
PERCENTILE_ACCURACY = 2_000
SKETCH_BITS = 16

# Pre-aggregate each month's sketches into this many groups, so no task receives one from every input split.
SKETCH_GROUPS = 256


def read_delay() -> Column:
    """Return the seconds from publication to reading, or null if unread, undated or read before publication."""
    read_epoch = col("read_epoch")
    published_epoch = col("published_epoch")
    is_valid = (
        filters.has_status("read")
        & is_finite(read_epoch)
        & is_finite(published_epoch)
        & (read_epoch >= published_epoch)
    )
    return when(is_valid, read_epoch - published_epoch)


def _select_read_delays(articles: DataFrame) -> DataFrame:
    feed_articles = filters.with_named_feed(filters.live(articles))
    return feed_articles.select(
        "feed_name", read_delay().alias("delay"), "article_id"
    ).dropna(subset="delay")


def compute_median_delays(articles: DataFrame) -> DataFrame:
    """Compute the exact ``median_delay`` for each feed.

    All delays are numbered in one distributed sort and the middle rows are selected by row number,
    so even a heavily skewed feed is never processed by a single task.
    """
    numbered_df = number_rows(
        _select_read_delays(articles), ["feed_name", "delay", "article_id"], "number"
    ).rows
    endpoint_sums = numbered_df.groupBy("feed_name").agg(
        (F.min("number") + F.max("number")).alias("ends")
    )
    median_positions = endpoint_sums.select(
        explode(expr("array(ends div 2, (ends + 1) div 2)")).alias("number")
    )
    median_rows = numbered_df.join(median_positions, "number", "left_semi")
    return median_rows.groupBy("feed_name").agg(avg("delay").alias("median_delay"))


def feed_reading_profile(articles: DataFrame) -> DataFrame:
    """Compute article, read and starred counts, read share and median read delay for each feed."""
    counts = (
        filters.with_named_feed(filters.live(articles))
        .groupBy("feed_name")
        .agg(
            F.count("*").alias("article_count"),
            count_if(filters.has_status("read")).alias("read_count"),
            count_if(filters.has_status("starred")).alias("starred_count"),
        )
        .withColumn("read_share", col("read_count") / col("article_count"))
    )
    return counts.join(compute_median_delays(articles), "feed_name", "left")


def approx_read_delays(articles: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the time from publication to reading for each feed."""
    estimates = percentile_approx(
        "delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = [
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        _select_read_delays(articles)
        .groupBy("feed_name")
        .agg(F.count("*").alias("delay_count"), *percentiles)
    )


def approx_distinct_sources(articles: DataFrame) -> DataFrame:
    """Estimate distinct feed, author and URL counts per month, for ``unknown`` dates and overall (``all``).

    HLL sketches are built once per month and then merged to produce the overall row.
    """
    source_columns = {
        "feed_estimate": "feed_name",
        "author_estimate": "author",
        "url_estimate": "url",
    }

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        value = col(source_columns[name])
        return hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_BITS
        ).alias(name)

    def merge_sketches(sketches: GroupedData) -> DataFrame:
        count = coalesce(F.sum("article_count"), lit(0)).alias("article_count")
        return sketches.agg(
            count, *[hll_union_agg(name).alias(name) for name in source_columns]
        )

    month = coalesce(format_utc_month(col("published_epoch")), lit("unknown"))
    partial_sketches = (
        filters.live(articles)
        .withColumns({"period": month, "group": spark_partition_id() % SKETCH_GROUPS})
        .groupBy("period", "group")
        .agg(F.count("*").alias("article_count"), *map(build_sketch, source_columns))
    )
    monthly_df = merge_sketches(partial_sketches.groupBy("period"))
    overall_df = merge_sketches(monthly_df.groupBy()).withColumn("period", lit("all"))
    return monthly_df.unionByName(overall_df).withColumns(
        {name: hll_sketch_estimate(name) for name in source_columns}
    )


def backlog_by_day(articles: DataFrame) -> DataFrame:
    """Count the articles published and read per UTC day, along with the running unread backlog."""
    arrival_day = utc_day(col("published_epoch"))
    cleared_day = when(
        filters.has_status("read"), greatest(arrival_day, utc_day(col("read_epoch")))
    )
    valid_articles = filters.live(articles).filter(
        col("read_flag").isin(0, 1) & arrival_day.isNotNull()
    )
    daily_counts = (
        valid_articles.select(
            posexplode(array(arrival_day, cleared_day)).alias("event", "day")
        )
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            count_if(col("event") == 0).alias("arrived"),
            count_if(col("event") == 1).alias("cleared"),
        )
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of article count.
    backlog = F.sum(col("arrived") - col("cleared")).over(Window.orderBy("day"))
    return daily_counts.select(
        col("day").cast("string").alias("utc_day"),
        "arrived",
        "cleared",
        backlog.alias("backlog"),
    )
