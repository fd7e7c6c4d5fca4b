"""Tests that sketch-based estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from feedsift.queries import feeds, indexing
from tests import brute_force


@pytest.fixture(params=["large_sample", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_sources(spark, data):
    articles_by_period = defaultdict(list, all=[])
    for row in data.rows("articles"):
        if row["archived_flag"] == 0:
            articles_by_period["all"].append(row)
            articles_by_period[
                (brute_force.format_utc(row["published_epoch"]) or "unknown")[:7]
            ].append(row)
    rows = feeds.approx_distinct_sources(spark, data.path).collect()
    assert sorted(row.period for row in rows) == sorted(articles_by_period)
    for period, count, *estimates in rows:
        assert count == len(articles_by_period[period])
        for name, estimate in zip(("feed_name", "author", "url"), estimates):
            exact_count = len(
                {row[name] for row in articles_by_period[period]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.02 * exact_count


def test_approx_read_delays(spark, data):
    delays_by_feed = defaultdict(list)
    for row in data.rows("articles"):
        read_epoch = row["read_epoch"]
        published_epoch = row["published_epoch"]
        is_eligible = (
            row["archived_flag"] == 0 and row["feed_name"] and row["read_flag"] == 1
        )
        if (
            is_eligible
            and None not in (read_epoch, published_epoch)
            and 0 <= read_epoch - published_epoch < math.inf
        ):
            delays_by_feed[row["feed_name"]].append(read_epoch - published_epoch)
    rows = feeds.approx_read_delays(spark, data.path).collect()
    assert sorted(row.feed_name for row in rows) == sorted(delays_by_feed)
    for feed, count, *percentiles in rows:
        assert count == len(delays_by_feed[feed]) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                value in sorted(delays_by_feed[feed])[max(min_rank, 1) - 1 : max_rank]
            )


def test_approx_frequent_phrases(spark, data):
    tokenized_bodies = [
        brute_force.tokens(doc["body"]) for doc in data.rows("search_docs")
    ]
    exact_counts = Counter(
        " ".join(bigram) for tokens in tokenized_bodies for bigram in pairwise(tokens)
    )
    total = exact_counts.total()
    estimates = dict(indexing.approx_frequent_phrases(spark, data.path).collect())
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.0005 * total
    } <= set(estimates)
    for phrase, estimate in estimates.items():
        assert exact_counts[phrase] >= 0.0004 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.00005 * total
