from collections import Counter
from itertools import accumulate

import pytest

from feedsift.llm import queries
from feedsift.llm.mixing import find_thresholds, mix_sources, plan_mix, source_targets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_rows


def test_caps_targets_at_three_passes_and_redistributes_excess(spark):
    # In code point order the weights are 1, 2, 3, 1, 2. "b" and then "a" reach the cap, and "é" has no words.
    sizes = {"Z": 700, "a": 100, "b": 10, "é": 0, None: 190}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]
    plan_rows = plan_mix(
        documents(spark, [*rows, (-1, None, "é"), (-2, "", "é")]), (1, 2, 3)
    ).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx(
        {"Z": 670 / 3, "a": 300, "b": 30, "é": 0, None: 1340 / 3}
    )
    assert {row.source: row.source_size for row in plan_rows} == sizes
    sampled_sizes = {
        source: sum(row.size * row.copies for row in plan_rows if row.source == source)
        for source in sizes
    }
    assert sampled_sizes == {"Z": 220, "a": 300, "b": 30, "é": 0, None: 450}


def test_thresholds_match_sort_based_reference_and_give_nested_samples(spark):
    # The sort keys differ only in their lowest bits, which exercises every level of the histogram.
    sort_keys = sorted((n * n * 37) % 10_007 + (5 << 48) for n in range(300))
    rows = [("s", 1 + key % 9, key) for key in sort_keys]
    keyed_df = spark.createDataFrame(rows, "source string, size long, place long")
    targets = source_targets(keyed_df, {"s": 1}, [0, 0.1, 0.5, 1, 2.7], 3)
    cutoffs = find_thresholds(keyed_df, targets).orderBy("share").collect()
    prefix_sums = list(accumulate((1 + key % 9 for key in sort_keys), initial=0))
    for cutoff in cutoffs:
        remaining_target = cutoff.target - cutoff.passes * cutoff.source_size
        sampled_size = prefix_sums[sum(key < cutoff.threshold for key in sort_keys)]
        assert abs(sampled_size - remaining_target) == min(
            abs(prefix_sum - remaining_target) for prefix_sum in prefix_sums
        )
    assert [cutoff.passes for cutoff in cutoffs] == [0, 0, 0, 1, 2] and cutoffs[
        0
    ].threshold < cutoffs[1].threshold < cutoffs[2].threshold


def test_mix_replicates_rows_according_to_plan(spark):
    rows = (
        [(n, "w " * (n % 7), "big") for n in range(60)]
        + [(None, "a b c", None)] * 2
        + [(70, "no weight", "other")]
    )
    df = with_conflicting_columns(
        documents(
            spark,
            rows + [(80 + n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS)],
        )
    )
    weights = {"big": 1, None: 1}
    mixed_df = mix_sources(df, weights, share=0.5)
    assert mixed_df.columns == df.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    plan_rows = plan_mix(df.repartition(2), weights, share=0.5).collect()
    assert copy_counts == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert copy_counts[None] == 6 and copy_counts[70] == 0


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), (1, 2, 3)).count() == 0


def test_report_meets_targets_without_python_udfs_or_sorts(spark, sample):
    report_df = queries.source_mix(spark, sample.path)
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Sort" not in get_physical_plan(report_df)
    rows = report_df.collect()
    sizes = [
        (row["doc_id"], len(extract_words(row["text"])))
        for row in sample.rows("documents")
    ]
    assert_same_rows([row[:2] for row in rows], sizes)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= 3
