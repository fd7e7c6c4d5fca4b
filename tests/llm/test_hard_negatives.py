import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from feedsift.llm import queries_sql, sign_codes
from feedsift.llm.hard_negatives import index_vectors, mine_hard_negatives
from feedsift.llm.queries import build_hard_negative_report
from feedsift.llm.sign_codes import SignCodes
from feedsift.llm.tables import read_table
from tests.llm.corpora import (
    run_duckdb_query,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("label", pa.int32()),
        ("embedding", pa.list_(pa.float64())),
    ]
)


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def run_mining(spark, rows, **options):
    index = index_vectors(with_conflicting_columns(table(spark, rows)).repartition(3))
    return mine_hard_negatives(index, col("vec_id") % 10 == 0, **options)


def make_clustered_vectors(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    return (centroids + spread * rng.normal(size=(count, dimensions))) / math.sqrt(
        dimensions
    )


def reference_hard_negatives(rows):
    non_null_rows = {
        (vec_id, label, tuple(vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
    }
    finite_rows = [
        row
        for row in non_null_rows
        if all(x is not None and math.isfinite(x) for x in row[2])
    ]

    def clamp_to_int64(value):
        return min(max(value, -(2**63)), 2**63 - 1)

    quantized = [
        (vec_id, label, [clamp_to_int64(math.floor(256 * x)) for x in vector])
        for vec_id, label, vector in finite_rows
    ]
    for anchor_id, anchor_label, anchor in [
        row for row in quantized if row[0] % 10 == 0
    ]:
        scored = [
            (clamp_to_int64(sum(x * y for x, y in zip(anchor, vector))), *row)
            for *row, vector in quantized
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:5], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@given(
    arrays(
        np.int64,
        st.tuples(st.just(6), st.integers(1, 140)),
        elements=st.integers(-(10**6), 10**6),
    )
)
def test_bounds_contain_exact_inner_product(vectors):
    for vector, rotated in zip(vectors, sign_codes.rotate(vectors)):
        estimate, radius = sign_codes.estimate_inner_product_bounds(
            rotated, SignCodes.of(vectors)
        )
        assert (np.abs(vectors @ vector - estimate) <= radius).all()


def test_bounds_prune_most_rows_from_other_clusters():
    vectors = np.floor(256 * make_clustered_vectors(2_000, 128, 0.2))
    estimate, radius = sign_codes.estimate_inner_product_bounds(
        sign_codes.rotate(vectors)[0], SignCodes.of(vectors)
    )
    scores = vectors @ vectors[0]
    assert np.corrcoef(estimate, scores)[0, 1] > 0.9
    assert np.mean(estimate + radius < np.sort(scores)[-6]) > 0.85


def test_selects_and_ranks_negatives_within_score_range(spark):
    # The anchor quantizes to 1, so each row's score is its single component. The first positive's score range is 80 to 100.
    scores = {10: (0, 1), 1: (0, 100), 2: (0, -5)}
    scores |= {3: (1, 101), 4: (1, 100), 6: (2, 80), 5: (1, 80), 7: (1, 79), 8: (1, -5)}
    rows = [(vec_id, label, [score / 256]) for vec_id, (label, score) in scores.items()]
    assert_same_rows(
        run_mining(spark, rows),
        [(10, 1, 1, 4, 100, 100), (10, 1, 2, 5, 100, 80), (10, 1, 3, 6, 100, 80)],
    )


@pytest.mark.parametrize(
    "dimensions, spread, tile_rows", [(8, 5, 25), (70, 0.2, 10_000)]
)
def test_mining_matches_brute_force_for_any_tile_size(
    spark, dimensions, spread, tile_rows
):
    rows = [
        (i, i % 3, list(vector))
        for i, vector in enumerate(make_clustered_vectors(600, dimensions, spread))
    ]
    expected = list(reference_hard_negatives(rows))
    assert len(expected) > 1_000
    assert_same_rows(run_mining(spark, rows, tile_components=64 * tile_rows), expected)


def test_raising_pruning_threshold_in_large_tiles_preserves_results(spark):
    vectors = make_clustered_vectors(9_000, 16, 0.3)
    rows = [
        (10 * i + (i > 20), i % 3, list(vector)) for i, vector in enumerate(vectors)
    ]
    assert_same_rows(run_mining(spark, rows), reference_hard_negatives(rows))


def test_handles_edge_case_rows_ties_and_heavily_duplicated_vector(spark):
    vectors = [list(vector) for vector in np.round(make_clustered_vectors(90, 3, 1), 1)]
    rows = [(i - 20, i % 4, vectors[i if i % 3 else 0]) for i in range(90)]
    rows += [
        (None, 1, vectors[0]),
        (100, None, vectors[0]),
        (110, 1, None),
        (120, 1, [1.0, None, 1.0]),
    ]
    rows += [
        (130, 1, [math.nan, 1.0]),
        (140, 2, [math.inf]),
        (150, 1, []),
        (160, 2, [0.0, 0.0, 0.0]),
        (170, 3, [0.5]),
    ]
    rows += [
        (180, 0, [1e30, 1.0]),
        (181, 0, [1e9, 0.0, 0.0, 2.0]),
        (182, 1, [-1e30]),
        (183, 1, [9e8]),
        *rows[:12],
    ]
    rows += [(10, 1, vectors[5])]
    assert_same_rows(run_mining(spark, rows), reference_hard_negatives(rows))


@pytest.mark.parametrize("labels", [{}, {1: 1}, {10: 1, 11: 1}, {10: 1, 11: 2}])
def test_returns_no_rows_when_anchor_positive_or_negative_is_missing(spark, labels):
    assert run_mining(spark, [(*row, [1.0]) for row in labels.items()]).count() == 0


def test_report_matches_reference_sql_without_cross_join(spark, large_sample):
    report_df = build_hard_negative_report(
        read_table(spark, large_sample.path, "embeddings")
    )
    assert "Cartesian" not in get_physical_plan(
        report_df
    ) and "NestedLoop" not in get_physical_plan(report_df)
    assert_same_rows(
        report_df, run_duckdb_query(large_sample.path, queries_sql.HARD_NEGATIVES)
    )
