"""Tests for link extraction, PageRank and story threads."""

import random

import numpy as np
import pytest

from feedsift.operators import links as link_operators
from feedsift.plans import components, joins
from feedsift.queries import links
from tests import brute_force
from tests.support import assert_same_rows, physical_plan


def get_link_edges(data) -> set[tuple[str, str]]:
    return {
        (source, target)
        for source, _, _, target in brute_force.links(data)
        if target not in (None, source)
    }


def reference_pagerank(ids: list[str], edges: set[tuple[str, str]]) -> list[tuple]:
    """Compute PageRank by power iteration, with enough iterations to converge in double precision."""
    node_index = {node_id: i for i, node_id in enumerate(ids)}
    num_nodes = len(ids)
    sources, targets = (
        np.array([[node_index[node_id] for node_id in edge] for edge in edges], int)
        .reshape(-1, 2)
        .T
    )
    out_degree = np.bincount(sources, minlength=num_nodes)
    in_degree = np.bincount(targets, minlength=num_nodes)
    scores = np.ones(num_nodes)
    for _ in range(400):
        contributions = np.bincount(
            targets, scores[sources] / out_degree[sources], num_nodes
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degree == 0].sum() / max(num_nodes, 1)
        )
    return list(zip(ids, in_degree.tolist(), out_degree.tolist(), scores.tolist()))


def reference_threads(ids: list[str], edges: set[tuple[str, str]]) -> list[tuple]:
    threads = {node_id: {node_id} for node_id in ids}
    for source, target in edges:
        merged = threads[source] | threads[target]
        threads.update(dict.fromkeys(merged, merged))
    return [(node_id, min(thread), len(thread)) for node_id, thread in threads.items()]


def test_article_links(spark, data):
    assert_same_rows(links.article_links(spark, data.path), brute_force.links(data))


def test_article_link_rank(spark, data):
    expected = reference_pagerank(
        list(brute_force.articles_by_id(data)), get_link_edges(data)
    )
    assert_same_rows(
        links.article_link_rank(spark, data.path),
        expected,
        tolerance=link_operators.RANK_TOLERANCE,
    )


def test_pagerank_converges_on_cyclic_graph_with_bounded_plan_size(
    spark, checkpointed_plans
):
    ids = list("abcde")
    edges = {("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("b", "a"), ("a", "d")}
    ranks = link_operators.compute_pagerank(
        spark.createDataFrame([(node_id,) for node_id in ids], "article_id string"),
        spark.createDataFrame(sorted(edges), "source string, target string"),
        tolerance=1e-3,
    )
    assert (
        max(
            plan.count("Scan ExistingRDD")
            for plan in [*checkpointed_plans, physical_plan(ranks)]
        )
        == 3
    )
    assert len(checkpointed_plans) > 10
    assert_same_rows(ranks, reference_pagerank(ids, edges), tolerance=1e-3)


def test_story_threads(spark, data):
    expected = reference_threads(
        list(brute_force.articles_by_id(data)), get_link_edges(data)
    )
    assert_same_rows(links.story_threads(spark, data.path), expected)


@pytest.mark.parametrize("rows_per_split", [20, joins.ROWS_PER_SPLIT])
def test_story_threads_handle_long_chain_and_high_degree_node(
    spark, monkeypatch, rows_per_split
):
    monkeypatch.setattr(joins, "ROWS_PER_SPLIT", rows_per_split)
    monkeypatch.setattr(components, "EDGES_PER_TASK", rows_per_split)
    ids = [f"a{number:03}" for number in random.Random(3).sample(range(500), 500)]
    edges = {
        *zip(ids[:299], ids[1:300]),
        *[(leaf_id, ids[300]) for leaf_id in ids[301:490]],
        (ids[1], ids[0]),
    }
    threads = link_operators.find_story_threads(
        spark.createDataFrame([(node_id,) for node_id in ids], "article_id string"),
        spark.createDataFrame(sorted(edges), "source string, target string"),
    )
    assert_same_rows(threads, reference_threads(ids, edges))
