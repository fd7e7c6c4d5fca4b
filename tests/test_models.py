"""Tests for the ML models: held-out accuracy, determinism and degenerate input."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedsift import Store, read_table
from feedsift.learning import expansions, stars, topics
from feedsift.queries import models
from feedsift.queries.examples import TRAINING_END
from tests import brute_force
from tests.odd_rows import article
from tests.support import as_tuples, write_tables


def write_search_docs(directory, bodies):
    return write_tables(
        directory,
        search_docs=[{"search_id": i, "body": body} for i, body in enumerate(bodies)],
    )


def test_star_model_meets_auc_threshold_on_held_out_articles(spark, large_sample):
    scores = dict(models.predict_starred(spark, large_sample.path).collect())
    held_out = [
        row
        for row in large_sample.rows("articles")
        if (row["published_epoch"] or 0) >= TRAINING_END
    ]
    assert sorted(scores) == sorted(row["article_id"] for row in held_out)
    assert all(0 < score < 1 for score in scores.values())
    pos_scores = [
        scores[row["article_id"]] for row in held_out if row["starred_flag"] == 1
    ]
    neg_scores = [
        scores[row["article_id"]] for row in held_out if row["starred_flag"] == 0
    ]
    roc_auc = sum(pos > neg for pos in pos_scores for neg in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )
    assert roc_auc > 0.7


def test_star_scores_depend_only_on_text_feed_and_author(spark, sample, tmp_path):
    articles = read_table(spark, sample.path, "articles")
    store_a = Store(spark, str(tmp_path / "first"))
    store_b = Store(spark, str(tmp_path / "second"))
    stars.train_star_model(store_a, articles)
    stars.train_star_model(store_b, articles.repartition(5))
    features = articles.select(
        "article_id", "title", "summary", "feed_name", "author"
    ).repartition(3)
    assert as_tuples(stars.star_scores(store_a, articles)) == as_tuples(
        stars.star_scores(store_b, features)
    )


def test_every_document_with_tokens_gets_labeled_topic(spark, data):
    docs = data.rows("search_docs")
    doc_tokens = {
        doc["search_id"]: brute_force.tokens(doc["title"])
        + brute_force.tokens(doc["body"])
        for doc in docs
    }
    rows = models.topic_clusters(spark, data.path).collect()
    assert sorted(row.search_id for row in rows) == sorted(
        doc_id for doc_id in doc_tokens if doc_tokens[doc_id]
    )
    tokens_by_topic = defaultdict(set)
    for row in rows:
        tokens_by_topic[row.topic, row.topic_words].update(doc_tokens[row.search_id])
    assert len(tokens_by_topic) == len({topic for topic, _ in tokens_by_topic})
    for (topic, label), tokens in tokens_by_topic.items():
        assert (
            0 <= topic < 8
            and 1 <= len(label.split()) == len(tokens.intersection(label.split())) <= 5
        )


def test_topics_align_with_feeds_without_feed_labels(spark, sample):
    docs = read_table(spark, sample.path, "search_docs").select(
        "search_id", "title", "body"
    )
    rows = as_tuples(topics.topic_clusters(docs))
    assert rows == as_tuples(topics.topic_clusters(docs.repartition(5)))
    topic_by_id = {search_id: topic for search_id, topic, _ in rows}
    assert max(Counter(topic_by_id.values()).values()) <= 0.3 * len(rows)
    topic_counts_by_feed = defaultdict(Counter)
    for doc in sample.rows("search_docs"):
        if doc["feed_name"] and doc["search_id"] in topic_by_id:
            topic_counts_by_feed[doc["feed_name"]][topic_by_id[doc["search_id"]]] += 1
    large_feeds = [
        counts for counts in topic_counts_by_feed.values() if counts.total() >= 20
    ]
    assert sum(max(counts.values()) for counts in large_feeds) >= 0.8 * sum(
        counts.total() for counts in large_feeds
    )


@pytest.mark.parametrize("bodies", [["alone"], ["same", "same"], ["one", "two", "one"]])
def test_topic_clusters_handle_tiny_corpus(spark, tmp_path, bodies):
    corpus = write_search_docs(tmp_path, bodies)
    rows = sorted(models.topic_clusters(spark, corpus.path).collect())
    assert [row.topic_words for row in rows] == bodies


def test_document_with_only_rare_terms_gets_topic_containing_them(spark, tmp_path):
    rng = random.Random(1)
    bodies = [
        " ".join([f"t{n % 8}w{rng.randrange(200)}" for _ in range(30)] + [f"rare{n}"])
        for n in range(800)
    ]
    corpus = write_search_docs(
        tmp_path, bodies + [f"rare{n} rare{n + 8}" for n in range(8)]
    )
    topic_by_id = {
        row.search_id: row.topic
        for row in models.topic_clusters(spark, corpus.path).collect()
    }
    assert len(set(topic_by_id.values())) == 8 and all(
        topic == topic_by_id[n % 8] for n, topic in topic_by_id.items()
    )


def test_expansions_find_rare_synonyms_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(2)
    bodies = [
        " ".join(f"w{rng.randrange(25_000)}" for _ in range(40)) for _ in range(2_000)
    ]
    contexts = [
        " ".join([*body.split()[:4], "{}", *body.split()[4:8]]) for body in bodies[:4]
    ]
    synonym_bodies = [ctx.format("zither") for ctx in contexts[:3]] + [
        ctx.format("zink") for ctx in contexts[1:]
    ]
    corpus = write_search_docs(tmp_path, bodies + synonym_bodies)
    learned_expansions = models.learned_search_expansions(spark, corpus.path)
    top_alternatives = dict(
        learned_expansions.filter("alternative_rank = 1")
        .select("term", "alternative")
        .collect()
    )
    assert (
        set(top_alternatives) == {"zither", "zink", *" ".join(bodies).split()}
        and len(top_alternatives) > 20_000
    )
    assert (top_alternatives["zither"], top_alternatives["zink"]) == ("zink", "zither")


def test_expansions_reach_90_percent_neighbor_recall_with_split_cells(
    spark, large_sample, monkeypatch
):
    monkeypatch.setattr(expansions, "TILE_WORDS", 512)
    monkeypatch.setattr(expansions, "PIVOTS_PER_PASS", 200)
    docs = read_table(spark, large_sample.path, "search_docs", spread=True)
    terms, vectors = (
        expansions.word_vectors(docs).toArrow().sort_by("term").to_pydict().values()
    )
    unit_vectors = np.array(
        [np.frombuffer(vector, np.int8) for vector in vectors], np.float32
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    query_indices = np.arange(0, len(terms), 10)
    similarities = unit_vectors[query_indices] @ unit_vectors.T
    similarities[np.arange(len(query_indices)), query_indices] = -1
    exact_knn = np.argpartition(similarities, -expansions.ALTERNATIVES, axis=1)[
        :, -expansions.ALTERNATIVES :
    ]

    actual = set(
        as_tuples(expansions.search_expansions(docs).select("term", "alternative"))
    )
    recall = np.mean(
        [
            (terms[i], terms[j]) in actual
            for i, indices in zip(query_indices, exact_knn)
            for j in indices
        ]
    )
    assert len(terms) > 10_240 and recall >= 0.9


def test_expansions_are_ranked_and_deterministic(spark, data):
    rows = as_tuples(models.learned_search_expansions(spark, data.path))
    assert rows == as_tuples(
        expansions.search_expansions(
            read_table(spark, data.path, "search_docs").repartition(3)
        )
    )
    similarities = defaultdict(list)
    for term, rank, alternative, similarity in rows:
        assert term != alternative and rank == len(similarities[term]) + 1
        assert 0 < similarity <= min(similarities[term], default=1)
        similarities[term].append(similarity)
