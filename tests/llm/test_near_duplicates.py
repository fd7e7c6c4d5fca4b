import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm import near_duplicates, order_minhash, queries, shared_pieces
from feedsift.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from feedsift.llm.words import Words
from feedsift.plans import components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_rows

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=45).map(
    lambda values: np.array(values, np.uint32)
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def compute_sketches(*sequences):
    words = Words.of(pa.array([" ".join(sequence) for sequence in sequences]))
    return order_minhash.sketches(words.hashes(), words.offsets, 5, 64)


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{seed}"] * rng.randrange(2)
    return words


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(0, 50))
@settings(deadline=None, max_examples=1000)
def test_banded_distance_matches_full_edit_distance(left, right, limit):
    distance = edit_distance(left.tolist(), right.tolist())
    assert order_minhash.banded_distance(left, right, limit) == (
        distance if distance <= limit else None
    )
    if abs(len(left) - len(right)) <= limit:
        assert order_minhash._diagonal_transition_distance(left, right, limit) == (
            distance if distance <= limit else None
        )
    assert (
        order_minhash.edit_distance_lower_bound(
            order_minhash.histogram(left), order_minhash.histogram(right)[None]
        )
        <= distance
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [random_words(n, 200) for n in range(10)]
    original = sum(blocks, [])
    reordered = sum(blocks[::-1], [])
    sketch, edited_sketch, reordered_sketch = compute_sketches(
        original, apply_random_edits(original, 0, 10), reordered
    )
    sketch_2x, sketch_10x = compute_sketches(blocks[0] * 2, blocks[0] * 10)
    # Reversing the blocks preserves nearly all k-mers, but only one pair in ten keeps its relative order.
    assert (
        (sketch == edited_sketch).mean() > 0.8
        and (sketch == reordered_sketch).mean() < 0.2
        and (sketch_2x == sketch_10x).mean() < 0.2
    )


@pytest.mark.parametrize("tile_words", [near_duplicates.TILE_WORDS, 700])
def test_classes_match_brute_force(spark, monkeypatch, tile_words):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", tile_words)
    monkeypatch.setattr(components, "EDGES_PER_TASK", tile_words // 70)
    stream = random_words(1, 200)
    passage = random_words(2, 40)
    texts = [stream[4 * n : 4 * n + 50] for n in range(20)]
    texts += [apply_random_edits(random_words(3, 60), n, 2) for n in range(25)]
    # These texts share a passage, but only those with a short unique suffix are near duplicates.
    texts += [passage + random_words(100 + n, 6 + n % 9) for n in range(30)]
    texts += [
        passage[20:] + passage[:20],
        random_words(4, 50),
        random_words(4, 40),
        random_words(5, 50),
        random_words(5, 39),
    ]
    random.Random(0).shuffle(texts)

    pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if len({*texts[pair[0]]} & {*texts[pair[1]]}) > 20
    ]
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))
    ]
    classes_df = near_duplicate_classes(
        documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    )
    expected = [
        (n, label, n != label)
        for n, label in enumerate(reference_components(len(texts), edges))
    ]
    assert_same_rows(classes_df.select("doc_id", "class_id", "is_duplicate"), expected)


@pytest.mark.parametrize("similarity, percentages", [(0.8, [80, 85, 90]), (0.6, [60])])
def test_detects_edited_copies_only_at_or_above_similarity_threshold(
    spark, similarity, percentages
):
    def make_pair(seed, percent):
        words = random_words(seed, 300)
        edit_positions = set(
            random.Random(-seed).sample(range(300), 3 * (100 - percent))
        )
        return " ".join(words), " ".join(
            f"e{seed}x{i}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    cases = [
        percent for percent in [percentages[0] - 1, *percentages] for _ in range(300)
    ]
    rows = [
        (2 * n + side, text)
        for n, percent in enumerate(cases)
        for side, text in enumerate(make_pair(n + 1, percent))
    ]
    duplicates = (
        near_duplicate_classes(documents(spark, rows), similarity)
        .filter("is_duplicate")
        .collect()
    )
    assert all(row.class_id == row.doc_id - 1 for row in duplicates)
    duplicate_counts = Counter(cases[row.doc_id // 2] for row in duplicates)
    assert (
        sorted(duplicate_counts) == percentages
        and min(duplicate_counts.values()) >= 0.9 * 300
    )


@given(SEQUENCE_STRATEGY.filter(len), SEQUENCE_STRATEGY.filter(len))
@settings(deadline=None, max_examples=300)
def test_overlap_upper_bound_never_underestimates_shared_words(left, right):
    sides = [
        (np.frombuffer(order_minhash.marks(seq, 0.8)[0], np.uint8), len(seq))
        for seq in (left, right)
    ]
    bound = order_minhash.overlap_upper_bound(
        *[np.array([part]) for side in sides for part in side]
    )
    assert bound[0, 0] >= (Counter(left.tolist()) & Counter(right.tolist())).total()


def make_corpus_with_distant_variants():
    """Return a cluster of near duplicates and a list of texts just below the similarity threshold.

    The cluster contains an original text, 40 close variants, and distant variants that share few of its LSH buckets.
    """
    original = random_words(7, 250)

    def make_variant(seed, num_edits):
        edit_positions = set(
            random.Random(seed).sample(range(len(original)), num_edits)
        )
        return [
            f"e{seed}x{i}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]

    distant = [make_variant(seed, 50) for seed in range(20)]
    distant += [
        make_variant(seed, 42) + random_words(seed, 10) for seed in range(20, 30)
    ]
    original_sketch, *variant_sketches = compute_sketches(original, *distant)
    distant = [
        words
        for words, sketch in zip(distant, variant_sketches)
        if (sketch == original_sketch).any()
    ]
    return [original, *[make_variant(100 + n, 1) for n in range(40)], *distant], [
        make_variant(200 + n, 56) for n in range(10)
    ]


@pytest.mark.parametrize("tile_words", [near_duplicates.TILE_WORDS, 200])
def test_matches_texts_sharing_only_one_large_bucket(spark, monkeypatch, tile_words):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", tile_words)
    cluster, unmatched = make_corpus_with_distant_variants()
    classes_df = near_duplicate_classes(
        documents(
            spark, [(n, " ".join(words)) for n, words in enumerate(cluster + unmatched)]
        )
    )
    expected = [
        (n, 0 if n < len(cluster) else n) for n in range(len(cluster + unmatched))
    ]
    assert len(cluster) > 60
    assert_same_rows(classes_df.select("doc_id", "class_id"), expected)


def make_evenly_edited_pairs():
    """Return pairs that just meet the similarity threshold but share no shingles because of evenly spaced edits."""
    pairs = []
    for pair_id, length in enumerate([5, 6, 9, 10, 14, 15, 19, 20, 25, 60, 300] * 2):
        words = [f"t{pair_id}w{i}" for i in range(length)]
        replacements = [
            [word] if i % 5 < 4 else ["other"] * (pair_id % 2)
            for i, word in enumerate(words)
        ]
        pairs.append((words, sum(replacements, [])))
    return pairs


def test_matches_texts_without_shared_buckets_regardless_of_ids(spark):
    pairs = make_evenly_edited_pairs()
    assert not any(np.equal(*compute_sketches(*pair)).any() for pair in pairs)
    id_pairs = [(n, [n, None, 100 + n][n % 3]) for n in range(len(pairs))]
    rows = [
        (doc_id, " ".join(words))
        for ids, pair in zip(id_pairs, pairs)
        for doc_id, words in zip(ids, pair)
    ]
    classes_df = near_duplicate_classes(documents(spark, rows)).select(
        "class_id", "is_duplicate"
    )
    assert_same_rows(
        classes_df,
        [
            (n, is_duplicate)
            for n in range(len(pairs))
            for is_duplicate in (False, True)
        ],
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_short_text_classes_match_brute_force(spark, percent):
    rng = random.Random(percent)
    originals = [
        [f"w{rng.randrange(40)}" for _ in range(rng.randrange(2, 28))]
        for _ in range(90)
    ]
    texts = originals + [
        apply_random_edits(words, n, len(words) * (115 - percent) // 100)
        for n, words in enumerate(originals * 2)
    ]

    def is_similar(left, right):
        return 100 * edit_distance(left, right) <= (100 - percent) * max(
            len(left), len(right)
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(texts[a], texts[b])
    ]
    classes_df = near_duplicate_classes(
        documents(spark, list(enumerate(map(" ".join, texts)))), percent / 100
    )
    assert_same_rows(
        classes_df.select("doc_id", "class_id"),
        enumerate(reference_components(len(texts), edges)),
    )


def test_large_class_is_not_replicated_per_overlapping_text(spark, cogrouped):
    original = random_words(7, 150)
    variants = [apply_random_edits(original, n, 3) + [f"c{n}"] for n in range(300)]
    overlapping = [
        random_words(1000 + n, 110) + original[3 * n : 3 * n + 50] for n in range(30)
    ]
    classes_df = near_duplicate_classes(
        documents(spark, list(enumerate(map(" ".join, variants + overlapping))))
    )
    expected = [
        (n, 0 if n < len(variants) else n) for n in range(len(variants + overlapping))
    ]
    assert_same_rows(classes_df.select("doc_id", "class_id"), expected)
    assert 0 < sum(df.count() for df in cogrouped) < len(variants)


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_candidate_groups_are_independent_of_size_threshold(
    spark, monkeypatch, similarity
):
    texts = [random_words(n, 1 + n % 40, 6) for n in range(120)]
    texts += [
        random_words(n, [4, 30, 90][n % 3] + n % 5) + random_words(0, 12)
        for n in range(1, 60)
    ]
    rows = [
        (n % 170 - 20, text)
        for n, text in enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS])
    ]
    labelled_df = documents(spark, rows).selectExpr(
        "doc_id as number", f"{shared_pieces.ALONE}L as label", "text"
    )

    def collect_groups(size_threshold):
        monkeypatch.setattr(shared_pieces, "SMALL_CROWD", size_threshold)
        return sorted(
            shared_pieces.find_candidate_groups(
                labelled_df, sum(map(len, texts)), similarity
            ).collect()
        )

    expected = collect_groups(len(rows))
    sizes = Counter(row.group for row in expected)
    assert len(sizes) > 1 and max(sizes.values()) > 5
    assert collect_groups(5) == expected and collect_groups(0) == expected


def test_keeps_one_row_per_class(spark):
    long_doc = random_words(1, 30_000)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, " ".join(long_doc)),
        (21, "same id, other text"),
        (None, "no id"),
    ]
    expected += [(22, "la " * 900)]
    duplicates = [
        (30, " ONE\n"),
        (None, "one"),
        (31, " ".join(apply_random_edits(long_doc, 0, 300))),
        (32, "la " * 800),
    ]
    duplicates += [(3, "one"), (20, None)]
    docs_df = with_conflicting_columns(
        documents(spark, expected + duplicates + [(100 + n, "One") for n in range(500)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_report_clusters_only_similar_documents(spark, sample):
    classes = {
        row.doc_id: row.class_id
        for row in queries.near_duplicates(spark, sample.path).collect()
    }
    shingles, inverted_index = {}, {}
    for row in sample.rows("documents"):
        words = extract_words(row["text"].lower())
        shingles[row["doc_id"]] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingles[row["doc_id"]]:
            inverted_index.setdefault(shingle, []).append(row["doc_id"])
    shared_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    jaccard = {
        (a, b): count / len(shingles[a] | shingles[b])
        for (a, b), count in shared_counts.items()
    }
    diverse_doc_ids = {
        doc_id for doc_id, doc_shingles in shingles.items() if len(doc_shingles) > 50
    }
    assert all(
        classes[a] == classes[b]
        for (a, b), score in jaccard.items()
        if score >= 0.8 and a in diverse_doc_ids
    )
    similar_doc_ids = {
        doc_id for pair, score in jaccard.items() if score > 0.25 for doc_id in pair
    }
    assert len(classes) == len(shingles)
    assert all(
        doc_id in similar_doc_ids
        for doc_id, label in classes.items()
        if doc_id != label
    )
