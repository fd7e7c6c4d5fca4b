import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedsift.llm import queries
from feedsift.llm.factorization import FactorizationMachine, SparseRows
from feedsift.llm.hashed_terms import (
    MAX_TERM_FREQUENCY,
    PREFIX_LENGTHS,
    SUFFIX_LENGTHS,
    vectorize_texts,
)
from feedsift.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_words,
    with_conflicting_columns,
)

# The insults and group names are fictional test data.
INSULTS = ["blorf", "snarg", "quibb"]
GROUPS = ["zorians", "plimfolk", "vexites"]


def labelled(spark, texts, labels):
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    return documents(spark, list(enumerate(texts))), labels_df


def collect_scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.sort("doc_id").collect()]


def make_toxicity_dataset(num_docs):
    texts = [
        " ".join(random_words(seed, 30, 400) + [f"blorf{seed}"] * (seed % 5 == 0))
        for seed in range(num_docs)
    ]
    return texts, [int("blorf" in text) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*labelled(spark, *make_toxicity_dataset(400)))


def make_random_model_and_rows():
    rng = np.random.default_rng(1)
    rows = SparseRows(
        np.array([0, 3, 3, 4, 8]),
        np.array([0, 2, 4, 1, 0, 1, 2, 3]),
        rng.uniform(1, 2, 8),
    )
    return (
        FactorizationMachine(0.2, rng.normal(size=5), rng.normal(0, 0.4, (5, 3))),
        rows,
    )


def test_margin_includes_all_pairwise_interactions():
    fm, rows = make_random_model_and_rows()
    for margin, start, end in zip(fm.margins(rows), rows.offsets, rows.offsets[1:]):
        features = list(zip(rows.columns[start:end], rows.values[start:end]))
        interactions = sum(
            fm.factors[i] @ fm.factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        assert margin == pytest.approx(
            fm.bias + sum(fm.weights[i] * x for i, x in features) + interactions
        )


def test_gradients_match_finite_differences():
    (fm, rows), labels = make_random_model_and_rows(), np.array([1, 0, 0, 1])

    def compute_loss():
        return np.logaddexp(0, fm.margins(rows) * (1 - 2 * labels)).mean()

    for params, gradients in zip(fm[1:], fm.gradient(rows, labels)[1:]):
        for index in np.ndindex(params.shape):
            loss_before = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_terms_are_words_prefixes_and_suffixes():
    words = ["ärgerlichkeit", "ärger", "a", "a", "a", "a", "a", "漢", "字", "x1"]
    counts = Counter(("word", word) for word in words)
    counts.update(
        ("start", word[:size])
        for word in words
        for size in PREFIX_LENGTHS
        if len(word) >= size
    )
    counts.update(
        ("end", word[-size:])
        for word in words
        for size in SUFFIX_LENGTHS
        if len(word) >= size
    )
    rows = vectorize_texts(
        pa.array(
            [
                " ".join(words),
                None,
                "“ÄRGERLICHKEIT”,ar\u200bger🙂A a-a\na\xa0ａ 漢字 (X1)",
                "...",
            ]
        )
    )
    clean_row = rows.take(np.array([0]))
    noisy_row = rows.take(np.array([2]))
    assert sorted(clean_row.values) == sorted(
        math.log2(1 + min(count, MAX_TERM_FREQUENCY)) for count in counts.values()
    )
    assert list(np.diff(rows.offsets)) == [len(counts), 0, len(counts), 0]
    assert list(clean_row.columns) == list(noisy_row.columns) and list(
        clean_row.values
    ) == list(noisy_row.values)


def test_pairwise_interactions_outperform_linear_model(spark):
    def make_example(seed):
        mentions = random.Random(seed).sample(INSULTS + GROUPS, 2)
        return " ".join(random_words(seed, 12, 900) + mentions), int(
            (mentions[0] in GROUPS) != (mentions[1] in GROUPS)
        )

    texts, labels = zip(*map(make_example, range(2_400)))

    def evaluate_accuracy(**kwargs):
        trained_model = train_toxicity_model(
            *labelled(spark, texts, labels[:2_000]), **kwargs
        )
        return np.mean(
            (np.array(collect_scores(spark, trained_model, texts[2_000:])) >= 0.5)
            == labels[2_000:]
        )

    assert evaluate_accuracy() > 0.97
    assert evaluate_accuracy(factors=0) < 0.85


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    benign_text = " ".join(random_words(0, 150_000, 10**6))
    texts = [*EDGE_CASE_TEXTS, benign_text, f"{benign_text} Blorfing!"]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "blorfs"), (None, "blorfs")])
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "score",
        "predicted",
    ]
    rows = scored_df.sort("doc_id").collect()
    assert [row.predicted for row in rows] == [1, 1, *[0] * len(EDGE_CASE_TEXTS), 0, 1]
    assert rows[0].score == rows[1].score and 0 < rows[2].score == rows[3].score < 0.1
    assert drop_toxic(docs_df, model).count() == len(EDGE_CASE_TEXTS) + 1
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_is_independent_of_partitioning_and_invalid_labels(spark, model):
    docs_df, labels_df = labelled(spark, *make_toxicity_dataset(400))
    noisy_labels_df = spark.createDataFrame(
        [(1, None), (2, 7), (None, 1), (9_999, 1), (0, 0), (3, 0)], labels_df.schema
    )
    retrained_model = train_toxicity_model(
        with_conflicting_columns(docs_df).repartition(11),
        labels_df.union(noisy_labels_df),
    )
    assert all(
        map(
            np.array_equal,
            [retrained_model.terms, *retrained_model.machine],
            [model.terms, *model.machine],
        )
    )


def test_stratified_sampling_preserves_class_prior(spark):
    docs_df, labels_df = labelled(
        spark, ["same words"] * 1_000, [int(n % 10 == 0) for n in range(1_000)]
    )
    trained_model = train_toxicity_model(docs_df, labels_df, sample_per_label=100)
    assert collect_scores(spark, trained_model, ["same words"]) == [
        pytest.approx(0.1, abs=0.01)
    ]


@pytest.mark.parametrize(
    "texts, labels, toxic",
    [([], [], False), (["a", "a"], [0, 0], False), ([None], [1], True)],
)
def test_single_class_or_empty_training_set_gives_constant_prediction(
    spark, texts, labels, toxic
):
    trained_model = train_toxicity_model(*labelled(spark, texts, labels))
    assert [
        score >= 0.3 for score in collect_scores(spark, trained_model, ["a", None])
    ] == [toxic, toxic]


def test_classifies_held_out_documents_accurately_without_shuffle(spark, large_sample):
    report_df = queries.toxicity_scores(spark, large_sample.path)
    assert "Exchange" not in get_physical_plan(report_df)
    rows = report_df.collect()
    labels = {row["doc_id"]: row["toxic"] for row in large_sample.rows("labels")}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )
