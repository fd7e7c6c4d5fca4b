from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    explode,
    lit,
    lower,
    split,
    translate,
)

from feedsift.llm import queries, queries_sql
from feedsift.llm.crf import ChainModel
from feedsift.llm.line_quality import (
    DEFAULT_MODEL,
    Lines,
    drop_low_quality,
    evaluate_quality,
    train_line_model,
)
from feedsift.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    get_physical_plan,
    random_words,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# A synthetic page as (line, is_content) pairs.
PAGE = [
    ("Home | News | Sport | Weather | Contact", False),
    ("SUBSCRIBE NOW!!", False),
    (
        "The river rose through the night, and by morning the lower fields were under a foot of brown water.",
        True,
    ),
    ("Nobody was hurt.", True),
    (
        "Farmers moved their animals to the ridge, where the council had opened a barn last used in the spring.",
        True,
    ),
    ("© 2031 Example Gazette. All rights reserved.", False),
]


def score_label_sequence(model, features, labels):
    return (features @ model.weights) @ labels + sum(
        model.transitions[transition] for transition in zip(labels, labels[1:])
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 3, 11, 11, 16])
    for _ in range(20):
        model, features = ChainModel(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(16, 3))
        decoded = model.decode(features, offsets)
        for start, end in zip(offsets, offsets[1:]):
            label_sequences = product((0, 1), repeat=end - start)
            best = max(
                label_sequences,
                key=lambda labels: score_label_sequence(
                    model, features[start:end], labels
                ),
            )
            assert tuple(decoded[start:end]) == best


def test_training_minimizes_brute_force_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2))
    labels = rng.integers(0, 2, 30).repeat(2)
    offsets = np.arange(0, 61, 5)

    def loss(parameters):
        model = ChainModel(parameters[:2], parameters[2:].reshape(2, 2))
        total = parameters @ parameters / 2
        for seq_features, seq_labels in zip(
            np.split(features, 12), np.split(labels, 12)
        ):
            scores = [
                score_label_sequence(model, seq_features, candidate)
                for candidate in product((0, 1), repeat=5)
            ]
            total += np.logaddexp.reduce(scores) - score_label_sequence(
                model, seq_features, seq_labels
            )
        return total

    fitted = np.append(
        *ChainModel(np.zeros(2), np.zeros((2, 2))).fit(features, labels, offsets)
    )
    assert all(
        loss(fitted + delta) > loss(fitted)
        for delta in np.concatenate([np.eye(6), -np.eye(6)]) / 20
    )


def test_labels_lines_and_keeps_documents_by_content_share(spark):
    menu = "\n".join(" | ".join(random_words(n, 8)) for n in range(12))
    rows = [(1, "\n\n".join(line for line, _ in PAGE)), (2, f"{menu}\n{PAGE[2][0]}")]
    article_row, menu_row = (
        evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (
        article_row.line_is_content == [is_content for _, is_content in PAGE]
        and article_row.kept
    )
    assert (
        not menu_row.base_failed
        and 0 < menu_row.content_share < 0.5
        and not menu_row.kept
    )


def test_metrics_for_edge_case_rows(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        "x #é\nx #é\n \n \nx #é \n<x>\nx #é",
        f"{nine_words} {' '.join(random_words(0, 42))} {nine_words}",
        "ha " * 21,
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    expected = [(0, 0, 0, 0, 0, True)] * 3 + [
        (1, 3, 0, 0, 0, True),
        (2, 12, 0, 0, 0, True),
        (1, 70_000, 0, 0, 0, True),
    ]
    expected += [
        (2, 2, 0, 0, 0, True),
        (9, 15, 6, 2, 0, True),
        (60, len(texts[-2]) - 59, 0, 0, 18, False),
    ]
    expected += [(21, 42, 0, 0, 21, True)] * 3
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "kept", lit("replaced")
        )
    )
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        [(row[0], *values) for row, values in zip(rows, expected)],
    )
    assert quality_df.filter("kept and base_failed").count() == 0


def test_filter_evaluates_udf_once_and_preserves_columns(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, PAGE[2][0] + " " + PAGE[4][0]), (2, None)])
    )
    filtered_df = drop_low_quality(df)
    assert (
        filtered_df.columns == df.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_tables(spark):
    invalid_labels_df = spark.createDataFrame(
        [(1, None), (None, 1)], "doc_id long, quality int"
    )
    assert (
        train_line_model(documents(spark, [(1, "text")]), invalid_labels_df)
        is DEFAULT_MODEL
    )
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_held_out_predictions_match_labels(spark, large_sample):
    documents_df, labels_df = (
        read_table(spark, large_sample.path, name) for name in ("documents", "labels")
    )
    model = train_line_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    quality_df = evaluate_quality(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("not base_failed")
    keep_rates = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates == pytest.approx({0: 0, 1: 1}, abs=0.01)

    # High-quality text should still pass when truncated to one short line, or lowercased and stripped of punctuation.
    truncated = array_join(F.slice(split("text", r"\s+"), 1, 25), " ")
    normalized = translate(lower("text"), ".,", "")
    variants_df = quality_df.filter("quality = 1").select(
        explode(array(truncated, normalized)).alias("text")
    )
    assert (
        evaluate_quality(variants_df, model)
        .agg(avg(col("kept").cast("int")))
        .first()[0]
        > 0.99
    )


def test_report_matches_reference_sql(spark, sample):
    report_df = queries.document_quality(spark, sample.path).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        report_df, run_duckdb_query(sample.path, queries_sql.BASE_QUALITY_MEASURES)
    )


def test_predictions_match_brute_force_decoding(spark, sample):
    model = train_line_model(
        *[read_table(spark, sample.path, name) for name in ("documents", "labels")]
    )

    def is_kept(text):
        words = extract_words(text)
        lines = [line for line in text.split("\n") if extract_words(line)]
        ngram_counts = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated_positions = {
            i + n
            for i in range(len(words))
            for n in range(8)
            if ngram_counts[tuple(words[i : i + 8])] > 1
        }
        if len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words):
            return False
        scores = Lines.of(pa.array([text])).features @ model.weights
        label_sequences = product((1, 0), repeat=len(lines))
        best = max(
            label_sequences,
            key=lambda labels: scores @ labels
            + sum(model.transitions[transition] for transition in pairwise(labels)),
        )
        line_lengths = np.array([len("".join(extract_words(line))) for line in lines])
        return 2 * (line_lengths @ best) >= line_lengths.sum()

    expected = {
        row["doc_id"]: is_kept(row["text"])
        for row in sample.rows("documents")
        if row["text"].count("\n") < 9
    }
    actual = dict(
        queries.document_quality(spark, sample.path).select("doc_id", "kept").collect()
    )
    assert len(expected) > 300 and expected.items() <= actual.items()
