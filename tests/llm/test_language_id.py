import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedsift.llm import kneser_ney, language_id, queries
from feedsift.llm.language_id import identify_languages, train_language_models
from feedsift.llm.tables import read_table
from tests.llm.corpora import documents, random_words, with_conflicting_columns


def encode_ngrams(*ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_kneser_ney_formula():
    # The bigram discount is 2 / (2 + 2 * 1). Continuation counts are 2 for "b" and 1 for "c", so the unigram discount is 1 / 3.
    model = kneser_ney.estimate(encode_ngrams("ab", "ac", "cb"), np.array([2, 1, 1]))
    p_unseen = (1 / 3) * (2 / 3) / kneser_ney.ALPHABET_SIZE
    p_b = (2 - 1 / 3) / 3 + p_unseen
    p_c = (1 - 1 / 3) / 3 + p_unseen
    expected = [1.5 / 3 + p_b / 3, p_c / 2, p_b, p_unseen / 3]
    assert kneser_ney.probabilities([model], encode_ngrams("ab", "cc", "zb", "az"))[
        0
    ] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("context", ["th", "zh", "zz"])
def test_probabilities_sum_to_one(context):
    text = "the thin thaw then that other oath"
    model = kneser_ney.estimate(
        *np.unique(
            encode_ngrams(*zip(text, text[1:], text[2:])), axis=0, return_counts=True
        )
    )
    alphabet = np.arange(kneser_ney.ALPHABET_SIZE, dtype=np.uint32)
    ngrams = np.column_stack(
        [np.tile(encode_ngrams(context), (len(alphabet), 1)), alphabet]
    )
    assert kneser_ney.probabilities([model], ngrams).sum() == pytest.approx(1, rel=1e-6)


def test_held_out_accuracy_and_calibration(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    rows = queries.languages(spark, sample.path).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        accuracy > 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.02
    )
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and np.mean([row.rejected for row in held_out]) < 0.03
    )


def test_rejects_edge_case_texts_and_unknown_languages(spark, sample):
    models = train_language_models(
        read_table(spark, sample.path, "documents"), sample_chars=100_000
    )
    # The last two texts are synthetic sentences in languages absent from the sample.
    texts = [None, "", "12 + 3 🙂", "\N{COMBINING ACUTE ACCENT}", "x" * 70_000]
    texts += ["Kyllä, huomenna myöhään juna kulkee pohjoiseen", "Поезд идёт на север"]
    df = with_conflicting_columns(documents(spark, [*enumerate(texts), (6, texts[6])]))
    df = df.withColumn("score", lit("replaced"))
    rows = identify_languages(df, models).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.cross_entropy) for row in rows[:4]] == [
        ("und", 0, None)
    ] * 4
    assert all(row.rejected for row in rows) and all(
        row.lang_pred in models.languages for row in rows[4:]
    )
    assert rows[6] == rows[7]


def test_trains_on_one_text_per_language_and_predicts_und_without_training_data(spark):
    df = documents(
        spark,
        [
            (1, "abab baba", "x"),
            (2, "Cdcd, dcdc", "y"),
            (3, "abab", None),
            (4, None, "z"),
        ],
    )
    labelled_df = df.withColumnRenamed("source", "lang")
    predictions_df = identify_languages(
        df, train_language_models(labelled_df, sample_chars=1)
    ).orderBy("doc_id")
    assert [row.lang_pred for row in predictions_df.collect()] == ["x", "y", "x", "und"]
    empty_models = train_language_models(labelled_df.limit(0))
    assert {
        row.lang_pred for row in identify_languages(df, empty_models).collect()
    } == {"und"}
    assert identify_languages(df.limit(0), empty_models).count() == 0


@pytest.mark.parametrize("bounds", [(1_000, 10**9), (10**9, 20_000)])
def test_training_sample_respects_size_limits_for_each_language(spark, bounds):
    rows = [
        (n, " ".join(random_words(n, 40))[:100], f"language {n % 20}")
        for n in range(4_000)
    ]
    sample_df, languages = language_id._sample_training_texts(
        documents(spark, rows).withColumnRenamed("source", "lang"), *bounds
    )
    counts_by_lang = dict(sample_df.groupBy("lang").count().collect())
    assert (
        sorted(counts_by_lang) == languages
        and max(counts_by_lang.values()) == 1 + 1_000 // 100
    )


def reference_cross_entropy(training_text, text):
    """Compute bits per character directly from the definition of interpolated Kneser-Ney."""

    def extract_ngrams(raw_text):
        padded = " " * 4 + "".join(
            f"{word} " for word in re.findall("[a-z]+", raw_text.lower())
        )
        return [padded[i : i + 5] for i in range(len(padded) - 4)]

    def probability(ngram, counts):
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        p_lower_order = probability(
            ngram[1:], Counter(observed[1:] for observed in counts)
        )
        context_counts = [
            count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
        ]
        count_of_counts = Counter(counts.values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * p_lower_order)
            / sum(context_counts)
            if context_counts
            else p_lower_order
        )

    return np.mean(
        [
            -math.log2(probability(ngram, Counter(extract_ngrams(training_text))))
            for ngram in extract_ngrams(text)
        ]
    )


def test_predictions_match_reference_model_and_break_ties_alphabetically(spark):
    training_texts = {
        "b": "The cat sat on the mat, then the rat sat.",
        "c": "Ein Hund und ein Kind sind im Wind.",
    }
    training_texts["a"] = training_texts["b"]
    models = train_language_models(
        spark.createDataFrame(training_texts.items(), "lang string, text string")
    )
    texts = ["That cat, that RAT!", "Kinder und Hunde", "zzz", "ein mat 42 the"]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), models
    ).collect():
        cross_entropy, language = min(
            (reference_cross_entropy(text, row.text), lang)
            for lang, text in training_texts.items()
        )
        assert row.lang_pred == language != "b" and row.cross_entropy == pytest.approx(
            cross_entropy, rel=1e-5
        )


def test_supports_large_number_of_languages(spark):
    rows = [
        (n, chr(0x4E00 + n // 3) * (4 + n % 3), f"language {n // 3}")
        for n in range(3 * 600)
    ]
    labelled_df = documents(spark, rows).withColumnRenamed("source", "lang")
    assert identify_languages(labelled_df, train_language_models(labelled_df)).filter(
        "lang_pred = lang"
    ).count() == len(rows)
