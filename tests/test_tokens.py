"""Tests for the Spark and Python tokenizers."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bool_and, col, explode, lit, when

from feedsift.functions.tokens import (
    may_hold,
    extract_separators,
    tokens,
    tokenize_string,
    extract_raw_tokens,
)
from tests import brute_force
from tests.odd_rows import ACUTE

ALPHABET = f"aZ09 _'-.\nÉéßøǾİıǖẞΣάЙй²霧🚲𝒜{ACUTE}\N{COMBINING DIAERESIS}\N{NO-BREAK SPACE}{chr(0xE000)}"


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"Café CAFE{ACUTE} cafe{ACUTE}s", "cafe cafe cafes"),
        ("Straße øl İstanbul", "straße øl istanbul"),
        ("don't e-bike snake_case", "don t e bike snake case"),
        ("x² 霧輪🚲ミロ", "x² 霧輪 ミロ"),
        (f"Йод и{ACUTE}к", "йод и к"),
        (" ?! ", ""),
    ],
)
def test_tokenize_string_returns_expected_tokens(text, expected):
    assert " ".join(tokenize_string(text)) == expected


@settings(database=None, deadline=None)
@given(st.text(ALPHABET))
def test_tokenization_is_idempotent(text):
    assert tokenize_string(" ".join(tokenize_string(text))) == tokenize_string(text)


def test_spark_and_python_tokenizers_match_reference(spark):
    choices = random.Random(1).choices
    texts = ["".join(choices(ALPHABET, k=12)) for _ in range(3000)]
    texts += [
        " ".join(map(chr, [*range(0x20, 0x250), *range(0x1E00, 0x1F00)])),
        f"e{ACUTE}" * 50_000,
    ]
    text_col = col("text")
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = df.select(
        text_col,
        tokens(text_col),
        extract_raw_tokens(text_col),
        extract_separators(text_col),
    ).collect()
    for original_text, normalized_tokens, raw_tokens, separators in rows:
        assert (
            normalized_tokens
            == list(tokenize_string(original_text))
            == brute_force.tokens(original_text)
        )
        assert (
            "".join(
                sep + token
                for sep, token in zip(separators, [*raw_tokens, ""], strict=True)
            )
            == original_text
        )


def test_tokenization_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert spark.range(1).select(tokens(lit("AI IØ"))).first()[0] == ["ai", "iø"]
    finally:
        locale_class.setDefault(original_locale)


def test_prefilter_has_no_false_negatives(spark):
    choices = random.Random(2).choices
    code_points_df = spark.range(0x20, 0x20000).filter("id not between 55296 and 57343")
    single_chars_df = code_points_df.selectExpr(
        "decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32') as text"
    )
    random_texts_df = spark.createDataFrame(
        [("".join(choices(ALPHABET, k=12)),) for _ in range(5000)], "text string"
    )
    words = [
        *"abcdefghijklmnopqrstuvwxyz0ßøıσςй霧𝒜",
        "ee",
        "az",
        "ia",
        "eß",
        "z9",
        "øe",
        "u霧",
    ]
    text_col = col("text")
    tokens_df = single_chars_df.union(random_texts_df).select(
        text_col, explode(tokens(text_col)).alias("token")
    )
    result_df = tokens_df.agg(
        *[
            bool_and(when(col("token").startswith(word), may_hold(text_col, [word])))
            for word in words
        ]
    )
    assert dict(zip(words, result_df.first())) == dict.fromkeys(words, True)


def test_prefilter_rejects_non_matching_texts(spark):
    texts = [
        f"My BI{ACUTE}KÉS",
        "a" * 70_000,
        "bi ke, cycle",
        f"b{ACUTE * 200_000}",
        "Йод 霧輪",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    filtered_df = df.filter(may_hold(col("text"), ["bike", "cycling", "a" * 70_000]))
    assert [row.text for row in filtered_df.collect()] == texts[:2]
