"""Language identification with one character-level language model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. Texts are
normalized to lowercase letters, with each run of other characters collapsed to one space. Confidence
scores and the rejection threshold are calibrated on held-out labelled texts. Prediction needs no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    split,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from feedsift.functions.arrays import constant
from feedsift.llm import kneser_ney
from feedsift.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_batches,
    window_hashes,
)
from feedsift.llm.kneser_ney import CharacterModel, Level, Table
from feedsift.llm.rows import make_batch_udf, with_struct_fields
from feedsift.llm.words import SPACE
from feedsift.plans.checkpoints import materialize, materialize_with_metrics
from feedsift.plans.joins import broadcast_if_small

UNDETERMINED = "und"
ORDER = 5
SAMPLE_CHARS = 4_000_000
TOTAL_SAMPLE_CHARS = 64_000_000
REJECTION_RATE = 0.002

_CALIBRATION_INTERVAL = 5
_LANGUAGES_PER_BATCH = 8
_INVERSE_TEMPERATURES = np.geomspace(0.01, 10, 61)
# Beyond this length, more text no longer reduces the variance of cross-entropy within a language.
_MAX_EFFECTIVE_LENGTH = 500


class LanguageModels(NamedTuple):
    """Per-language models and baseline cross-entropies, with shared calibration parameters."""

    languages: list[str]
    models: list[CharacterModel]
    usual_bits: np.ndarray
    sharpness: float = 1.0
    max_surprise: float = np.inf


class _NgramBatch(NamedTuple):
    """A batch's distinct n-grams, the code of the n-gram ending at each character, and each text's start offset."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        code_points, offsets = _to_code_points(texts)
        padded = np.insert(code_points, np.repeat(offsets[:-1], order - 1), SPACE)
        starts = concat_ranges(
            offsets[:-1] + (order - 1) * np.arange(len(texts)), np.diff(offsets)
        )
        codes, hashes = dictionary_encode(
            window_hashes(padded.astype(np.uint64), order)[starts]
        )
        distinct_starts = np.empty(len(hashes), np.int64)
        distinct_starts[codes] = starts
        return cls(padded[distinct_starts[:, None] + np.arange(order)], codes, offsets)


def train_language_models(
    labelled: DataFrame,
    order: int = ORDER,
    sample_chars: int = SAMPLE_CHARS,
    rejection_rate: float = REJECTION_RATE,
    total_sample_chars: int = TOTAL_SAMPLE_CHARS,
) -> LanguageModels:
    """Train and calibrate models on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language contributes one text, plus additional whole texts totalling at most ``sample_chars``
    characters. Texts are sampled by hash and deduplicated. A fifth are held out to calibrate the score
    and the rejection threshold, which is set to reject ``rejection_rate`` of texts in a known language.
    Any number of languages is supported; ``total_sample_chars`` is split equally among them, which
    bounds the total model size. If there are no usable rows, the result has no languages.
    """
    sample, languages = _sample_training_texts(
        labelled, sample_chars, total_sample_chars
    )
    if not languages:
        return LanguageModels([], [], np.zeros(0))
    counts = (
        sample.filter(~col("set_aside"))
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram binary, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    tables = counts.groupBy("lang").applyInArrow(
        _estimate_language_model,
        "lang string, keys array<binary>, values array<binary>",
    )
    by_language = {row["lang"]: _as_model(row) for row in tables.toArrow().to_pylist()}
    uncalibrated = LanguageModels(
        languages, [by_language[name] for name in languages], np.zeros(len(languages))
    )
    return _calibrate(uncalibrated, sample.filter("set_aside"), rejection_rate)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits, and ``rejected``.

    ``lang_pred`` is the best-fitting known language, with ties broken alphabetically. ``rejected``
    flags texts that fit even that language poorly, such as texts in an unknown language. Null texts
    and texts without letters are rejected as ``und`` with score 0 and null cross-entropy, as are all
    texts if ``models`` has no languages. Only ``text`` is read, without truncation, and rows are scored
    independently. Other columns pass through unless they share a name with an output column.
    Empty input returns no rows.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_struct_fields(
        documents, make_batch_udf(partial(_predict, models=models), schema)("text")
    )


def _sample_training_texts(
    labelled: DataFrame, sample_chars: int, total_sample_chars: int
) -> tuple[DataFrame, list[str]]:
    sample_key = col("draw")
    usable = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        "text",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    stats = usable.groupBy("lang").agg(
        F.sum(length("text")).alias("chars"), F.min(sample_key).alias("first_draw")
    )
    stats, (n_languages, size_bytes) = materialize_with_metrics(
        stats, F.count("*"), F.sum(octet_length("lang") + 80)
    )
    sample_chars = min(sample_chars, total_sample_chars // max(n_languages, 1))

    # Always train on the text with the smallest sample key, so every language has training data.
    is_first = sample_key == col("first_draw")
    joined = usable.join(broadcast_if_small(stats, size_bytes or 0), "lang")
    char_cost = when(is_first, 0).otherwise(length("text"))
    candidates = joined.filter(
        is_first | (greatest(sample_key * col("chars"), char_cost) <= sample_chars)
    ).distinct()
    # Hash sampling meets the character budget only on average, so enforce it with a running total.
    with_totals = candidates.withColumn(
        "spent", F.sum(char_cost).over(Window.partitionBy("lang").orderBy(sample_key))
    )
    is_holdout = ~is_first & (pmod(F.hash("text"), lit(_CALIBRATION_INTERVAL)) == 0)
    sample = with_totals.filter(col("spent") <= sample_chars).select(
        "lang", "text", is_holdout.alias("set_aside")
    )
    return materialize(sample.repartition("text")), sorted(
        row.lang for row in stats.collect()
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for language in batch["lang"].unique():
            ngrams = _NgramBatch.of(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            size = len(ngrams.distinct)
            packed = to_binary_array(
                ngrams.distinct.ravel().view(np.uint8), np.arange(size + 1) * 4 * order
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, size),
                    "gram": packed.cast(pa.binary()),
                    "count": np.bincount(ngrams.codes),
                }
            )


def _estimate_language_model(counts: pa.Table) -> pa.Table:
    """Estimate one language's model and serialize it as a single row. The sample size bounds the n-gram count."""
    ngrams = (
        flatten_bytes(counts["gram"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(counts.num_rows, -1)
    )
    tables = [
        table
        for level in kneser_ney.estimate(ngrams, counts["count"].to_numpy())
        for table in level
    ]
    keys, values = ([array.tobytes() for array in arrays] for arrays in zip(*tables))
    return pa.table({"lang": counts["lang"][:1], "keys": [keys], "values": [values]})


def _as_model(row: dict) -> CharacterModel:
    serialized = zip(row["keys"], row["values"])
    tables = [
        Table(np.frombuffer(keys, np.uint64), np.frombuffer(values, np.float32))
        for keys, values in serialized
    ]
    return [Level(*pair) for pair in zip(tables[::2], tables[1::2])]


def _calibrate(
    models: LanguageModels, holdout: DataFrame, rejection_rate: float
) -> LanguageModels:
    """Calibrate the score and rejection threshold on held-out texts, using their lines as short-text examples."""

    def score_batch(texts: pa.Array, labels: pa.Array) -> dict:
        entropies, lengths = _cross_entropies(texts, models)
        label_index = (
            np.arange(len(texts)),
            pc.index_in(labels, pa.array(models.languages)).to_numpy(),
        )
        posteriors = (
            _log_posteriors(entropies, lengths, inv_temperature)
            for inv_temperature in _INVERSE_TEMPERATURES
        )
        label_logp, mean_logp = np.array(
            [(logp[label_index], logp.mean(axis=1)) for logp in posteriors]
        ).transpose(1, 2, 0)
        log_probs = {
            "of_truth": list(label_logp.copy()),
            "of_any": list(mean_logp.copy()),
        }
        return log_probs | {
            "best": entropies.argmin(axis=1),
            "lowest": entropies.min(axis=1),
            "length": lengths,
        }

    examples = holdout.select(
        "lang", explode(array_union(F.array("text"), split("text", "\n"))).alias("text")
    )
    schema = "best int, lowest double, length long, of_truth array<double>, of_any array<double>"
    scored = examples.select(
        make_batch_udf(score_batch, schema)("text", "lang").alias("fit")
    ).select("fit.*")
    # Round to limit the number of distinct values the exact percentile has to track.
    median = F.median(F.round("lowest", 3))
    rows, (count, global_median) = materialize_with_metrics(
        scored.filter(col("length") > 0), F.count("*"), median
    )
    if not count:
        return models

    # Smooth the targets as in Platt scaling, so an optimum exists even when the sample has no errors.
    objective = zip_with(
        "of_truth",
        "of_any",
        lambda label_logp, mean_logp: (count + 1) * label_logp + mean_logp,
    )
    _, best_index = max(
        rows.select(posexplode(objective))
        .groupBy("pos")
        .sum("col")
        .select("sum(col)", "pos")
        .collect()
    )

    medians = dict(rows.groupBy("best").agg(median).collect())
    baselines = [
        medians.get(index, global_median) for index in range(len(models.languages))
    ]
    excess = col("lowest") - constant(baselines, "array<double>")[col("best")]
    anomaly_score = excess * sqrt(least("length", lit(_MAX_EFFECTIVE_LENGTH)))
    anomaly_scores = rows.select((ceil(100 * anomaly_score) / 100).alias("value"))
    (threshold,) = anomaly_scores.selectExpr(
        f"percentile_disc({1 - rejection_rate}) within group (order by value)"
    ).first()
    return models._replace(
        usual_bits=np.array(baselines),
        sharpness=float(_INVERSE_TEMPERATURES[best_index]),
        max_surprise=threshold,
    )


def _predict(texts: pa.Array, models: LanguageModels) -> dict:
    if not models.languages:
        row = {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "cross_entropy": None,
            "rejected": True,
        }
        return {name: [value] * len(texts) for name, value in row.items()}
    entropies, lengths = _cross_entropies(texts, models)
    best = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    is_empty = lengths == 0
    return {
        "lang_pred": np.where(
            is_empty, UNDETERMINED, np.array(models.languages, object)[best]
        ),
        "score": np.where(
            is_empty,
            0.0,
            np.exp(_log_posteriors(entropies, lengths, models.sharpness).max(axis=1)),
        ),
        "cross_entropy": pa.array(min_entropy, mask=is_empty),
        "rejected": is_empty
        | (
            _anomaly_scores(min_entropy, models.usual_bits[best], lengths)
            > models.max_surprise
        ),
    }


def _cross_entropies(
    texts: pa.Array, models: LanguageModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in bits per character for each text and language, and the normalized text lengths."""
    ngrams = _NgramBatch.of(texts, len(models.models[0]))
    groups = batched(models.models, _LANGUAGES_PER_BATCH)
    log_losses = (
        loss
        for group in groups
        for loss in -np.log2(kneser_ney.probabilities(group, ngrams.distinct))
    )
    totals = np.stack(
        [
            segment_sums(loss[ngrams.codes], ngrams.offsets, np.float64)
            for loss in log_losses
        ],
        axis=1,
    )
    lengths = np.diff(ngrams.offsets)
    return totals / np.maximum(lengths, 1)[:, None], lengths


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inv_temperature: float
) -> np.ndarray:
    logits = -inv_temperature * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _anomaly_scores(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baselines) * np.sqrt(np.minimum(lengths, _MAX_EFFECTIVE_LENGTH))


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased words, each word followed by a space, and the text offsets."""
    strings = [f"{text} " for text in texts.fill_null("").to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in strings], np.int64))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.int64
    )

    occurrences = np.bincount(code_points)
    lowercase_map = np.full(len(occurrences), SPACE, np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        # Keep combining marks as part of words, but ignore them when checking whether a text has letters.
        if category in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    normalized = lowercase_map[code_points]
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]), np.diff(offsets)
    )
    return normalized[keep_mask], lengths_to_offsets(
        segment_sums(keep_mask, offsets, np.int32)
    )
