"""Score texts for toxicity with a factorization machine over hashed terms.

The model has a weight for each term and an interaction weight for each pair of terms. It can therefore
learn that an insult and the mention of a group are toxic together even though neither is alone, which
a linear model cannot express.

Spark counts the terms in the labelled texts and performs feature selection. The model is fitted on
the selected terms, and scoring is then a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    xxhash64,
)

from feedsift.llm.arrays import dictionary_encode, split_batches
from feedsift.llm.factorization import FactorizationMachine, SparseRows
from feedsift.llm.hashed_terms import vectorize_texts
from feedsift.llm.rows import make_batch_udf, with_struct_fields
from feedsift.plans.checkpoints import materialize, materialize_with_metrics

THRESHOLD = 0.3
MAX_SAMPLES_PER_LABEL = 10_000
NUM_FACTORS = 8
TRAINING_STEPS = 800

# Vocabulary limits for the terms associated with a label and for the most frequent terms,
# which may matter only through pairwise interactions.
NUM_DISCRIMINATIVE_TERMS = 4_000
NUM_COMMON_TERMS = 128
# G-test threshold. A term that is independent of the label exceeds it with a probability of about 1/600.
_SIGNIFICANCE = 10
# Sentinel term added to every text, so that document totals are computed along with the term counts.
_ALL_TEXTS_KEY = -1


class ToxicityModel(NamedTuple):
    """The hashes of the selected ``terms`` and a factorization ``machine`` with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_label: int = MAX_SAMPLES_PER_LABEL,
    factors: int = NUM_FACTORS,
    num_discriminative_terms: int = NUM_DISCRIMINATIVE_TERMS,
    num_common_terms: int = NUM_COMMON_TERMS,
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses at most ``sample_per_label`` untruncated texts per label, sampled by hash, so all
    toxic texts are used when they are rare. The bias is then corrected to the class prior of the full
    labelled set. With ``factors=0``, the model is linear.

    Null and other label values are ignored, and a document with both labels is treated as toxic.
    Duplicate rows are counted separately. With no labelled texts, the model scores every text as 0.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled, label_counts = materialize_with_metrics(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id"),
        *[count_if(_has_label(label)) for label in (0, 1)],
    )
    if not any(label_counts):
        zero_score_machine = FactorizationMachine(
            -math.inf, np.zeros(0), np.zeros((0, factors))
        )
        return ToxicityModel(np.zeros(0, np.int64), zero_score_machine)

    by_label = [labelled.filter(_has_label(label)) for label in (0, 1)]
    clean_sample, toxic_sample = [
        df.orderBy(xxhash64("doc_id")).limit(sample_per_label) for df in by_label
    ]
    texts = documents.select("doc_id", "text").join(
        broadcast(materialize(clean_sample.union(toxic_sample))), "doc_id"
    )
    terms, penalties = _select_terms(texts, num_discriminative_terms, num_common_terms)
    machine = FactorizationMachine.fit(
        *_sample_training_rows(texts, terms, 2 * sample_per_label),
        penalties,
        factors,
        TRAINING_STEPS,
    )
    clean_weight, toxic_weight = [
        max(1, count / sample_per_label) for count in label_counts
    ]
    return ToxicityModel(
        terms,
        machine._replace(bias=machine.bias + math.log(toxic_weight / clean_weight)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= threshold`` and otherwise 0.

    The score depends only on the text, which is never truncated. A null or empty text scores the same
    as one with no known terms. Rows are scored independently, so duplicates get identical results and
    empty input produces empty output. Existing columns with these two names are overwritten; all
    others pass through.
    """
    scored = with_struct_fields(documents, _make_score_udf(model)("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.filter(_make_score_udf(model)("text")["score"] < threshold)


def _has_label(label: int) -> Column:
    return col("toxic") == label


def _make_score_udf(model: ToxicityModel):
    def score(texts: pa.Array) -> dict:
        return {
            "score": model.machine.probabilities(vectorize_texts(texts, model.terms))
        }

    return make_batch_udf(score, "score double")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        term_vectors = vectorize_texts(batch["text"])
        is_toxic = batch["toxic"].to_numpy() == 1
        codes, terms = dictionary_encode(
            np.append(term_vectors.columns, np.full(len(batch), _ALL_TEXTS_KEY))
        )
        toxic_mask = np.append(
            np.repeat(is_toxic, np.diff(term_vectors.offsets)), is_toxic
        )
        counts = np.bincount(codes), np.bincount(
            codes[toxic_mask], minlength=len(terms)
        )
        yield pa.record_batch([terms, *counts], ["term", "texts", "toxic"])


def _select_terms(
    texts: DataFrame, num_discriminative_terms: int, num_common_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's terms and their regularization penalties, which are higher for terms with mixed labels."""
    partial_counts = texts.select("text", "toxic").mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts, (total, toxic_total) = materialize_with_metrics(
        term_counts.filter(f"texts > 1 or term = {_ALL_TEXTS_KEY}"),
        F.max("texts"),
        F.max("toxic"),
    )

    def log_likelihood(toxic_count: Column, doc_count: Column) -> Column:
        class_stats = [
            (count, greatest(count, lit(1)) / greatest(doc_count, lit(1)))
            for count in (toxic_count, doc_count - toxic_count)
        ]
        return sum(count * log(probability) for count, probability in class_stats)

    doc_count = col("texts")
    toxic_count = col("toxic")
    split_log_likelihood = log_likelihood(toxic_count, doc_count) + log_likelihood(
        toxic_total - toxic_count, total - doc_count
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(toxic_total), lit(total))
    )
    counts = counts.filter(col("term") != _ALL_TEXTS_KEY)
    discriminative_terms = (
        counts.filter(g_statistic > _SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(num_discriminative_terms)
    )
    common_terms = counts.orderBy(doc_count.desc(), "term").limit(num_common_terms)
    penalty = greatest(
        sqrt(toxic_count * (doc_count - toxic_count) / doc_count), lit(0.5)
    )
    selected_terms = (
        discriminative_terms.union(common_terms)
        .select("term", penalty.alias("cost"))
        .toArrow()
    )
    terms, first_indices = np.unique(
        selected_terms["term"].to_numpy(), return_index=True
    )
    return terms, selected_terms["cost"].to_numpy()[first_indices]


def _extract_features(texts: pa.Array, terms: np.ndarray) -> dict:
    offsets, columns, values = vectorize_texts(texts, terms)
    return {
        "features": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "amounts": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    }


def _sample_training_rows(
    texts: DataFrame, terms: np.ndarray, limit: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect sparse feature vectors and labels for at most ``limit`` texts, even if document IDs are duplicated."""
    feature_udf = make_batch_udf(
        partial(_extract_features, terms=terms),
        "features array<int>, amounts array<float>",
    )
    vectorized = with_struct_fields(texts, feature_udf("text")).drop("text")
    sample = (
        vectorized.orderBy(xxhash64("doc_id", "features", "amounts"))
        .limit(limit)
        .toArrow()
    )
    features = sample["features"].combine_chunks()
    values = sample["amounts"].combine_chunks()
    rows = SparseRows(
        features.offsets.to_numpy(),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return rows, sample["toxic"].to_numpy()
