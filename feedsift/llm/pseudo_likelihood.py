"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted by a small network from its left and right context. A
document's score is the sum of these log-probabilities.

Training is data-parallel: each round hash-partitions a subset of the documents into fixed-size shards,
trains a copy of the network on each shard, and averages the copies. The model therefore does not
depend on how the input is partitioned. Scoring needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from feedsift.llm.arrays import flatten_bytes, segment_sums, split_batches
from feedsift.llm.masked_network import Network, Tree
from feedsift.llm.rows import make_batch_udf, with_struct_fields
from feedsift.llm.subwords import MAX_WHOLE_WORDS, Vocabulary
from feedsift.llm.words import Words

CONTEXT_RADIUS = 2
MASK_RATE = 0.15
ROUNDS_PER_EPOCH = 3
SHARD_TOKENS = 4_000_000
LEARNING_RATE = 0.15

_VECTOR_SLICE_SIZE = 1 << 13


class MaskedModel(NamedTuple):
    """A masked language model: vocabulary, Huffman tree, context radius in tokens, and network weights."""

    vocabulary: Vocabulary
    tree: Tree
    radius: int
    parameters: np.ndarray | None = None

    def network(self) -> Network:
        """Return a copy of the network. Its input ids are the vocabulary tokens followed by a padding token."""
        return Network(
            self.tree, len(self.vocabulary.counts) + 1, 2 * self.radius, self.parameters
        )


def train_masked_model(
    documents: DataFrame,
    *,
    whole_words: int = MAX_WHOLE_WORDS,
    radius: int = CONTEXT_RADIUS,
    mask_rate: float = MASK_RATE,
    epochs: int = 1,
    shard_tokens: int = SHARD_TOKENS,
) -> MaskedModel:
    """Build a vocabulary and train a masked language model on the ``text`` column.

    Each epoch masks a new random ``mask_rate`` fraction of each document's tokens. Rows are not
    deduplicated. Input with no words produces a model that is uniform over all bytes.
    """
    vocabulary = Vocabulary.count(documents, whole_words)
    model = MaskedModel(vocabulary, Tree.huffman(vocabulary.counts + 0.5), radius)
    model = model._replace(parameters=model.network().parameters)
    shard_count = int(vocabulary.counts.sum()) // (ROUNDS_PER_EPOCH * shard_tokens) + 1
    hashed_df = documents.select("text", xxhash64("doc_id", "text").alias("draw"))
    hashed_df = hashed_df.withColumn("shard", pmod(F.hash("draw"), lit(shard_count)))
    for round_index in range(epochs * ROUNDS_PER_EPOCH):
        round_df = hashed_df.filter(
            pmod("draw", lit(ROUNDS_PER_EPOCH)) == round_index % ROUNDS_PER_EPOCH
        )
        shards = (
            round_df.repartitionById(shard_count, "shard")
            .sortWithinPartitions("shard", "draw")
            .groupBy("shard")
        )
        model = _train_round(shards, model, mask_rate, round_index)
    return model


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``n_tokens``, ``log_likelihood`` (summed over all tokens) and ``log_perplexity``.

    ``log_perplexity`` is the negative log-likelihood per word, in nats; lower means more typical text.
    Null or blank text has no tokens, a ``log_likelihood`` of 0 and a null perplexity. Long texts are
    not truncated. Rows are scored independently, so duplicates get the same scores and empty input
    gives empty output. Input columns pass through unless an output column has the same name.
    """
    schema = "n_words long, n_tokens long, log_likelihood double, log_perplexity double"
    return with_struct_fields(
        documents, make_batch_udf(partial(_score_texts, model=model), schema)("text")
    )


def compute_token_log_probabilities(
    words: Words, model: MaskedModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's log-probability given its context, and the token offsets that delimit the texts."""
    tokens, offsets = model.vocabulary.tokens(words)
    return (
        model.network().log_probabilities(
            _get_contexts(tokens, offsets, model), tokens
        ),
        offsets,
    )


def _score_texts(texts: pa.Array, model: MaskedModel) -> dict:
    words = Words.of(texts)
    log_probs, offsets = compute_token_log_probabilities(words, model)
    totals = segment_sums(log_probs, offsets, np.float64)
    means = pa.array(-totals / np.maximum(words.counts, 1), mask=words.counts == 0)
    return {
        "n_words": words.counts,
        "n_tokens": np.diff(offsets),
        "log_likelihood": totals,
        "log_perplexity": means,
    }


def _get_contexts(
    tokens: np.ndarray, offsets: np.ndarray, model: MaskedModel, indices=slice(None)
) -> np.ndarray:
    """Return the context tokens around each position in ``indices`` (all positions by default)."""
    radius = model.radius
    positions = np.arange(len(tokens)) + radius * np.repeat(
        np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded = np.full(
        len(tokens) + radius * len(offsets), len(model.vocabulary.counts), np.int32
    )
    padded[positions] = tokens
    window_starts = positions[indices] - radius
    return np.stack(
        [
            padded[step:].take(window_starts)
            for step in range(2 * radius + 1)
            if step != radius
        ],
        axis=1,
    )


def _train_round(
    shards: GroupedData, model: MaskedModel, mask_rate: float, round_index: int
) -> MaskedModel:
    """Run one training round and return the updated model, weighting each shard by its example count."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _train_shard(batches, model, mask_rate, round_index)

    sums = _sum_vectors(
        shards.applyInArrow(train, "start long, values binary"),
        len(model.parameters) + 1,
    )
    return model._replace(
        parameters=(model.parameters + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    model: MaskedModel,
    mask_rate: float,
    round_index: int,
) -> Iterator[pa.RecordBatch]:
    """Train on a shard and yield slices of one vector: the parameter delta times the example count, then that count."""
    network, num_examples = model.network(), 0
    rng = np.random.default_rng(round_index)
    for batch in split_batches(batches, "text"):
        tokens, offsets = model.vocabulary.tokens(Words.of(batch["text"]))
        masked = rng.permutation(np.flatnonzero(rng.random(len(tokens)) < mask_rate))
        network.train(
            _get_contexts(tokens, offsets, model, masked),
            tokens[masked],
            LEARNING_RATE / (1 + round_index) ** 0.5,
        )
        num_examples += len(masked)

    vector = np.concatenate(
        [(network.parameters - model.parameters) * num_examples, [num_examples]],
        dtype=np.float32,
    )
    starts = [
        start
        for start in range(0, len(vector), _VECTOR_SLICE_SIZE)
        if vector[start : start + _VECTOR_SLICE_SIZE].any()
    ]
    if starts:
        yield pa.record_batch(
            {
                "start": starts,
                "values": [
                    vector[start : start + _VECTOR_SLICE_SIZE].tobytes()
                    for start in starts
                ],
            }
        )


def _sum_vectors(slices: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' vectors slice by slice on the executors, so only the total is collected to the driver."""

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                flatten_bytes(batch["values"])[0]
                .view(np.float32)
                .reshape(batch.num_rows, -1)
                .sum(0, np.float64)
            )
        yield pa.record_batch(
            {
                "start": batch["start"][:1],
                "values": [total.astype(np.float32).tobytes()],
            }
        )

    sums = np.zeros(size)
    for start, values in (
        slices.groupBy("start").applyInArrow(sum_slices, slices.schema).collect()
    ):
        sums[start : start + _VECTOR_SLICE_SIZE] = np.frombuffer(values, np.float32)
    return sums
