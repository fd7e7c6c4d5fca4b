"""Subword tokenisation with a fixed-size vocabulary and byte fallback, so no word is dropped or unknown.

A frequent word is a single token. Other words are padded with at least one space and split into
four-byte subwords. Infrequent subwords are halved repeatedly, down to single bytes if necessary.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from feedsift.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    split_batches,
)
from feedsift.llm.words import Words
from feedsift.plans.checkpoints import materialize

MAX_WHOLE_WORDS = 1 << 15
MAX_PIECES_PER_SIZE = 1 << 13

_PIECE_BITS = (32, 16, 8)
_SPACES = int.from_bytes(b"    ")
_LEADING_BYTE_MASKS = np.array(
    [2**32 - 2 ** (32 - 8 * num_bytes) for num_bytes in range(5)]
)


class Vocabulary(NamedTuple):
    """Whole-word hashes (``words``), integer-encoded subwords by size (``pieces``) and their ``counts``, in that order."""

    words: np.ndarray
    pieces: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def count(
        cls,
        texts: DataFrame,
        whole_words: int = MAX_WHOLE_WORDS,
        pieces_of_a_size: int = MAX_PIECES_PER_SIZE,
    ) -> Self:
        """Build a vocabulary from the most frequent words, then the most frequent subwords of the remaining words."""
        word_counts_df = _count_keys(texts, lambda words: words.hashes().view(np.int64))
        frequent_hashes, counts = _collect_as_arrays(
            _get_most_frequent(word_counts_df.filter("n > 1"), whole_words)
        )
        counts_df = _count_keys(
            texts, lambda words: _split_into_subwords(words, frequent_hashes)[2]
        )
        subwords = []
        for bits in _PIECE_BITS[1:]:
            counts_df = materialize(counts_df)
            top_df = _get_most_frequent(counts_df, pieces_of_a_size)
            keys, top_counts = _collect_as_arrays(top_df)
            subwords = [*subwords, keys]
            counts = np.append(counts, top_counts)
            halves = expr(f"explode(array(key div {2**bits}, key % {2**bits})) as key")
            remaining_df = counts_df.join(broadcast(top_df), "key", "left_anti")
            counts_df = (
                remaining_df.select(halves, "n")
                .groupBy("key")
                .agg(F.sum("n").alias("n"))
            )
        return cls(
            frequent_hashes,
            [*subwords, np.arange(256)],
            np.append(counts, np.bincount(*_collect_as_arrays(counts_df), 256)),
        )

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise all texts, returning a flat array of token IDs and the offsets of each text."""
        token_ids, offsets, subwords = _split_into_subwords(words, self.words)
        first_token_id = len(self.words)
        for subword_vocab, bits in zip(self.pieces, _PIECE_BITS):
            unresolved = np.flatnonzero(token_ids < 0)
            vocab_indices = lookup_indices(subwords, subword_vocab)
            token_ids[unresolved] = np.where(
                vocab_indices < 0, -1, first_token_id + vocab_indices
            )
            split_positions = unresolved[vocab_indices < 0]
            token_ids = np.insert(token_ids, split_positions, -1)
            offsets = offsets + np.searchsorted(split_positions, offsets)
            subwords = np.column_stack(
                np.divmod(subwords[vocab_indices < 0], 2 ** (bits // 2))
            ).ravel()
            first_token_id += len(subword_vocab)
        return token_ids, offsets


def _split_into_subwords(
    words: Words, frequent_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split out-of-vocabulary words, returning token IDs (-1 for each subword), text offsets and the subwords."""
    vocab_indices = lookup_indices(words.hashes().view(np.int64), frequent_hashes)
    is_oov = vocab_indices < 0
    tokens_per_word = np.where(is_oov, (words.ends - words.starts) // 4 + 1, 1)

    starts = words.starts[is_oov]
    counts = tokens_per_word[is_oov]
    byte_offsets = 4 * concat_ranges(starts, counts) - 3 * np.repeat(starts, counts)
    uint32_view = np.ndarray(
        len(words.data),
        ">u4",
        np.append(words.data, np.zeros(4, np.uint8)),
        strides=(1,),
    )
    byte_masks = _LEADING_BYTE_MASKS[
        np.minimum(np.repeat(words.ends[is_oov], counts) - byte_offsets, 4)
    ]
    return (
        np.repeat(vocab_indices, tokens_per_word),
        lengths_to_offsets(tokens_per_word)[words.offsets],
        uint32_view[byte_offsets] & byte_masks | _SPACES & ~byte_masks,
    )


def _count_keys(texts: DataFrame, key_func: Callable[[Words], np.ndarray]) -> DataFrame:
    """Count the keys that ``key_func`` extracts from the texts' words, returning ``key, n`` rows."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                list(np.unique(key_func(Words.of(batch["text"])), return_counts=True)),
                ["key", "n"],
            )

    return (
        texts.select("text")
        .mapInArrow(count_per_batch, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _get_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    return counts_df.orderBy(desc("n"), "key").limit(limit)


def _collect_as_arrays(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
