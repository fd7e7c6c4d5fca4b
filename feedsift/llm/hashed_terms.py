"""Extract terms from a batch of texts as 32-bit feature hashes.

A term is a lowercased, accent-stripped word, or a prefix or suffix of one, so that inflected,
compound and misspelled forms share terms with the forms seen in training. Each distinct
word is processed only once per batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.arrays import (
    GOLDEN_GAMMA,
    dictionary_encode,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    run_starts,
)
from feedsift.llm.factorization import SparseRows
from feedsift.llm.words import hash_spans

# Lengths in characters.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 5)
# Term frequencies are capped at this value before log scaling.
MAX_TERM_FREQUENCY = 4

_WORD_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"
# Accents and invisible characters, which could be used to obfuscate a word.
_IGNORED_CHAR_PATTERN = r"[\x{0300}-\x{036F}\p{Cf}]"
# Scripts written without spaces, where each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


def vectorize_texts(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> SparseRows:
    """Return a sparse row of log-scaled term frequencies for each text. Null texts give empty rows.

    Columns are term hashes or, given a ``vocabulary`` of hashes, indices into it with unknown terms dropped.
    """
    chunks = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    chunk_codes, distinct_chunks = dictionary_encode(chunks.flatten())
    chunk_indices, columns = _hash_chunk_terms(distinct_chunks)
    if vocabulary is not None:
        vocab_indices = lookup_indices(columns, vocabulary)
        chunk_indices = chunk_indices[vocab_indices >= 0]
        columns = vocab_indices[vocab_indices >= 0]
    term_counts = np.bincount(chunk_indices, minlength=len(distinct_chunks))
    columns_by_chunk = np.sort(chunk_indices << 32 | columns) & 0xFFFFFFFF

    counts = term_counts[chunk_codes]
    packed_keys = np.repeat(chunks.value_parent_indices().to_numpy() << 32, counts)
    packed_keys |= columns_by_chunk[
        concat_ranges(lengths_to_offsets(term_counts)[chunk_codes], counts)
    ]
    packed_keys.sort()
    starts = run_starts(packed_keys)
    values = np.log2(
        1 + np.minimum(np.diff(starts, append=len(packed_keys)), MAX_TERM_FREQUENCY)
    )
    return SparseRows(
        np.searchsorted(packed_keys[starts] >> 32, np.arange(len(texts) + 1)),
        packed_keys[starts] & 0xFFFFFFFF,
        values,
    )


def _hash_chunk_terms(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk index and hash of every term in the whitespace-delimited ``chunks``."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(chunks, "NFKD")), _IGNORED_CHAR_PATTERN, ""
    )
    words = pc.split_pattern_regex(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "),
        _WORD_SEPARATOR_PATTERN,
    )
    parent_indices = words.value_parent_indices().to_numpy()
    data, byte_offsets = flatten_bytes(words.flatten())
    char_to_byte = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    char_offsets = np.searchsorted(char_to_byte, byte_offsets)
    starts, ends = char_offsets[:-1], char_offsets[1:]

    spans = [(starts, ends, 1)]
    spans += [(starts, starts + length, length) for length in PREFIX_LENGTHS]
    spans += [(ends - length, ends, length) for length in SUFFIX_LENGTHS]
    chunk_indices, hashes = [], []
    for salt, (span_starts, span_ends, length) in zip(
        np.arange(len(spans), dtype=np.uint64) * GOLDEN_GAMMA, spans
    ):
        is_long_enough = ends - starts >= length
        chunk_indices.append(parent_indices[is_long_enough])
        hashes.append(
            mix64(
                hash_spans(
                    data,
                    char_to_byte[span_starts[is_long_enough]],
                    char_to_byte[span_ends[is_long_enough]],
                )
                + salt
            )
        )
    return np.concatenate(chunk_indices), (
        np.concatenate(hashes) >> np.uint64(32)
    ).astype(np.int64)
