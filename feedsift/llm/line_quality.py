"""Document quality filtering based on the share of text in content lines.

Each non-blank line is represented by a few shape features. A conditional random field jointly labels
a document's lines as content or boilerplate, so each label also depends on neighbouring lines.
Two heuristic rules, on length and repetition, take precedence. Evaluation needs no shuffle.
"""

import string
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, size, xxhash64

from feedsift.llm.arrays import (
    to_binary_array,
    coverage_mask,
    dictionary_encode,
    is_repeated,
    mix64,
    lookup_indices,
    segment_sums,
    window_hashes,
)
from feedsift.llm.crf import ChainModel
from feedsift.llm.rows import make_batch_udf, with_struct_fields
from feedsift.llm.words import NEWLINE, Words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

SAMPLE_DOCUMENTS = 2_000
SAMPLE_LINES = 200
_SPLICED_LINES = 2
_SEQUENCE_LINES = 30

# Characters counted as symbols, code characters that are rare in prose, and words typical of boilerplate.
SYMBOLS = "#*$%&|<>"
CODE_CHARACTERS = "{}[]=_~^@\\/+`"
CUE_WORDS = "© copyright rights reserved license licensed cookie cookies subscribe newsletter login privacy"

# Prior feature weights, used until the model is trained. Each feature ranges from 0 to 1.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": 5.0,
    "ends_sentence": 1.5,
    "starts_with_capital": 0.3,
    "symbols": -9.0,
    "code_characters": -5.0,
    "exclamations": -3.0,
    "capitals": -6.0,
    "digits": -5.0,
    "long_words": -2.0,
    "cue_words": -6.0,
    "repeats_line": -4.0,
    "repeated_words": -2.0,
    "stutter": -8.0,
}
DEFAULT_MODEL = ChainModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, line_is_content array<boolean>"
)


class Lines(NamedTuple):
    """The non-blank lines in a batch of texts. Text ``t`` spans lines ``offsets[t]`` to ``offsets[t + 1]``."""

    offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Compute counts, features and a hash for each non-blank line."""
        words = Words.of(texts)
        data = words.data
        text_ids = words.owners()
        hashes = words.hashes()
        byte_offsets = np.append(0, np.flatnonzero(data == NEWLINE) + 1)
        all_word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank = np.flatnonzero(np.diff(all_word_offsets))
        word_offsets = np.append(all_word_offsets[non_blank], len(text_ids))
        line_text_ids = text_ids[word_offsets[:-1]]

        # Most bytes are lowercase letters or spaces, so filter them out before counting other characters.
        candidates = np.flatnonzero(
            (data - np.uint8(ord("a")) >= 26) & (data > ord(" "))
        )
        candidate_bytes = data[candidates]
        candidate_offsets = np.searchsorted(candidates, byte_offsets)

        def count_bytes(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, candidate_offsets)[non_blank]

        def count_characters(characters: str) -> np.ndarray:
            return count_bytes(_character_mask(candidate_bytes, characters))

        n_words = np.diff(word_offsets)
        chars = segment_sums(words.ends - words.starts, word_offsets) - count_bytes(
            candidate_bytes >> 6 == 0b10
        )
        line_codes = dictionary_encode(to_binary_array(data, byte_offsets))[0][
            non_blank
        ]
        is_duplicate = np.ones(len(non_blank), bool)
        is_duplicate[
            np.unique(line_text_ids << 32 | line_codes, return_index=True)[1]
        ] = False
        counts = {
            "n_words": n_words,
            "word_chars": chars,
            "n_symbols": count_characters(SYMBOLS),
            "n_dup_lines": is_duplicate,
            "n_repeat_words": segment_sums(
                _in_repeated_window(words, hashes, text_ids), word_offsets
            ),
        }

        repeats_previous_word = np.zeros(len(hashes), bool)
        repeats_previous_word[1:] = (hashes[1:] == hashes[:-1]) & (
            text_ids[1:] == text_ids[:-1]
        )
        features = {
            "constant": np.ones(len(non_blank)),
            "length": np.log(n_words) / 5,
            "ends_sentence": _character_mask(
                data[words.ends[word_offsets[1:] - 1] - 1], '.?!"'
            ),
            "starts_with_capital": _character_mask(
                data[words.starts[word_offsets[:-1]]], string.ascii_uppercase
            ),
            "symbols": 2 * counts["n_symbols"] / n_words,
            "code_characters": count_characters(CODE_CHARACTERS) / n_words,
            "exclamations": count_characters("!") / (n_words + 1),
            "capitals": count_characters(string.ascii_uppercase) / (chars + 4),
            "digits": count_characters(string.digits) / chars,
            "long_words": chars / n_words / 12 - 1,
            "cue_words": 6
            * segment_sums(lookup_indices(hashes, _cue_hashes()) >= 0, word_offsets)
            / n_words,
            "repeats_line": is_duplicate,
            "repeated_words": counts["n_repeat_words"] / n_words,
            "stutter": segment_sums(repeats_previous_word, word_offsets) / n_words,
        }
        matrix = np.stack([features[name] for name in PRIOR_WEIGHTS], axis=1).clip(0, 1)
        offsets = np.searchsorted(line_text_ids, np.arange(len(texts) + 1))
        return cls(
            offsets, counts, matrix, segment_sums(hashes.view(np.int64), word_offsets)
        )


def evaluate_quality(
    documents: DataFrame,
    model: ChainModel = DEFAULT_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics, line labels and a ``kept`` flag to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in an 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated.
    - ``line_is_content``: the predicted label of each non-blank line.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    A null or blank text has zero counts and no lines, and is not kept. Rows are evaluated
    independently and without truncation, so duplicate rows get the same result and empty input
    returns no rows. Other columns pass through unless they share a name with an output column.
    """
    return with_struct_fields(
        documents, _make_quality_udf(model, min_content_share)("text")
    )


def drop_low_quality(
    documents: DataFrame,
    model: ChainModel = DEFAULT_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with their columns unchanged."""
    return documents.filter(_make_quality_udf(model, min_content_share)("text")["kept"])


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> ChainModel:
    """Train the line classifier on documents with a ``quality`` of 0 or 1 in ``labels``.

    Samples up to ``sample_documents`` documents by hash, then drops any with more than
    ``sample_lines`` lines. A line is labelled boilerplate if its document is low quality or it
    duplicates an earlier line. Lines shared by many documents are uninformative and are excluded.
    Short runs of the remaining lines are spliced into mixed sequences, since training on whole
    documents would teach the model that labels never change. Null labels are ignored. Returns
    ``DEFAULT_MODEL`` if there is no labelled text.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        sample_documents
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features_udf = make_batch_udf(
        _describe, "features array<double>, hashes array<long>"
    )
    featurized = with_struct_fields(texts, features_udf("text")).drop("text")
    usable = featurized.filter(size("hashes").between(1, sample_lines))
    sample = (
        usable.orderBy(xxhash64("doc_id", "hashes"), "quality")
        .limit(sample_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return DEFAULT_MODEL

    hashes = sample["hashes"].combine_chunks()
    offsets = hashes.offsets.to_numpy().astype(np.int64)
    text_ids = np.repeat(np.arange(sample.num_rows), np.diff(offsets))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    codes = dictionary_encode(hashes.flatten())[0]
    doc_frequencies = np.bincount(
        np.unique(codes.astype(np.int64) << 32 | text_ids) >> 32
    )[codes]
    is_duplicate = features[:, list(PRIOR_WEIGHTS).index("repeats_line")] > 0
    is_content = (sample["quality"].to_numpy()[text_ids] > 0) & ~is_duplicate

    informative = np.flatnonzero(doc_frequencies < max(5, sample.num_rows / 100))
    spliced = informative[
        np.argsort(
            mix64((informative // _SPLICED_LINES).astype(np.uint64)), kind="stable"
        )
    ]
    sequence_offsets = np.append(
        np.arange(0, len(spliced), _SEQUENCE_LINES), len(spliced)
    )
    return DEFAULT_MODEL.fit(
        features[spliced], is_content[spliced].astype(np.int64), sequence_offsets
    )


def _make_quality_udf(model: ChainModel, min_content_share: float):
    return make_batch_udf(
        partial(_evaluate_batch, model=model, min_content_share=min_content_share),
        _QUALITY_SCHEMA,
    )


def _evaluate_batch(
    texts: pa.Array, model: ChainModel, min_content_share: float
) -> dict:
    lines = Lines.of(texts)
    totals = {
        name: segment_sums(values, lines.offsets)
        for name, values in lines.counts.items()
    }
    is_content = model.decode(lines.features, lines.offsets)
    share = segment_sums(
        lines.counts["word_chars"] * is_content, lines.offsets
    ) / np.maximum(totals["word_chars"], 1)
    failed = (totals["n_words"] < MIN_WORDS) | (
        100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * totals["n_words"]
    )
    return totals | {
        "base_failed": failed,
        "kept": ~failed & (share >= min_content_share),
        "content_share": share,
        "line_is_content": pa.ListArray.from_arrays(lines.offsets, is_content),
    }


def _describe(texts: pa.Array) -> dict:
    lines = Lines.of(texts)
    return {
        "features": pa.ListArray.from_arrays(
            lines.offsets * len(PRIOR_WEIGHTS), lines.features.ravel()
        ),
        "hashes": pa.ListArray.from_arrays(lines.offsets, lines.hashes),
    }


def _in_repeated_window(
    words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    repeat_starts = starts[
        is_repeated(
            (window_hashes(hashes, REPEAT_WINDOW) + text_ids.view(np.uint64))[starts]
        )
    ]
    return coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(hashes))


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table[data]


def _cue_hashes() -> np.ndarray:
    case_variants = [*CUE_WORDS.split(), *CUE_WORDS.title().split()]
    variants = [word + suffix for word in case_variants for suffix in ("", ".", ",")]
    return Words.of(pa.array(variants)).hashes()
