"""Exact substring deduplication using super-k-mer partitioning.

The method comes from k-mer counting in genomics. A window's minimiser is the smallest hash among
its word n-grams. Equal windows have the same minimiser, so it serves as the bucket key.
Adjacent windows usually share it too, so they are shuffled together as one string, a super-k-mer,
which reduces the shuffle from twenty times the text size to about three. Within each bucket the
strings are split back into windows, which are sorted and compared word by word.

Two measures limit skew. Windows that repeat within a batch are deduplicated map-side and shuffled
once. The most frequent n-grams are excluded as minimisers, so the distinct windows around a
common phrase do not all land in one bucket. A passage present in every batch is still sent once
per batch, so a bucket is compacted whenever its buffer fills: only distinct windows stay in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct, substring

from feedsift.llm.arrays import (
    to_binary_array,
    coverage_mask,
    dictionary_encode,
    is_repeated,
    mix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    run_starts,
    segment_sums,
    split_batches,
    window_hashes,
)
from feedsift.llm.rows import (
    make_batch_udf,
    document_key,
    get_unused_column_name,
    with_struct_fields,
)
from feedsift.llm.words import Words

WINDOW_WORDS = 20
MINIMISER_WORDS = 4

# Shuffle tuning settings; they do not affect the result.
BUCKET_BYTES = 6 << 20
BARRED_MINIMISERS = 1 << 16
FREQUENT_IN_BATCH = 8
COMPRESSION_LEVEL = 5
DICTIONARY_BYTES = 1 << 18

_NO_MINIMISER = np.iinfo(np.uint64).max
# A run of consecutive windows shuffled together. A ``settled`` run is a known duplicate and carries no text.
_RUN = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("settled", "?"),
    ]
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either in
    a document with a smaller id or in the same document. Duplicates are detected on the original
    input, so the first occurrence of a passage is always kept.

    A null or empty text has no words and an empty ``kept_text``; a text shorter than a window is
    kept whole. Rows with the same id and text count as one document and are not deduplicated against
    each other. Long texts are not truncated. Other columns pass through unless they share a name
    with one of the three output columns, and empty input returns no rows.
    """
    temp_col = get_unused_column_name(documents, "repeats")
    by_document = find_repeated_spans(documents, window).groupBy("key")
    spans_df = by_document.agg(collect_list(struct("start", "end")).alias("spans"))
    lookup_df = spans_df.select(struct("key", "spans").alias(temp_col)).hint(
        "shuffle_hash"
    )
    joined_df = documents.join(
        lookup_df, document_key() == col(temp_col)["key"], "left"
    )
    remove_spans_udf = make_batch_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    return with_struct_fields(
        joined_df, remove_spans_udf("text", col(temp_col)["spans"])
    ).drop(temp_col)


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return duplicate spans as half-open, possibly overlapping ranges of word positions: ``key, start, end``."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    excluded_hashes, text_bytes = _find_frequent_ngrams(
        texts, min(MINIMISER_WORDS, window)
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = num_partitions * (
        1 + 3 * text_bytes // (num_partitions * BUCKET_BYTES)
    )
    dictionary = _build_compression_dictionary(texts)

    pack_func = partial(
        _pack_batches,
        window=window,
        barred=excluded_hashes,
        buckets=num_buckets,
        dictionary=dictionary,
    )
    packed_df = texts.mapInArrow(
        pack_func, "bucket int, runs binary, words binary"
    ).repartitionById(num_partitions, "bucket")

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeats(batches, window, dictionary, 2 * BUCKET_BYTES)

    spans_df = packed_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "id long, variant int, start int, end int"
    )
    return spans_df.select(struct("id", "variant").alias("key"), "start", "end")


def _find_frequent_ngrams(texts: DataFrame, ngram_size: int) -> tuple[np.ndarray, int]:
    """Return the hashes of the most frequent word n-grams and the total text size in bytes."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            hashes = window_hashes(words.hashes(), ngram_size)[
                words.window_starts(ngram_size)
            ]
            unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            is_frequent = counts >= FREQUENT_IN_BATCH
            yield pa.record_batch(
                {"hash": unique_hashes[is_frequent], "total": counts[is_frequent]}
            )
            yield pa.record_batch(
                {"hash": pa.nulls(1, pa.int64()), "total": [len(words.data)]}
            )

    counts_df = texts.select("text").mapInArrow(count_ngrams, "hash long, total long")
    totals_df = counts_df.groupBy("hash").agg(F.sum("total").alias("total"))
    # The null-hash row holds the byte count, which exceeds any n-gram count, so it sorts first.
    top = (
        totals_df.orderBy(desc("total"), "hash").limit(BARRED_MINIMISERS + 1).toArrow()
    )
    return (
        top["hash"].drop_null().to_numpy().view(np.uint64),
        pc.max(top["total"]).as_py() or 0,
    )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Build a zstd dictionary from corpus samples so that even small blocks compress well."""
    samples = (
        texts.select(substring("text", 1, 512)).dropna().take(DICTIONARY_BYTES // 512)
    )
    return "".join(f" {sample}" for (sample,) in samples).encode()


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    window: int,
    barred: np.ndarray,
    buckets: int,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket, containing the bucket's compressed runs and words."""
    run_compressor = zstandard.ZstdCompressor(1)
    word_compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(dictionary)
    )
    for batch in split_batches(batches, "text", BUCKET_BYTES):
        words = Words.of(batch["text"])
        runs, first_words, bucket_ids = _build_super_kmers(
            batch, words, window, barred, buckets
        )
        if not len(runs):
            continue
        buffer, offsets = words.spaced()
        text = buffer.tobytes()
        starts = offsets[first_words]
        ends = np.where(
            runs["settled"], starts, offsets[first_words + runs["windows"] + window - 1]
        )
        run_texts = [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

        bucket_starts = run_starts(bucket_ids).tolist()
        bucket_slices = [
            slice(*bounds)
            for bounds in zip(bucket_starts, [*bucket_starts[1:], len(runs)])
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts].astype(np.int32),
                "runs": [
                    run_compressor.compress(runs[bucket_slice].tobytes())
                    for bucket_slice in bucket_slices
                ],
                "words": [
                    word_compressor.compress(b"".join(run_texts[bucket_slice]))
                    for bucket_slice in bucket_slices
                ],
            }
        )


def _build_super_kmers(
    batch: pa.RecordBatch, words: Words, window: int, barred: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's runs of windows sorted by bucket, with each run's first word index and bucket ID."""
    ids = batch["id"].to_numpy()
    variants = batch["variant"].to_numpy()
    starts = words.window_starts(window)
    doc_indices = words.owners()[starts]
    positions = starts - words.offsets[doc_indices]
    word_hashes = words.hashes()
    hashes = window_hashes(word_hashes, window)[starts]
    is_first, is_duplicate = _flag_duplicate_windows(
        words,
        starts,
        hashes,
        _rank_documents(ids, variants)[doc_indices] + positions,
        window,
    )

    bucket_keys = _compute_minimisers(word_hashes, window, barred)[starts]
    bucket_keys = np.where(bucket_keys == _NO_MINIMISER, hashes, bucket_keys)
    bucket_keys[is_duplicate] = (ids + variants)[doc_indices[is_duplicate]]

    emitted = np.flatnonzero(is_first | is_duplicate)
    run_offsets = run_starts(
        bucket_keys[emitted],
        is_duplicate[emitted],
        doc_indices[emitted],
        emitted - np.arange(len(emitted)),
    )
    first_windows = emitted[run_offsets]
    runs = np.empty(len(run_offsets), _RUN)
    runs["id"], runs["variant"] = (
        ids[doc_indices[first_windows]],
        variants[doc_indices[first_windows]],
    )
    runs["start"], runs["windows"] = positions[first_windows], np.diff(
        run_offsets, append=len(emitted)
    )
    runs["settled"] = is_duplicate[first_windows]

    bucket_ids = (mix64(bucket_keys[first_windows]) % np.uint64(buckets)).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    return runs[order], starts[first_windows][order], bucket_ids[order]


def _compute_minimisers(
    word_hashes: np.ndarray, window: int, barred: np.ndarray
) -> np.ndarray:
    """Return the minimum n-gram hash of the window starting at each word, excluding hashes in ``barred``."""
    ngram_size = min(MINIMISER_WORDS, window)
    minimisers = window_hashes(word_hashes, ngram_size)
    minimisers[lookup_indices(minimisers, barred) >= 0] = _NO_MINIMISER
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimisers[:-step] = np.minimum(minimisers[:-step], minimisers[step:])
        covered += step
    return minimisers


def _rank_documents(ids: np.ndarray, variants: np.ndarray) -> np.ndarray:
    """Rank documents by id and variant, leaving the low 32 bits free for a word position."""
    order = np.lexsort((variants, ids))
    group_starts = run_starts(ids[order], variants[order])
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.repeat(group_starts, np.diff(group_starts, append=len(ids))) << 32
    return ranks


def _flag_duplicate_windows(
    words: Words, starts: np.ndarray, hashes: np.ndarray, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag one earliest occurrence of each distinct window, and all windows that duplicate one of smaller rank.

    Windows are sorted by hash, then compared word by word with the earliest window of the same
    hash. Hash collisions are resolved by repeating the comparison among the unmatched windows.
    """
    is_first = ~is_repeated(hashes)
    is_duplicate = np.zeros(len(starts), bool)
    pending = np.flatnonzero(~is_first)
    pending = pending[np.lexsort((ranks[pending], hashes[pending]))]

    word_mask = coverage_mask(
        starts[pending], starts[pending] + window, len(words.starts)
    )
    word_ids = np.zeros(len(word_mask), np.int32)
    word_ids[word_mask] = dictionary_encode(to_binary_array(*words.spaced(word_mask)))[
        0
    ]

    while len(pending):
        group_starts = run_starts(hashes[pending])
        is_first[pending[group_starts]] = True
        earliest = np.repeat(
            pending[group_starts], np.diff(group_starts, append=len(pending))
        )
        pending_starts = starts[pending]
        earliest_starts = starts[earliest]
        is_equal = np.ones(len(pending), bool)
        for offset in range(window):
            is_equal &= (
                word_ids[offset:][pending_starts] == word_ids[offset:][earliest_starts]
            )
        is_duplicate[pending[is_equal & (ranks[pending] > ranks[earliest])]] = True
        pending = pending[~is_equal]
    return is_first, is_duplicate


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes, buffer_limit: int
) -> Iterator[pa.RecordBatch]:
    """Decompress one bucket and yield its duplicate spans, compacting when buffers exceed ``buffer_limit`` bytes."""
    run_decompressor = zstandard.ZstdDecompressor()
    word_decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    )
    runs, text = bytearray(), bytearray()
    for batch in batches:
        for packed_runs, packed_words in zip(
            batch["runs"].to_pylist(), batch["words"].to_pylist()
        ):
            runs += run_decompressor.decompress(packed_runs)
            text += word_decompressor.decompress(packed_words)
            if len(runs) + len(text) > buffer_limit:
                spans, runs, text = _sweep(runs, text, window, more_to_come=True)
                buffer_limit = max(buffer_limit, 2 * (len(runs) + len(text)))
                yield spans
    yield _sweep(runs, text, window, more_to_come=False)[0]


def _sweep(
    held: bytearray, text: bytearray, window: int, more_to_come: bool
) -> tuple[pa.RecordBatch, bytearray, bytearray]:
    """Compact the buffered runs, returning the resolved duplicate spans and the retained runs with their text.

    If ``more_to_come`` is set, a run is retained as long as it contains the earliest occurrence of a window.
    """
    runs = np.frombuffer(held, _RUN)
    words = Words.of(pa.array([text], pa.large_binary()))
    unresolved = runs[~runs["settled"]]
    lengths = unresolved["windows"] + window - 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], unresolved["windows"])
    run_indices = np.repeat(np.arange(len(unresolved)), unresolved["windows"])
    positions = concat_ranges(unresolved["start"], unresolved["windows"])
    ranks = (
        _rank_documents(unresolved["id"], unresolved["variant"])[run_indices]
        + positions
    )
    is_first, is_duplicate = _flag_duplicate_windows(
        words, starts, window_hashes(words.hashes(), window)[starts], ranks, window
    )

    is_retained = np.zeros(len(unresolved), bool)
    is_retained[run_indices[is_first]] = more_to_come
    duplicates = np.flatnonzero(is_duplicate & ~is_retained[run_indices])
    run_offsets = run_starts(
        run_indices[duplicates], duplicates - np.arange(len(duplicates))
    )
    detected_runs = unresolved[run_indices[duplicates[run_offsets]]]
    detected_runs["start"], detected_runs["windows"] = positions[
        duplicates[run_offsets]
    ], np.diff(run_offsets, append=len(duplicates))
    duplicate_runs = np.concatenate([detected_runs, runs[runs["settled"]]])
    ends = duplicate_runs["start"] + duplicate_runs["windows"] + np.int32(window - 1)
    spans = pa.record_batch(
        {name: duplicate_runs[name].copy() for name in ("id", "variant", "start")}
        | {"end": ends}
    )
    retained_text = (
        words.spaced(np.repeat(is_retained, lengths))[0].tobytes()
        if more_to_come
        else b""
    )
    return spans, bytearray(unresolved[is_retained].tobytes()), bytearray(retained_text)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words.of(texts)
    doc_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    keep_mask = ~coverage_mask(starts, ends, len(words.starts))
    buffer, offsets = words.spaced(keep_mask)
    kept_counts = segment_sums(keep_mask, words.offsets)
    kept_text = to_binary_array(buffer, offsets[lengths_to_offsets(kept_counts)]).cast(
        pa.string()
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "kept_text": pc.ascii_rtrim(kept_text, " "),
    }
