import numpy as np
import pyarrow as pa
import pytest

from feedsift.llm import queries, queries_sql, substring_dedup
from feedsift.llm.substring_dedup import remove_repeated_passages
from feedsift.llm.words import Words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    random_words,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = extract_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(words), len(removed_positions), kept_text)
    return [results[row] for row in rows]


@pytest.mark.parametrize("window", [20, 3])
def test_deduplication_matches_brute_force_on_edge_cases(spark, window):
    passage = random_words(1, 60)
    phrase = random_words(2, 12)
    texts = [
        " ".join(random_words(10 + n, n) + passage[n % 45 :] + random_words(500 + n, 9))
        for n in range(60)
    ]
    texts += [
        "\t\n ".join(random_words(900 + n, 15) + phrase + random_words(n % 7, 15))
        for n in range(60)
    ]
    texts += [
        "la " * 300,
        "la " * 25,
        " ".join(random_words(3, 19) * 2),
        " ".join(random_words(4, 30_000, vocabulary=2)),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = [(7 * n % 139 - 50, text) for n, text in enumerate(texts)]
    rows += [
        *rows[:3],
        (-99, " ".join(random_words(5, 40))),
        (-99, " ".join(random_words(5, 40))),
        (None, " ".join(passage)),
    ]

    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window
    )
    assert set(CONFLICTING_COLUMNS) < set(deduplicated_df.columns)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        reference_substring_dedup(rows, window),
    )


def test_hash_collisions_are_not_flagged_as_duplicates():
    words = Words.of(pa.array(["a b c d a b c d x"]))
    starts = words.window_starts(2)
    is_first, is_duplicate = substring_dedup._flag_duplicate_windows(
        words, starts, np.zeros(8, np.uint64), starts, 2
    )
    assert (
        np.flatnonzero(is_duplicate).tolist()
        == [4, 5, 6]
        == np.flatnonzero(~is_first).tolist()
    )


def test_frequent_phrase_does_not_cause_bucket_skew(spark):
    rows = [
        (
            n,
            " ".join(
                random_words(n, 10) + random_words(-1, 14) + random_words(5000 + n, 10)
            ),
        )
        for n in range(2, 2002)
    ]
    frequent_ngrams, _ = substring_dedup._find_frequent_ngrams(
        documents(spark, rows), 4
    )
    batch = pa.record_batch(
        {
            "id": [row[0] for row in rows],
            "variant": [0] * 2000,
            "text": [row[1] for row in rows],
        }
    )
    (packed_batch,) = substring_dedup._pack_batches(
        iter([batch]), 20, frequent_ngrams, 16, b""
    )
    sizes = np.array([len(words) for words in packed_batch["words"].to_pylist()])
    assert len(sizes) == 16 and sizes.max() < 1.3 * sizes.mean()


def test_bucket_size_stays_bounded_when_passage_repeats_in_every_batch(monkeypatch):
    original_sweep, sizes = substring_dedup._sweep, []

    def sweep_spy(runs, text, *args, **kwargs):
        sizes.append(len(runs) + len(text))
        return original_sweep(runs, text, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "_sweep", sweep_spy)
    rows = [
        (
            37 * n % 401,
            " ".join(random_words(1, 60)[n % 30 :] + random_words(2 + n % 3, 25) * 2),
        )
        for n in range(1, 402)
    ]
    rows += rows[-1:] * 200
    batches = (
        pa.record_batch({"id": [doc_id], "variant": [0], "text": [text]})
        for doc_id, text in rows
    )
    packed_batches = substring_dedup._pack_batches(
        batches, 20, np.zeros(0, np.uint64), 1, b""
    )
    removed_positions = {doc_id: set() for doc_id, _ in rows}
    for span in pa.Table.from_batches(
        substring_dedup._find_repeats(packed_batches, 20, b"", 1_000)
    ).to_pylist():
        removed_positions[span["id"]].update(range(span["start"], span["end"]))
    assert [len(removed_positions[doc_id]) for doc_id, _ in rows] == [
        result[2] for result in reference_substring_dedup(rows, 20)
    ]
    assert len(sizes) > 50 and max(sizes) < 15_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.repeated_passages(spark, sample.path),
        run_duckdb_query(sample.path, queries_sql.REPEATED_PASSAGES),
    )
