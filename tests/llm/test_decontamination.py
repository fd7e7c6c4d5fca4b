import re

import pytest

from feedsift.llm import decontamination, queries, queries_sql
from feedsift.llm.decontamination import drop_contaminated, find_contamination
from feedsift.llm.tables import read_table
from feedsift.plans import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, metric_total, physical_plan

COLUMNS = ("doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")


def lower_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = lower_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = lower_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in range(1, 11):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_finds_all_ngram_overlaps_for_any_item_length(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        (length, " ".join(random_words(length, length))) for length in range(1, 14)
    ]
    # A two-word vocabulary produces many identical hashes and near matches.
    items += [
        (20, " ".join(random_words(20, 60, vocabulary=2))),
        (21, "Ha " * 12),
        (100, "École, ÉCOLE_x!"),
        (None, "no id"),
    ]
    items += [
        items[11],
        (30, items[11][1]),
        (31, None),
        (32, "..."),
        (33, " ".join(random_words(33, 9, vocabulary=2))),
    ]
    excerpts = [random_words(n % 14, n % 14)[n % 2 :] for n in range(90)]
    texts = [
        " ".join(random_words(100 + n, n % 9) + excerpt + random_words(200 + n, n % 4))
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [" ".join(random_words(n, 400, vocabulary=2)) for n in range(5)]
    texts += [" ".join(random_words(n, n)).upper() for n in range(14)]
    texts += [
        "ha-" * 50,
        "ha " * 9,
        "École École X",
        "école école x",
        "No, ID.",
        " ".join(random_words(7, 20_000)),
    ]
    texts += EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[12]), (None, texts[12])]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result_df.select(*COLUMNS), reference_contamination(rows, items))


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = random_words(1, 30)
    rows = [
        (1, " ".join(item[5:15])),
        (1, " ".join(item[5:14])),
        (None, " ".join(item)),
        (2, None),
        (2, None),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(df, benchmark(spark, [(1, " ".join(item))]))
    assert clean_df.columns == df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_shuffle_stays_small_when_benchmark_exceeds_broadcast_threshold(
    spark, sample, monkeypatch, plain_shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    benchmark_index = decontamination._index_benchmark(
        read_table(spark, sample.path, "benchmark"), 10
    )
    monkeypatch.setattr(decontamination, "materialize", lambda df: df)
    seeds_df = decontamination._find_seeds(
        read_table(spark, sample.path, "documents"), benchmark_index, 10
    )
    assert (
        metric_total(seeds_df, "shuffleBytesWritten")
        < sum(len(row["text"]) for row in sample.rows("documents")) / 4
    )
    assert "Python" not in physical_plan(seeds_df)


def test_empty_tables(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(result_df.select(*COLUMNS), [(1, 2, 0, [], [], False)])
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.benchmark_overlap(spark, sample.path),
        run_duckdb_query(sample.path, queries_sql.BENCHMARK_OVERLAP),
    )
