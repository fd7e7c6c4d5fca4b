"""Tests that index sorts scale their task count with text volume, keeping task size bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from feedsift.plans import shuffles
from feedsift.streaming.changes import stream_index
from feedsift.streaming.intake import Arrivals
from tests.odd_rows import article, change
from tests.support import small_layouts, stored_files, write_tables

ROWS, WORDS, ROWS_PER_TASK = 200, 200, 2_500


@pytest.fixture
def wordy(tmp_path, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", ROWS_PER_TASK)
    rows = [
        article(n, body=" ".join(f"word{n * WORDS + pos:06}" for pos in range(WORDS)))
        for n in range(ROWS)
    ]
    changes = [change(n, 1, "upsert", row) for n, row in enumerate(rows)]
    with small_layouts():
        yield write_tables(
            tmp_path / "wordy", search_docs=rows, search_doc_changes=changes
        )


def max_rows_sorted_per_task(index_dir, table="postings"):
    rows_per_task = Counter()
    for file in stored_files(index_dir, table):
        rows_per_task[file.parent, file.name.split("-")[1]] += pq.read_metadata(
            file
        ).num_rows
    return max(rows_per_task.values())


def test_stream_index_bounds_rows_sorted_per_task(spark, wordy, tmp_path):
    vocabulary_df = stream_index(
        spark, Arrivals(f"{wordy.path}/search_doc_changes*"), wordy.path, str(tmp_path)
    )
    assert vocabulary_df.filter("term like 'word0%'").count() == ROWS * WORDS
    assert max_rows_sorted_per_task(tmp_path) < 1.5 * ROWS_PER_TASK


def test_stream_index_partitions_long_documents_by_text_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", ROWS_PER_TASK)
    rows = [
        article(n, body=" ".join(f"word{n * 4_000 + pos:06}" for pos in range(4_000)))
        for n in range(10)
    ]
    changes = [change(n, 1, "upsert", row) for n, row in enumerate(rows)]
    data = write_tables(
        tmp_path / "long", search_docs=[article(0)], search_doc_changes=changes
    )
    with small_layouts():
        vocabulary_df = stream_index(
            spark,
            Arrivals(f"{data.path}/search_doc_changes*"),
            data.path,
            str(tmp_path),
        )
    assert vocabulary_df.filter("term like 'word0%'").count() == 40_000
    assert max_rows_sorted_per_task(tmp_path) < 1.5 * ROWS_PER_TASK
