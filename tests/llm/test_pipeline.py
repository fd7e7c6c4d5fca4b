import pytest

import corpus_pipeline
from feedsift.llm.tables import read_table
from feedsift.llm.token_files import read_token_range
from feedsift.plans.checkpoints import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import (
    make_evenly_edited_pairs,
    make_corpus_with_distant_variants,
)


def test_each_stage_removes_expected_rows(spark, sample):
    high_quality_ids = {
        row["doc_id"] for row in sample.rows("labels") if row["quality"] == 1
    }
    lines = {
        line
        for row in sample.rows("documents")
        if row["doc_id"] in high_quality_ids
        for line in row["text"].split("\n")
    }
    # Sample lines with reversed word order still resemble its prose, but match no document or benchmark item.
    long_lines = {line[-20:]: line for line in sorted(lines) if len(line) > 900}
    clean_texts = [
        " ".join(line.split()[::-1]).capitalize() + "." for line in long_lines.values()
    ][::9]
    benchmark_text = sample.rows("benchmark")[0]["text"]
    rows = [(n, text, "large") for n, text in enumerate(clean_texts[:6])] + [
        (6, clean_texts[6], None),
        (6, clean_texts[6], None),
    ]
    rows += [
        (10, clean_texts[0], "large"),
        (None, clean_texts[1] + " Again.", "large"),
        (12, f"{clean_texts[7]} {benchmark_text}", "large"),
    ]
    rows += [
        (20, clean_texts[2].replace(" ", "### "), "large"),
        *[(21 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
    ]

    docs_df = with_conflicting_columns(documents(spark, rows))
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample.path))
        ids_by_stage[name] = [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
    assert ids_by_stage["quality"] == [None, *range(7), 6, 10, 12]
    assert ids_by_stage["near_dedup"] == [*range(7), 12] and ids_by_stage[
        "decontamination"
    ] == [*range(7)]
    assert (
        ids_by_stage["mixing"].count(6) == 3
        and len(ids_by_stage["mixing"]) < 9
        and ids_by_stage["tokens"] == ids_by_stage["mixing"]
    )


def test_removes_distant_variants_of_heavily_duplicated_text(spark, sample):
    cluster, unmatched = make_corpus_with_distant_variants()
    docs_df = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(unmatched + cluster)]
    )
    deduplicated_df = corpus_pipeline.deduplicate(spark, docs_df, sample.path)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
        range(len(unmatched) + 1)
    )


def test_removes_variants_without_shared_shingles(spark, sample):
    texts = [" ".join(words) for pair in make_evenly_edited_pairs() for words in pair]
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, documents(spark, list(enumerate(texts))), sample.path
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
        range(0, len(texts), 2)
    )


def test_texts_are_not_replicated_per_word_of_shared_passage(spark, sample, cogrouped):
    passage = random_words(0, 60)
    texts = [random_words(n, 60 + n % 4) + passage for n in range(1, 301)]
    # Outside the passage, these variants share no 4-grams with their originals.
    variants = [
        ["other" if i < 60 and i % 4 == 3 else word for i, word in enumerate(words)]
        for words in texts[3::12]
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts + variants))))
    deduplicated_df = corpus_pipeline.deduplicate(spark, docs_df, sample.path)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
        range(len(texts))
    )
    assert 0 < sum(df.count() for df in cogrouped) < len(texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample, name, stage):
    assert (
        stage(
            spark, read_table(spark, sample.path, "documents").limit(0), sample.path
        ).count()
        == 0
    )


def test_run_writes_contiguous_token_stream(spark, sample, tmp_path):
    rows = (
        corpus_pipeline.run(spark, sample.path, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows) and len(
        rows
    ) > 400
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert read_token_range(
        str(tmp_path), rows[-1].start - 1, rows[-1].start
    ).tolist() == [0]
