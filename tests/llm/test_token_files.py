import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedsift.llm import bit_packing, queries, token_files, tokenizing
from feedsift.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from feedsift.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PIECES = [" ", "  ", "\n", "\t", "\xa0", "\N{EM SPACE}", "\x1c"]
PIECES += ["a", "Bc", "'s", "'", "12", "é", "🙂", ".", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(tokenizer_path(request.param)).read_text())


@pytest.mark.parametrize("width", range(1, 33))
def test_packing_round_trips_at_exact_bit_width(width):
    for count in (0, 1, 8, 1001):
        ids = np.random.default_rng(width).integers(
            0, 1 << width, count, dtype=np.uint32
        )
        packed = bit_packing.pack(ids, width)
        assert int.from_bytes(packed, "little") == sum(
            value << width * i for i, value in enumerate(ids.tolist())
        )
        assert (
            len(packed) == -(-count // 8) * width
            and (bit_packing.unpack(packed, width, count) == ids).all()
        )


def test_computes_bit_widths_and_rejects_invalid_input():
    assert [
        bit_packing.required_bit_width(size)
        for size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError):
        bit_packing.pack(np.array([8], np.uint32), 3)
    with pytest.raises(ValueError):
        bit_packing.ShardReader(pa.BufferReader(bytes(100)))


@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=5)
)
@settings(deadline=None, max_examples=400)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_cache_eviction_does_not_change_encoding(
    monkeypatch, tokenizer_file, plain_ids
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    small_cache_encoder = Encoder(Path(tokenizer_file).read_text())
    for text in (" ".join(random_words(seed, 80, vocabulary=150)) for seed in range(5)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )


def test_files_store_edge_case_rows_in_order_and_allow_random_access(
    spark, tmp_path, monkeypatch, tokenizer_file, plain_ids
):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 300)
    rows = [(n - 20, " ".join(random_words(n, n % 40))) for n in range(100)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, "twice"),
        (200, "twice"),
        (None, "last"),
    ]
    output_dir = str(tmp_path / "token files")
    docs_df = with_conflicting_columns(documents(spark, rows))
    manifest_df = write_token_files(
        docs_df, output_dir, tokenizer_file, 70_000, shard_tokens=300
    )
    assert manifest_df.count() > 10

    expected_ids = [[*plain_ids(text), 70_000] for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    # Simulate a partial file left behind by a lost executor.
    Path(output_dir, "tokens-00000000-00000-unfinished.bin").write_bytes(b"made up")
    assert_same_rows(read_token_files(spark, output_dir), expected_rows)

    stream = np.concatenate(expected_ids)
    for start, end in [
        (0, 1),
        (5, 5),
        (3, 2_000),
        (777, 790),
        (len(stream) - 3, len(stream)),
    ]:
        assert (
            read_token_range(output_dir, start, end).tolist()
            == stream[start:end].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_file, 0)


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    assert queries.build_token_report(documents(spark, []), str(tmp_path)).count() == 0


def test_report_matches_reference_tokenizer(spark, sample, plain_ids):
    encoded = sorted(
        (row["doc_id"], np.array([*plain_ids(row["text"]), 0], "<u4"))
        for row in sample.rows("documents")
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert_same_rows(queries.packed_tokens(spark, sample.path), expected)
