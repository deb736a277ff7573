from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlog.llm import queries, tokenization
from orderlog.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    pack_chunks,
)
from orderlog.llm.tokenization import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sé×1.漢😀a",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr(tokenization, "REMEMBERED_CHUNKS", 100)
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)

    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        for text, actual in zip(texts, np.split(token_ids, offsets[1:-1]), strict=True):
            assert (
                actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_token_ids_match()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 31), max_size=60), st.sampled_from([31, 32, 33]))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    bin_loads = defaultdict(int)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + sizes[i] <= capacity),
            default=0,
        )
        assert offsets[i] == bin_loads[bins[i]] == best_fit_load
        bin_loads[bins[i]] += sizes[i]


def test_edge_case_rows_round_trip_through_packing(spark, scratch, tokenizer_file):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(tokenizer_file),
        capacity=64,
        end_id=0,
    )
    packed_df = scratch.stage(pack_chunks(chunks_df, 64, scratch, pool_pieces=300)).rows
    rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert assert_gapless(rows, 64) == len(sequences)
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert rows_equal(
        actual,
        expected_pieces(Tokenizer.from_file(str(tokenizer_file)), EDGE_CASE_ROWS, 64),
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_chunks_rejects_invalid_lengths(spark, scratch, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(spark.createDataFrame([(length,)], "length long"), 8, scratch)


def test_sample_documents_pack_within_one_percent_of_optimal(
    spark, sample_dir, tokenizer_file
):
    rows = queries.packed_documents(spark, sample_dir).collect()
    docs = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    chunks = expected_pieces(Tokenizer.from_file(str(tokenizer_file)), docs, 2048)
    assert rows_equal(
        (row[:5] for row in rows), ((*c[:4], zlib.crc32(c[4])) for c in chunks)
    )
    assert assert_gapless(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
