"""Tests for BPE encoding and decoding, using tiktoken on unsplit texts as the reference."""

import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pageledger.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    split_at_safe_boundaries,
)
from pageledger.llm.queries import RANK_FILE, token_digests
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, read_column


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def encode(rank_file):
    ranks = read_ranks(rank_file)
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec(spark, rank_file):
    return BytePairCodec(spark, rank_file, part_chars=8)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab1' \t\n\r\x1c\x85\xa0 slé.😀"), st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_tokens(encode, text, part_chars):
    parts = list(split_at_safe_boundaries(text, part_chars))
    assert "".join(parts) == text
    assert [token for part in parts for token in encode(part)] == encode(text)


def test_edge_case_texts_round_trip(documents, codec, encode):
    unsplittable_text = "\x1c\x1f\x1f\x85\x85a\xa0\xa0'll½,᠎​  b﻿'S" * 3
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "<|endoftext|>",
        unsplittable_text,
        f"a{' ' * 99}b{'xy' * 50_000}",
    ]
    docs = documents(texts, clashing=True).withColumn("token_ids", codec.encode())
    rows = docs.select("token_ids", codec.decode()).collect()
    assert [tuple(row) for row in rows] == [
        (encode(t), (t or "").encode()) for t in texts
    ]
    assert documents([]).select(codec.encode()).isEmpty()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from("a1's. \n\x1c\x85\u180e\u3000"), st.integers(1, 12))
    )
)
def test_splitting_out_long_whitespace_runs_preserves_tokens(codec, encode, runs):
    text = "".join(character * count for character, count in runs)
    assert codec._encode(text).tolist() == encode(text)


def test_long_texts_without_whitespace_match_tiktoken(documents, codec, encode):
    newer_unicode_text = "".join(
        f"{chr(code_point)}'s," for code_point in range(0x11000, 0x12000)
    )
    texts = ["\u0c5c's," * 20_000, newer_unicode_text, "x" * 1_500_000]
    assert [row[0] for row in documents(texts).select(codec.encode()).collect()] == [
        encode(text) for text in texts
    ]


def test_very_long_whitespace_run_round_trips(documents, codec):
    text = "\n" * 1_500_000 + "end"
    docs = documents([text]).select(codec.encode().alias("token_ids"))
    assert docs.select(codec.decode()).first()[0] == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, codec, encode):
    values_sql = f"(array({encode('😀')[0]})), (NULL), (array(1, NULL)), (array(-1)), (array(999999))"
    partial_char_row, *invalid_rows = (
        spark.sql(f"VALUES {values_sql}").select(codec.decode("col1")).collect()
    )
    assert len(partial_char_row[0]) < 4 and "😀".encode().startswith(
        partial_char_row[0]
    )
    assert [row[0] for row in invalid_rows] == [None] * 4


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, encode):
    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = sorted(read_column(sample_dir, "documents", "text").items())
    assert values(token_digests(spark, sample_dir)) == [
        (n, *compute_digests(text)) for n, text in texts
    ]


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "ranks"))
