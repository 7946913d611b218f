"""Tests that token counts and byte-level BPE match the reference tokenizer libraries."""

import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from fallow.llm import reports
from fallow.llm.arrays import split_at_boundaries, build_boundary_table, iter_slices
from fallow.llm.byte_bpe import (
    BUCKET_WIDTHS,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from fallow.llm.pair_table import ABSENT, PairTable
from fallow.llm.token_counts import count_tokens, merge_symbols
from fallow.llm.vocabulary import (
    SPLIT_PATTERN,
    load_sentencepiece_model,
    read_byte_ranks,
    tokenizer_file,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, read_texts, with_extra_columns


@pytest.fixture(scope="module")
def piece_model():
    return tokenizer_file(reports.PIECE_MODEL)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_file(reports.BYTE_RANKS))


@pytest.fixture(scope="module")
def library_encode():
    ranks = read_byte_ranks(tokenizer_file(reports.BYTE_RANKS))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_counts_match_sentencepiece(spark, corpus_dir, piece_model):
    encode = load_sentencepiece_model(piece_model).encode
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    expected = sorted((*row, row[2] > 4096) for row in counts)
    assert collect_sorted_rows(reports.token_counts(spark, corpus_dir)) == expected
    assert {row[3] for row in expected} == {False, True}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    num_merges, next_indices = merge_symbols("abc", {"ab": 2, "bc": 1})
    assert (num_merges, next_indices[0], next_indices[1]) == (1, 1, 3)
    num_merges, next_indices = merge_symbols("aaa", {"aa": 1})
    assert (num_merges, next_indices[0], next_indices[2]) == (1, 2, 3)
    assert merge_symbols("", {})[0] == 0


def test_counting_preserves_duplicate_rows_null_ids_and_extra_columns(
    spark, piece_model
):
    docs_df = with_extra_columns(
        documents(spark, [(1, "the"), (1, "the"), (None, None)]),
        "N_TOKENS",
        "n_bytes",
        "row",
    )
    counts_df = count_tokens(docs_df, piece_model)
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "row")
        == [(None, 0, 0, "row")] + [(1, 3, 1, "row")] * 2
    )
    assert count_tokens(docs_df.limit(0), piece_model).collect() == []


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, library_encode):
    encoded = [
        (doc_id, text.encode(), library_encode(text))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    expected = [
        (i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text))
        for i, text, ids in encoded
    ]
    assert collect_sorted_rows(reports.bpe_round_trip(spark, corpus_dir)) == sorted(
        expected
    )


def test_encoding_matches_tiktoken_at_bucket_boundaries_and_across_unicode(
    spark, codec, library_encode
):
    lengths = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)]
    texts = [
        (pattern * length)[:length]
        for pattern in ("a", "then", "é", "-=")
        for length in lengths
    ]
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co", "Lo")
    ]
    texts += [
        "".join(f"x{c}'s {c}  {c}1" for c in characters[i : i + 999])
        for i in range(0, len(characters), 999)
    ]
    encoded_df = encode_documents(documents(spark, enumerate(texts)), codec)
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(library_encode, texts))
    )


def test_encoding_preserves_duplicate_rows_null_ids_and_extra_columns(spark, codec):
    docs_df = with_extra_columns(
        documents(spark, [(1, "né"), (1, "né"), (None, None)]),
        "token_ids",
        "decoded",
        "ids",
    )
    decoded_df = decode_documents(encode_documents(docs_df, codec), codec)
    assert (
        collect_sorted_rows(decoded_df, "doc_id", "decoded", "ids")
        == [(None, b"", "ids")] + [(1, "né".encode(), "ids")] * 2
    )
    assert (
        decode_documents(encode_documents(docs_df.limit(0), codec), codec).collect()
        == []
    )


def test_null_arrays_and_null_token_ids_decode_to_empty_bytes(
    spark, codec, library_encode
):
    [token_id] = library_encode("the")
    tokens_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [token_id, None, token_id])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_rows(
        decode_documents(tokens_df, codec), "doc_id", "decoded"
    ) == [(0, b""), (1, b""), (2, b"thethe")]


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 20), st.integers(0, 20)), st.integers(0, 1000)
    )
)
def test_pair_table_lookup_matches_dict(entries):
    left, right = np.indices((22, 22))
    expected = [[entries.get((a, b), ABSENT) for b in range(22)] for a in range(22)]
    assert PairTable(entries).get(left, right).tolist() == expected


@given(st.lists(st.text("abc ", max_size=12), min_size=1), st.integers(1, 30))
def test_slices_and_fragments_reconstruct_original_texts(texts, max_bytes):
    reconstructed = []
    for batch in iter_slices(pa.array(texts), max_bytes):
        unique_fragments, codes, offsets = split_at_boundaries(
            batch, build_boundary_table([b"ab", b" c"])
        )
        reconstructed += [
            b"".join(unique_fragments.take(codes[a:b]).to_pylist()).decode()
            for a, b in zip(offsets, offsets[1:])
        ]
    assert reconstructed == texts
