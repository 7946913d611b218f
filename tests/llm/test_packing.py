"""Tests that sequence packing places every piece exactly once, leaves no gaps and uses few sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fallow.llm import reports
from fallow.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_pieces,
)
from fallow.llm.vocabulary import tokenizer_file
from tests.helpers import create_dataframe, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_texts, with_extra_columns

PIECE_SCHEMA = {"name": "bigint", "length": "bigint"}


def count_sequences(rows, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


def encode_with_reference_tokenizer(tokenizer_name: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_assigns_each_item_to_fullest_bin_with_capacity(sizes):
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 20)):
        assert (
            offset
            == max(
                (load for load in bin_loads.values() if load + size <= 20), default=0
            )
            == bin_loads[bin_id]
        )
        bin_loads[bin_id] += size


def test_packing_report_matches_reference_tokenizer_with_little_padding(
    spark, corpus_dir
):
    texts, expected = read_texts(corpus_dir), []
    for doc_id, token_ids in zip(
        texts,
        encode_with_reference_tokenizer(reports.PACKING_TOKENIZER, texts.values()),
    ):
        bounds = [0, *reversed(range(len(token_ids), 0, -1024))]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(token_ids[start:end], "<u4")),
                )
            )
    rows = reports.packed_sequences(spark, corpus_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    assert count_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize("vocabulary", [reports.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    docs_df = with_extra_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "ids", "piece", "end", "length"
    )
    packed_df = pack_pieces(
        chunk_documents(docs_df, tokenizer_file(vocabulary), 16, 2), 16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert list(tokens_by_doc.values()) == encode_with_reference_tokenizer(
        vocabulary, (text or "" for text in EDGE_CASE_TEXTS)
    )


def test_tree_packing_merges_underfilled_leaf_bins(spark):
    lengths = random.Random(1).choices(range(1, 30), k=1500)
    rows = pack_pieces(
        create_dataframe(spark, PIECE_SCHEMA, enumerate(lengths)),
        1000,
        items_per_node=20,
        fan_in=4,
    ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    # Each of the 75 leaf nodes fills less than half a sequence.
    assert count_sequences(rows, 1000) <= 1.3 * sum(lengths) / 1000


def test_tree_packing_finalizes_unmergeable_bins(spark):
    pieces_df = create_dataframe(
        spark, PIECE_SCHEMA, [(name, 6) for name in range(400)]
    )
    assert (
        count_sequences(
            pack_pieces(pieces_df, 10, items_per_node=50, fan_in=4).collect(), 10
        )
        == 400
    )


def test_handles_duplicate_rows_nulls_column_collisions_and_empty_input(spark):
    rows = [(1, 5), (1, 5), (1, 10), (1, 10), (None, None), (2, 0)]
    pieces_df = with_extra_columns(
        create_dataframe(spark, PIECE_SCHEMA, rows),
        "offset",
        "item",
        "size",
        "bin",
        "row",
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert (
        len(packed_rows),
        count_sequences(packed_rows, 10),
        {row.item for row in packed_rows},
    ) == (6, 3, {"item"})
    assert reports.plan_sequences(documents(spark, [])).collect() == []
    with pytest.raises(Exception, match="between 0 and 4"):
        pack_pieces(pieces_df, 4)
