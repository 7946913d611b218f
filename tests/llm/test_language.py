"""Tests for segmentation lattice likelihoods and language identification on held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fallow.llm import reports
from fallow.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from fallow.llm.lattice import NO_PIECE, Lattice, PieceTrie
from fallow.llm.vocabulary import tokenizer_file
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, with_extra_columns, write_corpus

TRIE = PieceTrie([b"ab", b"ba", b"aa", b"aba", b"bbab", b"cab"])
PROBABILITIES = np.random.default_rng(0).uniform(0.001, 0.2, (len(TRIE.pieces), 2))
PROBABILITIES[NO_PIECE] = 0


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(TRIE.pieces)
        if piece and text.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, length in prefixes
            for rest in enumerate_segmentations(text[length:])
        ]
        if text
        else [[]]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=6
    )
)
def test_lattice_matches_brute_force_segmentation(fragments):
    weights = np.arange(1, len(fragments) + 1)
    likelihoods = []
    counts = np.zeros(len(TRIE.pieces))
    for fragment, weight in zip(fragments, weights):
        segmentations = [
            (piece_ids, PROBABILITIES[piece_ids].prod(axis=0))
            for piece_ids in enumerate_segmentations(fragment)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(counts, piece_ids, weight * probability[0] / likelihoods[-1][0])
    lattice = Lattice(TRIE, pa.array(fragments))
    assert lattice.log_likelihoods(PROBABILITIES) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(PROBABILITIES[:, 0], weights) == pytest.approx(
        counts
    )


def test_long_fragment_does_not_underflow():
    [[score, _]] = Lattice(TRIE, pa.array([b"c" * 5000])).log_likelihoods(PROBABILITIES)
    assert score == pytest.approx(
        5000 * math.log(PROBABILITIES[TRIE.pieces.index(b"c"), 0])
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    ground_truth = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    rows = reports.language_predictions(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, ground_truth[row.doc_id]["text"] or "")
        )
        assert 0 <= row.score <= 1
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in rows
        if row.held_out and ground_truth[row.doc_id]["lang"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_filter_rejects_unseen_scripts_and_gibberish_and_keeps_valid_documents(
    spark, sample_dir
):
    sample_df = reports.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    # Synthetic out-of-distribution texts: two languages missing from the sample, plus gibberish.
    outlier_texts = [
        "Это текст на языке, которого нет в корпусе. " * 5,
        "これは日本語の文章です。" * 5,
        "qzxkvjw7 kkqpzz " * 9,
    ]
    docs_df = sample_df.union(documents(spark, enumerate(outlier_texts, start=-3)))
    rejected_df = docs_df.subtract(
        filter_by_language_score(
            docs_df, reports.train_corpus_language_model(sample_df)
        )
    )
    assert collect_sorted_rows(rejected_df.filter("length(text) > 20"), "doc_id") == [
        (-3,),
        (-2,),
        (-1,),
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "some words", "leak" if zlib.crc32(str(i).encode()) % 5 == 0 else "en")
        for i in range(30)
    ]
    predictions_df = reports.language_predictions(spark, write_corpus(tmp_path, rows))
    assert set(collect_sorted_rows(predictions_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }


def test_handles_ties_duplicate_rows_nulls_and_column_collisions(spark):
    training_rows = [
        (1, "same", "c"),
        (2, "same", "b"),
        (None, "same", "a"),
        (3, "другой язык", "d"),
        (4, None, "e"),
    ]
    model = train_language_model(
        documents(spark, training_rows),
        tokenizer_file(reports.PIECE_MODEL),
        iterations=1,
    )
    assert model.languages == ("a", "b", "c", "d")
    rows = [(1, "same"), (2, "ЯЗЫК"), (2, "ЯЗЫК"), (None, None), (3, "12 ?")]
    docs_df = with_extra_columns(documents(spark, rows), "score", "guess", "row")
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "guess"
    ) == [
        (None, "und", 0, "guess"),
        (1, "a", pytest.approx(1 / 3, abs=0.001), "guess"),
        *[(2, "d", pytest.approx(1, abs=0.001), "guess")] * 2,
        (3, "und", 0, "guess"),
    ]
    assert (
        collect_sorted_rows(filter_by_language_score(docs_df, model), "doc_id", "score")
        == [(2, "score")] * 2
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    model = train_language_model(docs_df, tokenizer_file(reports.PIECE_MODEL))
    assert (
        collect_sorted_rows(identify_languages(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language_score(docs_df, model), "doc_id") == [
        (1,)
    ]
