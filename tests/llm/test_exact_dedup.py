"""Tests for exact deduplication: Golomb coding, candidate detection and which rows are kept."""

import math
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fallow.llm import frames, golomb, reports, reports_sql
from fallow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_candidate_duplicate_ids,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import query_corpus, documents, with_extra_columns

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**62)), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1000, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < math.log2(1000) + 1.7


def test_exact_duplicates_report_matches_sql(spark, corpus_dir):
    expected = query_corpus(corpus_dir, "documents", reports_sql.EXACT_DUPLICATES)
    assert collect_sorted_rows(reports.exact_duplicates(spark, corpus_dir)) == expected
    assert not all(row[3] for row in expected)


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    # A third of the rows share one hash, and another 2,000 form duplicate pairs across partitions.
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 28500 THEN id - 28500 ELSE id END"
    )
    hashes_df = spark.range(0, 30_000, 1, 7).selectExpr(
        "id", f"xxhash64({value_expr}) AS hash"
    )
    candidate_ids = {
        row.id
        for row in find_candidate_duplicate_ids(hashes_df, 30_000, 0.001).collect()
    }
    duplicate_ids = {i for i in range(30_000) if i % 3 == 0 or i < 1500 or i >= 28_500}
    assert candidate_ids >= duplicate_ids
    assert len(candidate_ids - duplicate_ids) < 60


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["a b", "ab", " a\tb", "a\nb\r", "A b", "a\u00a0b", None, "", " "]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, enumerate(texts))), *DEDUP_RESULT_COLUMNS
    ) == [
        *((i, 2, 4, i == 2) for i in range(4)),
        (4, 4, 1, True),
        (5, 5, 1, True),
        *((i, 8, 3, i == 8) for i in range(6, 9)),
    ]


def test_false_positives_and_shuffle_join_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    docs_df = documents(spark, [(i, f"text {i % 150}") for i in range(200)])
    expected = [(i, i % 150, 2 if i % 150 < 50 else 1, i < 150) for i in range(200)]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs_df, false_alarm_rate=1), *DEDUP_RESULT_COLUMNS
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = with_extra_columns(
        spark.range(200_000).selectExpr("CAST(id AS int) AS doc_id"),
        "id",
        "block",
        "bitmap",
    )
    candidates_df, unmatched_df = frames._split_by_bloom_filter(
        docs_df, "doc_id", spark.range(0, 200_000, 10), 20_000
    )
    assert candidates_df.filter("doc_id % 10 = 0").count() == 20_000
    assert (
        200_000 - unmatched_df.count() == candidates_df.count() < 20_000 + 180_000 / 50
    )


def test_split_by_id_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(frames, "MAX_FILTER_BITMAPS", 1)
    splits = frames.split_by_id(spark.range(60_000), "id", spark.range(0, 60_000, 2))
    assert [collect_sorted_rows(df) for df in splits] == [
        list(zip(range(start, 60_000, 2))) for start in (0, 1)
    ]


def test_splits_bucketed_table_without_broadcasting_ids_or_shuffling_text(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents(session, enumerate("abcd")).write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed_documents"
    )
    splits = frames.split_by_id(
        session.table("bucketed_documents"), "doc_id", session.range(1, 3)
    )
    assert [collect_sorted_rows(df, "text") for df in splits] == [
        [("b",), ("c",)],
        [("a",), ("d",)],
    ]
    for df in splits:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"\bExchange \w+\((\w+)", plan) == ["id"]
        assert set(
            re.findall(
                r"BroadcastExchange .*?FileScan parquet \[(\w+)", plan, re.DOTALL
            )
        ) == {"block"}


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (None, "x"), (None, "z")]
    docs_df = with_extra_columns(
        documents(spark, rows),
        "KEPT",
        "id",
        "row",
        "content",
        "size",
        "hash",
        "original",
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "text", *DEDUP_RESULT_COLUMNS, "id"
    ) == [
        ("x", None, 1, 3, False, "id"),
        ("x", 1, 1, 3, False, "id"),
        ("x", 1, 1, 3, True, "id"),
        ("y", 1, 1, 1, True, "id"),
        ("z", None, None, 1, True, "id"),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "text", "doc_id", "KEPT") == [
        ("x", 1, "KEPT"),
        ("y", 1, "KEPT"),
        ("z", None, "KEPT"),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
