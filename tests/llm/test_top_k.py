"""Tests that top-k search matches brute-force scoring of all pairs."""

import random

import pyarrow as pa
import pytest

from fallow.llm import reports, reports_sql
from fallow.llm.top_k import search_top_k
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import query_corpus, with_extra_columns, write_corpus

SPARSE_VECTOR_SCHEMA = (
    "vec_id long, vector struct<terms: array<long>, weights: array<long>>"
)


def test_nearest_vectors_report_matches_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, "embeddings", reports_sql.NEAREST_VECTORS)
    assert (
        expected
        and collect_sorted_rows(reports.nearest_vectors(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize("exclude_self", [True, False])
def test_sparse_search_matches_brute_force_across_blocks_with_ties(spark, exclude_self):
    rng = random.Random(3)
    vectors = [
        {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(-9, 9), rng.randrange(5))
        }
        for _ in range(150)
    ]
    expected = []
    for query_id in range(0, 150, 3):
        candidate_ids = [i for i in range(150) if i != query_id or not exclude_self]
        scored = sorted(
            (
                -sum(
                    w * vectors[i].get(term, 0) for term, w in vectors[query_id].items()
                ),
                i,
            )
            for i in candidate_ids
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:7], start=1)
        ]
    vectors_df = spark.createDataFrame(
        [(i, (list(v), list(v.values()))) for i, v in enumerate(vectors)],
        SPARSE_VECTOR_SCHEMA,
    )
    result_df = search_top_k(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        7,
        exclude_self=exclude_self,
        rows_per_block=16,
    )
    assert collect_sorted_rows(result_df) == expected


def test_invalid_vectors_are_excluded_and_quantization_rounds_down(spark, tmp_path):
    vectors = {
        0: [1, 0.5],
        1: [-1e-9, 0],
        2: [],
        3: [1, 1, 9],
        4: [1, None],
        5: [float("-inf"), 0],
    }
    vectors |= {100: None, 200: [float("nan"), 1]}
    table = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
        }
    )
    result_df = reports.nearest_vectors(
        spark, write_corpus(tmp_path, table, "embeddings")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 1536 * 1024),
        (0, 2, 2, 0),
        (0, 3, 1, -1024),
    ]


def test_handles_duplicate_rows_nulls_column_collisions_and_empty_input(spark):
    rows = [
        (1, ([7], [2])),
        (1, ([7], [2])),
        (2, ([7], [3])),
        (2, ([7], [4])),
        (None, ([7], [9])),
        (3, ([7, 8], [1])),
    ]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA),
        "id",
        "terms",
        "score",
        "query_block",
    )
    assert collect_sorted_rows(search_top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
    assert search_top_k(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert search_top_k(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(1, ([0], [2**40 + 1])), (2, ([0], [2**22 + 1]))], SPARSE_VECTOR_SCHEMA
    )
    assert (
        collect_sorted_rows(search_top_k(vectors_df, vectors_df, 1), "score")
        == [((2**40 + 1) * (2**22 + 1),)] * 2
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search_top_k(vectors_df, vectors_df, 1, exclude_self=False).collect()
