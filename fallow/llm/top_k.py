"""Exact top-k inner product search using term-at-a-time scoring over all candidates.

Queries and candidates are partitioned into blocks of bounded size, and each task processes a pair of blocks. It builds
an inverted index of the candidates, accumulates each query's weighted postings into a dense score array, and selects
the top k. A window function merges the per-block results. Blocks are hash-partitioned by id, so duplicate vectors
cause no skew. Nothing is broadcast, so the number of queries is unbounded.

A sparse vector is a struct of two integer arrays of equal length, ``terms`` and ``weights``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.llm.arrays import lengths_to_offsets, row_indices, run_offsets
from fallow.llm.frames import num_blocks, get_shuffle_partitions, store


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize a dense vector to a sparse vector of ``floor(scale * x)``; null if any element is null or non-finite."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = F.transform(
        vector,
        lambda x, i: F.struct(
            i.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    entries = F.filter(entries, lambda entry: entry["weight"] != 0)
    return F.when(
        is_finite,
        F.struct(entries["term"].alias("terms"), entries["weight"].alias("weights")),
    )


class _Block(NamedTuple):
    """Sparse vectors sorted by id and stored as a ragged array."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def largest_norm(self) -> float:
        """Return the maximum L2 norm of the vectors in the block."""
        return np.sqrt(
            np.bincount(row_indices(self.offsets), self.weights.astype(float) ** 2).max(
                initial=0
            )
        )


def _read_block(table: pa.Table) -> _Block:
    table = table.sort_by("id")
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return _Block(
        table["id"].to_numpy(),
        offsets,
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )


class _Postings:
    """Inverted index of a block, mapping each term to the rows that contain it and their weights."""

    def __init__(self, block: _Block) -> None:
        term_order = np.argsort(block.terms, kind="stable")
        self._rows = row_indices(block.offsets)[term_order]
        self._weights = block.weights[term_order]
        bounds = run_offsets(block.terms[term_order])
        terms = block.terms[term_order[bounds[:-1]]].tolist()
        self._spans = dict(
            zip(terms, map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))
        )
        self._height = len(block.ids)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of one query with every row, using the dtype of the query weights."""
        scores = np.zeros(self._height, weights.dtype)
        for term, weight in zip(terms.tolist(), weights):
            if span := self._spans.get(term):
                np.add.at(scores, self._rows[span], weight * self._weights[span])
        return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]


def _search_block(
    queries: _Block, candidates: _Block, k: int, exclude_self: bool
) -> pa.Table:
    postings = _Postings(candidates)
    may_overflow = queries.largest_norm() * candidates.largest_norm() >= 2.0**62
    hits = [np.empty((3, 0), np.int64)]
    for query_id, start, stop in zip(queries.ids, queries.offsets, queries.offsets[1:]):
        terms = queries.terms[start:stop]
        weights = queries.weights[start:stop]
        eligible = candidates.ids != query_id if exclude_self else slice(None)
        if may_overflow and np.any(
            np.abs(postings.scores(terms, weights.astype(float))[eligible]) >= 2.0**63
        ):
            raise OverflowError(f"a score of query {query_id} does not fit 64 bits")
        ids = candidates.ids[eligible]
        scores = postings.scores(terms, weights)[eligible]
        top_indices = _top_k_indices(scores, k)
        hits.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(hits, axis=1)), ["query_id", "match_id", "score"]
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and materialize the result as ``id, terms, weights``."""
    terms, weights = (
        F.col(vector_col)[field].cast("array<long>").alias(field)
        for field in ("terms", "weights")
    )
    is_complete = F.forall(
        F.zip_with(terms, weights, lambda a, b: a.isNotNull() & b.isNotNull()),
        lambda x: x,
    )
    valid_df = df.filter(is_complete & F.isnotnull(id_col))
    typed_df = valid_df.select(
        F.col(id_col).cast("long").alias("id"), F.struct(terms, weights).alias("vector")
    )
    return store(
        typed_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .select("id", "vector.*")
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    rows_per_block: int = 8_192,
) -> DataFrame:
    """Return ``query_id, rank, match_id, score`` for each query's top ``k`` candidates by inner product.

    Ranks start at 1, and ties are broken by smallest id. If there are fewer than ``k`` candidates, all are returned,
    including those that share no term with the query (such as empty vectors), which score 0. ``exclude_self`` skips
    the candidate with the query's id. Rows with a null id, vector or vector element are dropped, and duplicate ids
    keep the vector that sorts first. Other columns are ignored, and empty input produces empty output.
    A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, id_col, vector_col)
    candidates = _prepare_vectors(candidates, id_col, vector_col)
    block_counts = {
        "query_block": num_blocks(queries.count(), rows_per_block),
        "candidate_block": num_blocks(candidates.count(), rows_per_block),
    }
    # Block pairs are compute-heavy for their size, so adaptive query execution must not coalesce the partitions.
    num_tasks = min(
        4 * block_counts["query_block"] * block_counts["candidate_block"],
        get_shuffle_partitions(queries),
    )

    def partition_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> DataFrame:
        block_expr = f"pmod(xxhash64(id), {block_counts[block_col]}) AS {block_col}"
        replicated = df.selectExpr(
            "*",
            block_expr,
            f"explode(sequence(0L, {block_counts[other_col] - 1}L)) AS {other_col}",
        )
        return replicated.repartition(num_tasks, *block_counts)

    def search_blocks(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(
            _read_block(query_rows), _read_block(candidate_rows), k, exclude_self
        )

    query_groups = partition_by_block_pair(
        queries, "query_block", "candidate_block"
    ).groupBy(*block_counts)
    candidate_groups = partition_by_block_pair(
        candidates, "candidate_block", "query_block"
    ).groupBy(*block_counts)
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search_blocks, "query_id long, match_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    )
    return hits.select("query_id", rank.alias("rank"), "match_id", "score").filter(
        F.col("rank") <= k
    )
