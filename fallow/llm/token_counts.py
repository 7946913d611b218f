"""Count tokens with a SentencePiece BPE model without materializing the tokens.

Each text starts as a linked list of symbols. The lowest-ranked adjacent pair is popped from a min-heap and merged,
until no pair is in the vocabulary. The token count is the number of initial symbols minus the number of merges.

A merge cannot span two bytes that are never adjacent in any vocabulary piece. Texts are split at these boundaries,
and each distinct fragment is merged once. Counting is a row-wise map and needs no shuffle.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.llm.arrays import split_at_boundaries, map_texts, build_boundary_table
from fallow.llm.vocabulary import SPACE_MARKER, load_sentencepiece_model, piece_ranks

# Limits of the per-task token count cache: maximum number of entries and maximum fragment size.
_MEMO_ENTRIES, _MEMO_FRAGMENT_BYTES = 400_000, 32
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)


def merge_symbols[Text: (str, bytes)](
    text: Text, ranks: Mapping[Text, float]
) -> tuple[int, list[int]]:
    """Apply BPE merges in O(n log n), always merging the leftmost pair with the lowest rank.

    Returns the number of merges and the next pointers: the symbol starting at ``i`` ends at ``next_pos[i]``.
    """
    size, get_rank = len(text), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue  # Stale entry: one of the two symbols was merged after this pair was queued.
        num_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, size, left
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return num_merges, next_pos


class TokenCounter:
    """SentencePiece-compatible token counter for BPE models with byte fallback and no normalization."""

    def __init__(self, model_path: str) -> None:
        model = load_sentencepiece_model(model_path)
        self._ranks = piece_ranks(model)
        probe = " A\ufb01  b\t\n "
        preserves_input = model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        is_bpe = all(rank.is_integer() for rank in self._ranks.values())
        if not (
            preserves_input and is_bpe and model.is_byte(model.piece_to_id("<0x00>"))
        ):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalisation"
            )
        self._seams = build_boundary_table(piece.encode() for piece in self._ranks)
        self._seams[:, _UTF8_CONTINUATIONS] = False
        self._memo: dict[bytes, int] = {}

    def count(self, text: Column | str) -> Column:
        """Return the token count of a text, excluding BOS and EOS. Special token strings are treated as plain text."""
        normalized = F.replace(text, F.lit(SPACE_MARKER), F.lit(" "))
        return map_texts(
            self._count_tokens,
            F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), normalized)),
            "long",
        )

    def _count_tokens(self, texts: pa.Array) -> pa.Array:
        fragments = split_at_boundaries(texts, self._seams)
        counts = [
            self._memo.get(fragment) or self._count_one(fragment)
            for fragment in fragments.distinct.to_pylist()
        ]
        return pa.array(fragments.add_up(np.array(counts, np.int64)))

    def _count_one(self, fragment: bytes) -> int:
        text = fragment.decode()
        # Byte fallback: an out-of-vocabulary character counts as one symbol per byte.
        num_symbols = (
            len(text)
            if text.isascii()
            else sum(1 if c in self._ranks else len(c.encode()) for c in text)
        )
        count = num_symbols - merge_symbols(text, self._ranks)[0]
        if len(fragment) <= _MEMO_FRAGMENT_BYTES and len(self._memo) < _MEMO_ENTRIES:
            self._memo[fragment] = count
        return count


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, replacing any existing columns with those names.

    Both are 0 for null or empty text, and long texts are never truncated. Duplicate rows are preserved, other
    columns pass through unchanged (including nulls), and empty input produces empty output.
    When two pairs have the same rank, the left one is merged first.
    """
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": TokenCounter(model_path).count(text_col)}
    )
