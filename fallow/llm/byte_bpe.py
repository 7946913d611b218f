"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Words in a batch are bucketed by length, and each bucket becomes a padded matrix of token ids. On each iteration,
every row merges its leftmost lowest-rank pair and shifts the remaining ids left, until no mergeable pair remains.
Ranks are looked up in a hash table keyed by id pair. Encoding and decoding are both map-only and need no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.llm.arrays import (
    to_binary_array,
    split_at_boundaries,
    to_ragged_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from fallow.llm.pair_table import ABSENT, PairTable
from fallow.llm.token_counts import merge_symbols
from fallow.llm.vocabulary import (
    SPLIT_PATTERN,
    read_byte_ranks,
    split_pattern_boundaries,
)

# Maximum word length per bucket. Merge cost is quadratic in row width, so longer words are merged with a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

_MATRIX_CELLS = 1 << 18
_PADDING = ABSENT


def _decode_ids(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Concatenate the token bytes for each list of ids. Null lists and null ids produce no bytes."""
    data, token_offsets = to_ragged_bytes(tokens.take(ids.flatten()))
    return to_binary_array(
        data,
        token_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )


class ByteBpe:
    """Byte-level BPE encoder and decoder for a vocabulary without special tokens."""

    def __init__(self, ranks_path: str) -> None:
        ranks = self._ranks = read_byte_ranks(ranks_path)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        self._pairs = PairTable(
            {
                (ranks[a], ranks[b]): ranks[a + b]
                for a, b in splits
                if a in ranks and b in ranks
            }
        )
        self._seams = split_pattern_boundaries()

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        return map_texts(self._encode_texts, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An id outside the vocabulary's range raises an error."""
        tokens = self._tokens

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(tokens, id_lists)

        return F.arrow_udf(decode_ids, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of ``ids`` (packed little-endian uint32) and ``decoded`` bytes.

        This uses one Python worker per task, whereas :meth:`encode` followed by :meth:`decode` uses two.
        """
        return map_texts(self._encode_and_decode, text, "ids binary, decoded binary")

    def _encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self._encode_texts(texts)
        packed_ids = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [packed_ids, _decode_ids(self._tokens, ids)], ["ids", "decoded"]
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        fragments = split_at_boundaries(texts, self._seams)
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        words = pa.array(
            map(pretokenize, fragments.distinct.cast(pa.string()).to_pylist()),
            pa.list_(pa.string()),
        )
        ids = self._encode_words(words.values.cast(pa.binary()))
        return fragments.concatenate(
            to_list_array(ids.values, ids.offsets.to_numpy()[words.offsets.to_numpy()])
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        positions, ids = zip(*self._encode_by_bucket(words))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))

    def _encode_by_bucket(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield ``(positions, token ids)`` for single-token words, then each length bucket, then oversized words."""
        vocab_ids = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        single_token_rows = np.flatnonzero(vocab_ids >= 0)
        yield single_token_rows, to_list_array(
            vocab_ids[single_token_rows], np.arange(len(single_token_rows) + 1)
        )

        data, offsets = to_ragged_bytes(words)
        buckets = np.where(
            vocab_ids < 0, np.searchsorted(BUCKET_WIDTHS, np.diff(offsets)), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            batch_size = _MATRIX_CELLS // width
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                byte_indices = offsets[rows, None] + np.arange(width + 1)
                symbols = self._byte_ids[data.take(byte_indices, mode="clip")]
                merged = self._merge_rows(
                    np.where(byte_indices < offsets[rows + 1, None], symbols, _PADDING)
                )
                is_token = merged != _PADDING
                yield rows, to_list_array(
                    merged[is_token], lengths_to_offsets(is_token.sum(axis=1))
                )

        rows = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        yield rows, pa.array(
            map(self._merge_long_word, words.take(rows).to_pylist()),
            pa.list_(pa.int32()),
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each matrix row. The last column is padding and acts as a sentinel for both ends."""
        merged = np.full_like(ids, _PADDING)
        rows = np.arange(len(ids))
        ranks = self._pairs.get(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            pos = ranks.argmin(axis=1)
            new_ids = ranks[np.arange(len(rows)), pos]
            active = new_ids != ABSENT
            if not active.all():
                merged[rows[~active], : ids.shape[1]] = ids[~active]
                rows = rows[active]
                ids = ids[active]
                ranks = ranks[active]
                pos = pos[active]
                new_ids = new_ids[active]
            in_prefix = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(in_prefix, ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = new_ids
            ranks[row_idx, pos] = self._pairs.get(new_ids, ids[row_idx, pos + 1])
            ranks[row_idx, pos - 1] = self._pairs.get(ids[row_idx, pos - 1], new_ids)
        return merged

    def _merge_long_word(self, word: bytes) -> list[int]:
        _, token_ends = merge_symbols(word, self._ranks)
        ids, start = [], 0
        while start < len(word):
            ids.append(self._ranks[word[start : token_ends[start]]])
            start = token_ends[start]
        return ids


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, text: str = "text"
) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text yields an empty array, and long texts are never truncated. Rows are encoded independently:
    duplicate rows are preserved, other columns (including nulls) are unchanged, and empty input gives empty output.
    When two pairs have the same rank, the leftmost merges first.
    """
    return docs.withColumn("token_ids", tokenizer.encode(text))


def decode_documents(
    docs: DataFrame, tokenizer: ByteBpe, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any existing one. Nulls produce no bytes."""
    return docs.withColumn("decoded", tokenizer.decode(ids))
