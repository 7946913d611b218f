"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fallow.llm.arrays import (
    to_binary_array,
    split_at_boundaries,
    to_ragged_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    build_boundary_table,
    iter_slices,
)
from fallow.llm.vocabulary import split_pattern_boundaries

BYTES_PER_TOKEN = 4

# The tokenizer returns on the order of a hundred bytes per token, so keep the input to each call small.
_CALL_BYTES = 32 << 10
# Maximum size of the per-task cache of fragments and their token ids.
_CACHE_BYTES = 24 << 20


def _safe_split_boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """Return the split boundaries that preserve token ids. These are only known for plain byte-level tokenizers."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    is_plain = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    is_lossless = not tokenizer.normalizer and None not in map(
        tokenizer.token_to_id, ByteLevel.alphabet()
    )
    if not (is_plain and is_lossless) or any(
        token.lstrip or token.rstrip or token.single_word for token in added
    ):
        return np.zeros((256, 256), bool)
    return split_pattern_boundaries() & build_boundary_table(
        token.content.encode() for token in added
    )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


class _CachingTokenizer:
    """Tokenizer wrapper that caches fragments per task and encodes only the cache misses."""

    def __init__(self, tokenizer_path: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._end_id = eos_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._seams, self._token_lengths = _safe_split_boundaries(
            self._tokenizer
        ), _token_lengths(self._tokenizer)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def tokenize(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, with the EOS id appended."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core.
        fragments = split_at_boundaries(texts, self._seams)
        ids = fragments.concatenate(self._ids_of(fragments.distinct))
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype("<u4", copy=False), offsets[1:], self._end_id
        )
        return to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        indices = np.array(pc.index_in(fragments, self._known).fill_null(-1))
        uncached = fragments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode, iter_slices(uncached, _CALL_BYTES))]
        )
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode(self, fragments: pa.Array) -> pa.ListArray:
        # Tokenizer overhead is higher per text than per word, so concatenate fragments that meet at a safe boundary.
        data, offsets = to_ragged_bytes(fragments)
        merge_points = 1 + np.flatnonzero(
            self._seams[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        )
        texts = (
            to_binary_array(data, np.delete(offsets, merge_points))
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
        if not len(merge_points):
            return ids
        return to_list_array(
            ids.values,
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids.values.to_numpy()]), offsets
            ),
        )


def token_bytes(text: Column | str, tokenizer_path: str, eos_id: int) -> Column:
    """Encode a text as little-endian uint32 token ids followed by ``eos_id``. Null text is treated as empty.

    The tokenizer adds no special tokens and does not truncate.
    """
    return map_texts(_CachingTokenizer(tokenizer_path, eos_id).tokenize, text, "binary")
