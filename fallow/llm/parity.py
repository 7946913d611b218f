"""Parity sketches of word shingle sets.

Each shingle flips the bit indexed by its 64-bit hash. Shingles shared by two sets cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference, which a Jaccard threshold
bounds by some ``d``. The full-width sketch is never materialized. It is used in two forms:

* Partitioned into segments, each XOR-reduced to a *key*. Similar sets differ in at most ``d`` segments, so by the
  pigeonhole principle any ``d + 1`` keys of one set include a key of the other.
* XOR-folded to a few bits per shingle. Folding can only reduce the distance, so it remains a lower bound.

Sketches are comparable only if they are partitioned identically, so sets are bucketed into size bands. Band ``b``
covers pairs whose larger set size has bit length ``b``; a set near the top of its band is also sketched in the next.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fallow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    run_offsets,
)

_LOWEST_BAND = 7
_MIN_SEGMENTS = 64
_FOLDED_BITS_PER_SHINGLE = 8
# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` element-wise into the running hash ``state``."""
    mixed = (state ^ values.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.large_binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray


class Sketches(NamedTuple):
    """One sketch per text and band. ``keys`` and ``key_offsets`` form a ragged array."""

    text_rows: np.ndarray
    ids: np.ndarray
    bands: np.ndarray
    # Number of join keys each sketch can drop without missing a match.
    spares: np.ndarray
    keys: np.ndarray
    key_offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and matching is ASCII case-insensitive. A shingle is ``shingle_words``
    consecutive words; a shorter text is a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and up to 1"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's unhashed shingles, used to verify candidate pairs."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def max_difference(
        self, sizes: np.ndarray | int, other_sizes: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        return (sizes + other_sizes) * (denom - numer) // (denom + numer)

    def largest_partner[Number](self, size: Number, max_overlap: Number) -> Number:
        """Return the largest set size that can match a set of ``size`` shingles, sharing at most ``max_overlap``."""
        numer, denom = self.threshold.as_integer_ratio()
        return max_overlap * (denom + numer) / numer - size

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the hashes of :meth:`shingles` for a batch of texts."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        counts = words.value_lengths().fill_null(0).to_numpy()
        # Zero-pad short texts to the shingle length.
        padded_offsets = lengths_to_offsets(np.maximum(counts, self.shingle_words))
        word_hashes = np.zeros(padded_offsets[-1] + self.shingle_words, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], counts)] = _hash_strings(
            encoded.dictionary
        )[encoded.indices.to_numpy()]
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = _combine_hash(hashes, word_hashes[shift : shift + len(hashes)])
        n_shingles = np.where(
            counts > 0, np.diff(padded_offsets) - self.shingle_words + 1, 0
        )
        hashes = hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = np.zeros(len(hashes) + 1, bool)
        is_first[run_offsets(hashes)] = is_first[offsets] = True
        return ShingleSets(
            hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
        )

    def sketches(self, texts: pa.Array, sets: ShingleSets) -> Sketches:
        """Compute the keys of the non-empty segments. A sketch's id depends only on its text and band."""
        numer, denom = self.threshold.as_integer_ratio()
        sizes = np.diff(sets.offsets)
        min_band, max_band = np.maximum(
            np.frexp([sizes, sizes * denom // numer])[1], _LOWEST_BAND
        ).astype(np.int64)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        rows = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(min_band, n_bands)
        sizes = sizes[rows]

        # Use twice as many segments as can differ, so that empty and frequent ones can be dropped.
        n_segments = np.maximum(
            (2 << bands) * (denom - numer) // numer, _MIN_SEGMENTS
        ).astype(np.uint64)
        hashes = sets.hashes[concat_ranges(sets.offsets[rows], sizes)]
        offsets = lengths_to_offsets(sizes)
        segments = ((hashes >> 32) * np.repeat(n_segments, sizes)) >> 32
        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[run_offsets(segments)] = is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        keys = np.bitwise_xor.reduceat(hashes, bounds[:-1])
        key_offsets = np.searchsorted(bounds, offsets)

        # Two sketches with too few keys may match only on empty segments, so add an empty-segment key to them.
        min_keys = (
            self.max_difference(
                sizes, np.minimum(sizes * denom // numer, (1 << bands) - 1)
            )
            + 1
        )
        spares = np.diff(key_offsets) - min_keys
        keys = np.insert(keys, key_offsets[1:][spares < 0], 0)
        n_keys = np.diff(key_offsets) + (spares < 0)
        keys = _combine_hash(keys, np.repeat(bands, n_keys))
        ids = _combine_hash(_hash_strings(texts)[rows], bands)
        return Sketches(
            rows,
            ids.view(np.int64),
            bands,
            np.maximum(spares, 0),
            keys.view(np.int64),
            lengths_to_offsets(n_keys),
        )


def folded_sketches(sets: ShingleSets, band: int) -> np.ndarray:
    """Return the sketches XOR-folded to the band's width, as a ``[set, word]`` array of 64-bit words."""
    bits = np.zeros(
        (len(sets.offsets) - 1, (_FOLDED_BITS_PER_SHINGLE << band) // 64), np.uint64
    )
    hashes = sets.hashes[sets.offsets[0] : sets.offsets[-1]]
    word_indices = row_indices(sets.offsets) * bits.shape[1] + (
        (hashes >> 6) % bits.shape[1]
    ).view(np.int64)
    np.bitwise_xor.at(bits.ravel(), word_indices, np.uint64(1) << (hashes & 63))
    return bits
