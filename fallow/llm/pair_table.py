"""A hash table mapping id pairs to ids, with vectorized NumPy lookups."""

from collections.abc import Mapping

import numpy as np

ABSENT = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.int64) << 32) | right).ravel()


class PairTable:
    """Open addressing with linear probing and a load factor of at most 0.25. Ids are non-negative 32-bit integers."""

    def __init__(self, entries: Mapping[tuple[int, int], int]) -> None:
        self._bits = max(4 * len(entries), 2).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._values = np.full(1 << self._bits, ABSENT, np.int32)
        keys = _keys(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        values = np.array(list(entries.values()), np.int32)
        slots = self._home_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next_slots(slots[~inserted])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the value of each pair. Missing pairs return ``ABSENT``, which is greater than any value."""
        keys = _keys(left, right)
        slots = self._home_slots(keys)
        probing = np.flatnonzero(self._holds_other(slots, keys))
        while len(probing):
            slots[probing] = self._next_slots(slots[probing])
            probing = probing[self._holds_other(slots[probing], keys[probing])]
        return self._values[slots].reshape(left.shape)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def _holds_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
