"""Working on a batch of texts at once, as flat numpy arrays over Arrow's buffers.

A ragged array is a pair of flat values and offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that a task works on at a time. Its temporary arrays take some twenty times as much memory.
SLICE_BYTES = 8 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or byte strings as a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of each row of a ragged array, as a byte string."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``max_bytes``. A longer string is never cut; it gets a slice of its own."""
    _, offsets = to_ragged_bytes(strings)
    start = 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield strings[start:stop]
        start = stop


def sanitize_text(text: Column | str) -> Column:
    """A text as the operators read it: null is empty, and a byte that is not UTF-8 is U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """The column that ``kernel`` computes from slices of :func:`valid_text`, one value for each text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(part) for part in iter_slices(texts)])

    apply.__name__ = kernel.__name__
    # The kernels are deterministic. Not saying so keeps the optimizer from copying the call to each use of its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


class Fragments(NamedTuple):
    """Texts cut into fragments, most of which repeat. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum, given a number for each distinct fragment."""
        filled = np.diff(self.offsets) > 0
        sums = np.zeros(len(filled), values.dtype)
        sums[filled] = np.add.reduceat(values[self.codes], self.offsets[:-1][filled])
        return sums

    def concatenate(self, values: pa.ListArray) -> pa.ListArray:
        """Each text's list, given a list for each distinct fragment."""
        taken = values.take(self.codes)
        return to_list_array(taken.values, taken.offsets.to_numpy()[self.offsets])


def build_boundary_table(pieces: Iterable[bytes]) -> np.ndarray:
    """The table ``[left byte, right byte]`` of the neighbours that no piece holds, and that no piece can so span."""
    data, offsets = to_ragged_bytes(pa.array(list(pieces), pa.binary()))
    inside = np.diff(row_indices(offsets)) == 0
    seams = np.ones((256, 256), bool)
    seams[data[:-1][inside], data[1:][inside]] = False
    return seams


def split_at_boundaries(texts: pa.Array, seams: np.ndarray) -> Fragments:
    """Cut the texts between all neighbouring bytes that the table ``seams`` marks."""
    data, offsets = to_ragged_bytes(texts)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = seams.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    coded = to_binary_array(data, bounds).dictionary_encode()
    return Fragments(
        coded.dictionary, coded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )
