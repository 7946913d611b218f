"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The encoding consists of a header, the remainder (low bits) of every delta, and then the quotient of every delta in
unary. With a divisor near the mean delta, each value takes about ``log2(mean delta) + 1.5`` bits.
"""

import struct

import numpy as np

# The number of values, and the number of remainder bits per delta.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    stop_positions = np.cumsum((deltas >> low_bits) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders[:, :low_bits].ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(values), low_bits) + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original integers."""
    count, low_bits = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :low_bits] = bits[: count * low_bits].reshape(count, low_bits)
    quotients = np.diff(np.flatnonzero(bits[count * low_bits :]), prepend=-1) - 1
    return np.cumsum(
        (quotients << low_bits) | np.packbits(remainders, bitorder="little").view("<i8")
    )
