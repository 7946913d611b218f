"""The forward algorithm over all segmentations of a text into vocabulary pieces."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fallow.llm.arrays import to_ragged_bytes, build_boundary_table
from fallow.llm.pair_table import ABSENT, PairTable

NO_PIECE = 0


class PieceTrie:
    """A trie of vocabulary pieces, numbered from 1. Every byte is added as a fallback, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([b"", *(bytes([byte]) for byte in range(256)), *pieces])
        )
        prefixes = dict.fromkeys(
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.children = PairTable(
            {
                (nodes[prefix[:-1]], prefix[-1]): node
                for prefix, node in nodes.items()
                if prefix
            }
        )
        self.piece_of_node = np.full(len(nodes), NO_PIECE, np.int32)
        self.piece_of_node[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.seams = build_boundary_table(self.pieces)


class _Step(NamedTuple):
    """One step of the forward pass, which advances a batch of fragments by one byte."""

    fragments: np.ndarray
    positions: np.ndarray
    # [piece length - 1, fragment, model]: contribution of the piece ending at this byte to ``growth``.
    shares: np.ndarray
    # [fragment, model]: scaling factor, the forward probability at this byte divided by that at the previous byte.
    growth: np.ndarray


class Lattice:
    """A segmentation lattice holding every occurrence of every piece in a batch of non-empty fragments.

    ``probabilities`` arguments have one row per piece, with 0 for ``NO_PIECE``.
    """

    def __init__(self, trie: PieceTrie, fragments: pa.Array) -> None:
        data, self._offsets = to_ragged_bytes(fragments)
        is_last = np.zeros(len(data), bool)
        is_last[self._offsets[1:] - 1] = True
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        max_piece_lengths = np.zeros(len(data), np.int32)
        ending_at = []
        while len(positions):
            nodes = trie.children.get(nodes, data[positions])
            positions = positions[nodes != ABSENT]
            nodes = nodes[nodes != ABSENT]
            pieces = trie.piece_of_node[nodes]
            ending_at.append(np.full(len(data), NO_PIECE, np.int32))
            ending_at[-1][positions] = pieces
            max_piece_lengths[positions[pieces != NO_PIECE]] = len(ending_at)
            has_next = ~is_last[positions]
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        self._ending_at = np.stack(ending_at)
        self._reach = np.maximum.reduceat(max_piece_lengths, self._offsets[:-1])

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return ``[fragment, model]`` log-likelihoods marginalised over segmentations, given one model per column."""
        totals = np.zeros((len(self._reach), probabilities.shape[1]))
        for step in self._forward(probabilities):
            totals[step.fragments] += np.log(step.growth)
        return totals

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, using ``weights`` as fragment frequencies."""
        steps = list(self._forward(probabilities[:, None]))
        counts = np.zeros(self._ending_at.shape)
        boundary_weights = np.zeros(counts.shape[1])
        boundary_weights[self._offsets[1:] - 1] = weights
        for step in reversed(steps):
            step_counts = (step.shares / step.growth)[:, :, 0] * boundary_weights[
                step.positions
            ]
            counts[: len(step_counts), step.positions] = step_counts
            previous_ends = step.positions - np.arange(1, len(step_counts) + 1)[:, None]
            in_bounds = previous_ends >= self._offsets[step.fragments]
            boundary_weights[previous_ends[in_bounds]] += step_counts[in_bounds]
        return np.bincount(self._ending_at.ravel(), counts.ravel(), len(probabilities))

    def _forward(self, probabilities: np.ndarray) -> Iterator[_Step]:
        """Run the forward pass, vectorised over fragments with the same maximum piece length.

        Forward probabilities are rescaled relative to the latest one to prevent underflow at any fragment length.
        """
        lengths = np.diff(self._offsets)
        for max_piece_len in np.unique(self._reach):
            fragments = np.flatnonzero(self._reach == max_piece_len)
            fragments = fragments[np.argsort(-lengths[fragments])]
            starts = self._offsets[fragments]
            alphas = np.zeros((max_piece_len, len(fragments), probabilities.shape[1]))
            alphas[0] = 1
            active_counts = np.searchsorted(
                -lengths[fragments], -np.arange(lengths[fragments[0]])
            )
            for offset, n_active in enumerate(active_counts):
                positions = starts[:n_active] + offset
                alphas = alphas[:, :n_active]
                terms = alphas * probabilities.take(
                    self._ending_at[:max_piece_len].take(positions, axis=1), axis=0
                )
                scale = terms.sum(axis=0)
                yield _Step(fragments[:n_active], positions, terms, scale)
                alphas[1:] = alphas[:-1] / scale
