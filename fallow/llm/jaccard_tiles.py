"""Candidate verification for the similarity join, in tiles of bounded size.

The members of each comparison set are hash-partitioned into blocks. A tile is either two blocks to compare with each
other or one to compare with itself. Pairs are prefiltered by the Hamming distance of their sketches and then
verified on their shingles.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fallow.llm.arrays import lengths_to_offsets
from fallow.llm.parity import ShingleSets, Similarity, folded_sketches
from fallow.operators.keyed import lookup

# Approximate block size in texts and in shingles; the tighter limit applies.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18

_LINK = pa.struct({"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()})
_LINK_COUNT = pa.struct({"node": pa.binary(), "links": pa.int64()})


class _Tile:
    """The texts of one tile, indexed by position."""

    def __init__(
        self,
        entries: pa.StructArray,
        sets: ShingleSets,
        band: int,
        similarity: Similarity,
    ) -> None:
        texts = entries.field("text").cast(pa.large_binary()).to_pylist()
        self.field = entries.field
        self._similarity = similarity
        self._sizes = np.diff(sets.offsets)
        self._bits = folded_sketches(sets, band)
        self._shingles = cache(lambda member: similarity.shingles(texts[member]))

    def partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each index in the first block with those in the second, or with later indices in a one-block tile."""
        blocks = self.field("block").to_numpy()
        first = np.flatnonzero(blocks == blocks.min())
        second = np.flatnonzero(blocks != blocks.min())
        for i, member in enumerate(first.tolist()):
            yield member, second if len(second) else first[i + 1 :]

    def close_to(self, member: int, others: np.ndarray) -> list[int]:
        """Filter ``others`` to those whose sketch is within the allowed Hamming distance of ``member``'s."""
        distances = np.bitwise_count(self._bits[others] ^ self._bits[member]).sum(
            axis=1, dtype=np.int64
        )
        return others[
            distances
            <= self._similarity.max_difference(self._sizes[member], self._sizes[others])
        ].tolist()

    def verify(self, member: int, other: int) -> float | None:
        """Return the exact Jaccard similarity of two texts, or ``None`` if it is below the threshold."""
        left = self._shingles(member)
        right = self._shingles(other)
        overlap = len(left & right)
        total = len(left) + len(right)
        is_similar = total - 2 * overlap <= self._similarity.max_difference(
            len(left), len(right)
        )
        return overlap / (total - overlap) if is_similar else None


def _build_tiles(
    members: DataFrame, texts: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Build ``band, tile`` rows. Probe members (``asks``) fill a comparison set's first blocks, the others the rest."""
    comparison_keys = ["hood", "band", "mutual"]
    block_size = f"least({BLOCK_TEXTS}, greatest(shiftright({BLOCK_SHINGLES}L, CAST(band AS int)), 1))"
    block_counts = members.groupBy(*comparison_keys).agg(
        F.expr(f"ceil(count_if(asks) / {block_size})").alias("asking_blocks"),
        F.expr(f"ceil(count_if(NOT asks) / {block_size})").alias("other_blocks"),
    )
    block = "IF(asks, pmod(xxhash64(node), asking_blocks), asking_blocks + pmod(xxhash64(node), other_blocks))"
    paired_blocks = "sequence(IF(asks AND NOT mutual, asking_blocks, 0), asking_blocks + IF(asks, other_blocks, 0) - 1)"
    # Hashing can leave a block empty. Drop its tiles so the paired block is not compared with itself a second time.
    has_both_blocks = F.expr(
        "bool_or(block <= partner) AND bool_or(block >= partner)"
    ).alias("has_both")
    joined = lookup(members, block_counts, comparison_keys).join(texts, "node")
    return (
        joined.selectExpr(
            "*", f"{block} AS block", f"explode({paired_blocks}) AS partner"
        )
        .groupBy(
            *comparison_keys,
            F.least("block", "partner"),
            F.greatest("block", "partner"),
        )
        .agg(
            F.collect_list(F.struct("block", *carried, "text")).alias("tile"),
            has_both_blocks,
        )
        .where("has_both AND size(tile) > 1")
        .select("band", "tile")
    )


def _map_tiles(
    tiles: DataFrame,
    similarity: Similarity,
    kernel: Callable[[_Tile], Iterable[tuple]],
    row_type: pa.StructType,
) -> DataFrame:
    """Apply ``kernel`` to each tile and return the resulting rows."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["tile"].flatten()
            bounds = lengths_to_offsets(
                batch["tile"].value_lengths().to_numpy()
            ).tolist()
            hashes, offsets = similarity.shingle_sets(entries.field("text"))
            rows = []
            for band, start, stop in zip(batch["band"].to_pylist(), bounds, bounds[1:]):
                sets = ShingleSets(hashes, offsets[start : stop + 1])
                rows += kernel(_Tile(entries[start:stop], sets, band, similarity))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return tiles.mapInArrow(verify_tiles, from_arrow_type(row_type))


def spanning_links(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough ``a, b, similarity`` links to connect all groups that the comparisons in ``members`` can connect.

    ``members`` has the schema returned by ``remaining_meetings``. Within a tile, linked groups are merged
    immediately, so transitively implied links skip verification.
    """

    def connect_groups(tile: _Tile) -> Iterator[tuple[bytes, bytes, float]]:
        groups = tile.field("group").to_pylist()
        labels = np.array(tile.field("group").dictionary_encode().indices)
        for member, others in tile.partners():
            for other in tile.close_to(
                member, others[labels[others] != labels[member]]
            ):
                if labels[other] != labels[member] and (
                    score := tile.verify(member, other)
                ):
                    yield groups[member], groups[other], score
                    labels[labels == labels[other]] = labels[member]

    return _map_tiles(
        _build_tiles(members, texts, ["group"]), similarity, connect_groups, _LINK
    )


def _build_all_pairs_tiles(
    neighbourhoods: DataFrame, texts: DataFrame, *carried: str
) -> DataFrame:
    """Build tiles covering all pairs in each neighbourhood, with every member's ``node`` and ``earlier_hoods``."""
    preceding = (
        Window.partitionBy("node")
        .orderBy("hood")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {
        "asks": F.lit(True),
        "mutual": F.lit(True),
        "earlier_hoods": F.collect_list("hood").over(preceding),
    }
    return _build_tiles(
        neighbourhoods.withColumns(columns), texts, ["node", "earlier_hoods", *carried]
    )


def _deduplicated_links(tile: _Tile) -> Iterator[tuple[int, int, float]]:
    """Yield links between texts that share no earlier neighbourhood, so each link appears once across all tiles."""
    earlier = [
        set(neighbourhoods)
        for neighbourhoods in tile.field("earlier_hoods").to_pylist()
    ]
    for member, others in tile.partners():
        for other in tile.close_to(member, others):
            if earlier[member].isdisjoint(earlier[other]) and (
                score := tile.verify(member, other)
            ):
                yield member, other, score


def all_links(
    neighbourhoods: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``a, b, similarity`` once for each pair of similar nodes in the neighbourhoods."""

    def list_links(tile: _Tile) -> Iterator[tuple[bytes, bytes, float]]:
        nodes = tile.field("node").to_pylist()
        return (
            (nodes[member], nodes[other], score)
            for member, other, score in _deduplicated_links(tile)
        )

    return _map_tiles(
        _build_all_pairs_tiles(neighbourhoods, texts), similarity, list_links, _LINK
    )


def link_counts(
    neighbourhoods: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return per-tile ``node, links`` counts. A node's counts sum to the total ``copies`` of its similar nodes."""

    def count_links(tile: _Tile) -> Iterable[tuple[bytes, int]]:
        nodes = tile.field("node").to_pylist()
        copies = tile.field("copies").to_pylist()
        counts = Counter()
        for member, other, _ in _deduplicated_links(tile):
            counts[nodes[member]] += copies[other]
            counts[nodes[other]] += copies[member]
        return counts.items()

    return _map_tiles(
        _build_all_pairs_tiles(neighbourhoods, texts, "copies"),
        similarity,
        count_links,
        _LINK_COUNT,
    )
