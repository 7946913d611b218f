"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Items are hash-partitioned into leaf nodes of bounded size. Each leaf packs its items with best-fit decreasing and
closes the bins that are nearly full. Its underfull bins become items of its parent, which packs the bins from all
its children in the same way, up to the root. A node promotes only as many bins as its parent can accept, emptiest
first, and closes the rest, so task size does not grow with the corpus. Only numeric metadata is shuffled through
the tree, and each level is materialized before the next one starts.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.llm.frames import num_blocks, store
from fallow.llm.tokenizing import BYTES_PER_TOKEN, token_bytes


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and chunk documents into ``doc_id, piece, start, length, tokens``, with tokens as ``token_bytes``.

    ``eos_id`` is appended to every document, so null or empty text yields a single one-token chunk. Only documents
    longer than ``capacity`` are split: the first chunk holds the remainder and all others are full. Rows are chunked
    independently, even with null or duplicate ids. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    tokenized = docs.select(
        F.col(doc_id).alias("doc_id"),
        token_bytes(text, tokenizer_path, eos_id).alias("ids"),
    )
    last_index = f"(octet_length(ids) DIV {BYTES_PER_TOKEN} - 1)"
    chunk_ends = f"posexplode(sequence({last_index} % {capacity} + 1, {last_index} + 1, {capacity}L)) AS (piece, end)"
    length = F.least("end", F.lit(capacity))
    start = F.col("end") - length
    tokens = F.substring(
        "ids",
        (start * BYTES_PER_TOKEN + 1).cast("int"),
        (length * BYTES_PER_TOKEN).cast("int"),
    )
    chunks = tokenized.selectExpr("*", chunk_ends)
    return chunks.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        tokens.alias("tokens"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_level(
    items: DataFrame, capacity: int, fill_threshold: float, max_promoted_bins: int
) -> DataFrame:
    """Pack the ``item, size`` rows of each ``node``. ``passed_size`` is the size of a bin promoted to the parent."""

    def pack_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = node["item"].to_numpy()
        sizes = node["size"].to_numpy()
        if sizes[0] > capacity or sizes[-1] < 0:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        underfull = np.flatnonzero(
            (bins == np.arange(len(bins))) & (bin_sizes < fill_threshold * capacity)
        )
        not_promoted = np.ones(len(sizes), bool)
        not_promoted[
            underfull[
                np.argsort(bin_sizes[underfull], kind="stable")[:max_promoted_bins]
            ]
        ] = False
        columns = [
            node["node"],
            item_ids,
            item_ids[bins],
            offsets,
            pa.array(bin_sizes, mask=not_promoted),
        ]
        return pa.table(columns, ["node", "item", "bin", "offset", "passed_size"])

    schema = "node long, item long, bin long, offset long, passed_size long"
    return store(items.groupBy("node").applyInArrow(pack_node, schema))


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Return the final ``item, bin, offset`` of each leaf item by resolving promoted bins to their enclosing bins."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        parent_placements = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = level.join(parent_placements, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements


def pack_pieces(
    chunks: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    items_per_node: int = 20_000,
    fan_in: int = 8,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, overwriting any existing columns with those names.

    The chunks of a sequence are contiguous from offset 0, with a total ``length`` of at most ``capacity``. Every
    row, including duplicates, is placed exactly once. A null length counts as 0, and a length above ``capacity``
    raises an error. Chunks of equal length are placed in input order. Other columns pass through, and empty input
    returns an empty DataFrame. Sequence ids are unique but not consecutive.
    """
    if not 2 <= fan_in <= items_per_node:
        raise ValueError("fan_in must lie between 2 and items_per_node")
    size = F.coalesce("length", F.lit(0)).cast("long").alias("size")
    indexed = store(
        chunks.select(
            F.monotonically_increasing_id().alias("item"),
            size,
            F.struct("*").alias("row"),
        )
    )
    partial_chunks = indexed.filter(F.col("size") != capacity)

    n_nodes = num_blocks(partial_chunks.count(), items_per_node)
    items = partial_chunks.select(
        F.pmod(F.xxhash64("item"), F.lit(n_nodes)).alias("node"), "item", "size"
    )
    levels = [_pack_level(items, capacity, fill_threshold, items_per_node // fan_in)]
    while n_nodes > 1:
        n_nodes = num_blocks(n_nodes, fan_in)
        promoted = levels[-1].filter("passed_size IS NOT NULL")
        items = promoted.selectExpr(
            f"node % {n_nodes} AS node", "item", "passed_size AS size"
        )
        levels.append(
            _pack_level(items, capacity, fill_threshold, items_per_node // fan_in)
        )

    full_chunks = indexed.filter(F.col("size") == capacity).selectExpr(
        "row", "item AS bin", "0L AS offset"
    )
    placed = (
        partial_chunks.join(_resolve_placements(levels), "item")
        .select("row", "bin", "offset")
        .union(full_chunks)
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``tokens``, and its chunks' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    tokens = (
        "aggregate(parts, X'', (head, part) -> concat(head, part.tokens)) AS tokens"
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        tokens,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
