"""Candidate generation for the similarity join, using a pigeonhole join of parity sketches.

Two similar texts always share a key, even after each drops its ``spare`` most frequent keys (prefix filtering;
Chaudhuri, Ganti and Kaushik, ICDE 2006). Dropping those keys prevents a widely quoted passage from making every
document that contains it a candidate. Key frequencies are computed over the whole corpus.

Texts that share a key are not expanded into pairs. They are assigned to the *neighbourhood* of the key's leader, so
even a hot key found in a third of all texts costs only one row per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    map_texts,
    run_offsets,
    iter_slices,
)
from fallow.llm.frames import num_blocks, get_shuffle_partitions, store
from fallow.llm.parity import Similarity, Sketches
from fallow.operators.keyed import lookup, restrict_to_keys

# Target number of keys per shard (the ``owner`` column). Each shard is sorted in memory.
KEYS_PER_OWNER = 1_500_000


def profile(text: Column | str, similarity: Similarity) -> Column:
    """Return a struct with a text's ``n_shingles`` and metadata for each of its ``sketches``."""

    def describe_sketches(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        batch = similarity.sketches(texts, sets)
        fields = {
            "sketch": batch.ids,
            "band": batch.bands,
            "n_keys": np.diff(batch.key_offsets),
            "spare": batch.spares,
        }
        text_offsets = np.searchsorted(batch.text_rows, np.arange(len(texts) + 1))
        sketches = to_list_array(
            pa.record_batch(fields).to_struct_array(), text_offsets
        )
        return pa.record_batch(
            {"n_shingles": np.diff(sets.offsets), "sketches": sketches}
        ).to_struct_array()

    schema = "n_shingles long, sketches array<struct<sketch: long, band: long, n_keys: long, spare: long>>"
    return map_texts(describe_sketches, text, schema)


def _build_key_messages(sketches: Sketches, n_shards: int) -> pa.RecordBatch:
    """Pack a batch's keys and their sketch ids into one row per shard.

    Only the first occurrence of a key is sent to that key's shard. A key that repeats within the batch is already
    known to be shared, so all its occurrences go to a shard chosen with a per-batch salt, avoiding hot-key skew.
    """
    ids = np.repeat(sketches.ids, np.diff(sketches.key_offsets))
    key_order = np.argsort(sketches.keys)
    runs = run_offsets(sketches.keys[key_order])
    first = np.sort(key_order[runs[:-1]])
    repeated = np.sort(key_order[np.repeat(np.diff(runs) > 1, np.diff(runs))])
    shard_ids = (
        np.concatenate(
            [sketches.keys[first], sketches.keys[repeated] ^ sketches.ids.sum()]
        )
        % n_shards
    )
    shard_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
    )
    indices = np.concatenate([first, repeated])[shard_order]
    offsets = run_offsets(shard_ids[shard_order])
    packed = [
        to_binary_array(values[indices], offsets) for values in (sketches.keys, ids)
    ]
    return pa.record_batch(
        [shard_ids[shard_order[offsets[:-1]]], *packed], ["owner", "keys", "sketches"]
    )


def _filter_shared_keys(inbox: pa.Table) -> pa.Table:
    """Return ``sketch, key`` for the keys in a shard that occur in more than one sketch."""
    keys, ids = (
        to_ragged_bytes(inbox[name].combine_chunks())[0].view(np.int64)
        for name in ("keys", "sketches")
    )
    key_order = np.argsort(keys)
    keys, ids = keys[key_order], ids[key_order]
    runs = run_offsets(keys)
    is_shared = np.repeat(
        np.minimum.reduceat(ids, runs[:-1]) != np.maximum.reduceat(ids, runs[:-1]),
        np.diff(runs),
    )
    return pa.table({"sketch": ids[is_shared], "key": keys[is_shared]})


def _find_shared_keys(
    texts: DataFrame, similarity: Similarity, n_keys: int
) -> DataFrame:
    """Return ``sketch, keys``: the keys each sketch shares with another. Most share none and produce no row."""
    n_partitions = min(
        num_blocks(n_keys, KEYS_PER_OWNER), get_shuffle_partitions(texts)
    )
    n_shards = n_partitions * num_blocks(n_keys, n_partitions * KEYS_PER_OWNER)

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"].unique()):
                yield _build_key_messages(
                    similarity.sketches(chunk, similarity.shingle_sets(chunk)), n_shards
                )

    # Shard assignment depends on the batch, so sort to keep batches deterministic across task retries.
    sorted_texts = texts.select("text").sortWithinPartitions(F.xxhash64("text"))
    packed = sorted_texts.mapInArrow(
        shard_keys, "owner long, keys binary, sketches binary"
    )
    # Shards are few and large, so assign them round-robin: hash partitioning would cause severe skew.
    shards = (
        packed.withColumn("owner", F.col("owner").cast("int"))
        .repartitionById(n_partitions, "owner")
        .groupBy("owner")
    )
    shared_keys = shards.applyInArrow(_filter_shared_keys, "sketch long, key long")
    return shared_keys.groupBy("sketch").agg(F.collect_set("key").alias("keys"))


def build_neighbourhoods(
    texts: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize ``hood, band, node, n_shingles, leads`` such that any two similar texts share a neighbourhood.

    ``texts`` has a ``text`` column, and ``profiles`` has the same rows' ``node`` and :func:`profile`. A key's leader
    is its member with the fewest exclusive keys, which in a near-duplicate cluster is the closest to the original.
    """
    sketches = profiles.select("node", "n_shingles", F.inline("sketches"))
    shared_keys = _find_shared_keys(
        texts, similarity, sketches.agg(F.sum("n_keys")).first()[0] or 0
    )
    candidates = shared_keys.join(sketches.distinct(), "sketch").filter(
        "size(keys) > spare"
    )
    candidates = store(
        candidates.selectExpr("*", "monotonically_increasing_id() AS member")
    )

    postings = candidates.selectExpr(
        "member", "spare", "n_keys - size(keys) AS own_keys", "explode(keys) AS key"
    )
    counted = lookup(
        postings,
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1"),
        "key",
    )
    freq_rank = F.row_number().over(
        Window.partitionBy("member").orderBy(F.desc("holders"), "key")
    )
    rare_keys = store(
        counted.withColumn("place", freq_rank)
        .filter("place > spare")
        .select("key", "own_keys", "member")
    )

    leader = F.min(F.struct("own_keys", "member"))["member"].alias("hood")
    leaders = (
        rare_keys.groupBy("key")
        .agg(leader, F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    members = (
        lookup(rare_keys, leaders, "key")
        .select("hood", "member")
        .distinct()
        .join(candidates, "member")
    )
    return store(
        members.selectExpr(
            "hood", "band", "node", "n_shingles", "hood = member AS leads"
        )
    )


def _count_exclusive_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``node, own_shingles``: the number of shingles exclusive to each ``serial, node, text`` row."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes, offsets = similarity.shingle_sets(chunk)
        return to_list_array(hashes.view(np.int64), offsets)

    hashed = texts.withColumn(
        "shingles", map_texts(hash_shingles, "text", "array<long>")
    )
    by_shingle = hashed.select(
        "serial", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    exclusive = by_shingle.agg(
        F.min("serial").alias("serial"), F.count("*").alias("holders")
    ).filter("holders = 1")
    counts = texts.join(exclusive.groupBy("serial").count(), "serial", "left")
    return counts.selectExpr("node", "coalesce(count, 0) AS own_shingles")


def remaining_meetings(
    non_leaders: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize the comparisons still needed after the leader pass, as ``hood, band, mutual, node, group, asks``.

    ``non_leaders`` holds the members other than leaders, each with its current ``group``. Those outside their
    neighbourhood's largest group are flagged ``stray``, and every undiscovered link involves one. Within a
    ``hood, mutual`` pair, probe members (``asks``) are compared with the rest, and with each other if ``mutual``.

    A text's exclusive shingles put an upper bound on the size of its matches. If they must be smaller than the text
    itself, it is flagged ``narrow``, and two such texts can never be similar. This avoids comparing the many pages
    that fill one template with different content.
    """
    group_sizes = non_leaders.groupBy("hood", "group").count().groupBy("hood")
    largest_groups = group_sizes.agg(
        F.max(F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")
    )
    members = lookup(non_leaders, largest_groups.filter("groups > 1"), "hood")
    members = store(
        members.selectExpr(*non_leaders.columns, "group <> largest.group AS stray")
    )
    max_match_size = similarity.largest_partner(
        F.col("n_shingles"), F.col("n_shingles") - F.col("own_shingles")
    )
    members = members.join(
        _count_exclusive_shingles(restrict_to_keys(texts, members, "node"), similarity),
        "node",
    )
    members = store(
        members.withColumns(
            {"reach": max_match_size, "narrow": max_match_size < F.col("n_shingles")}
        )
    )

    mutual_members = restrict_to_keys(
        members, members.filter("stray AND NOT narrow"), "hood"
    )
    # Mutual comparisons cover all stray pairs that could match. Narrow strays still need size-compatible non-strays.
    sides = members.filter("stray = narrow")
    by_size = sides.groupBy("hood", "stray", "n_shingles").agg(
        F.max("reach").alias("reach")
    )
    other_side = by_size.groupBy("hood", (~F.col("stray")).alias("stray"))
    size_bounds = other_side.agg(
        F.collect_list(F.struct("n_shingles", "reach")).alias("offers")
    )
    size_filter = "exists(offers, offer -> offer.n_shingles <= reach AND n_shingles <= offer.reach)"
    bipartite_members = lookup(sides, size_bounds, ["hood", "stray"]).filter(
        size_filter
    )

    columns = ["hood", "band", "node", "group"]
    comparisons = mutual_members.selectExpr(
        *columns, "true AS mutual", "stray AND NOT narrow AS asks"
    )
    return store(
        comparisons.union(bipartite_members.selectExpr(*columns, "false", "stray"))
    )
