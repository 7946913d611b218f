"""Helpers for materializing the corpus operators' intermediate DataFrames and filtering documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.sources.scratch import materialize

# A broadcast hash table of this many ids takes less than 100 MB.
MAX_BROADCAST_IDS = 1_000_000
# Larger id sets use a Bloom filter, capped at this many of Spark's 4 KB bitmaps (64 MB).
MAX_FILTER_BITMAPS = 1 << 14

_BITMAP_BITS = 1 << 15
_FILTER_BITS_PER_ID = 16
_FILTER_PROBES = 2

_WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its upstream shuffle files, and read it back."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WHILE_STORING}
    try:
        for name, value in _WHILE_STORING.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def _split_by_bloom_filter(
    docs: DataFrame, doc_id: str, ids: DataFrame, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches with a broadcast blocked Bloom filter of ids."""
    n_bitmaps = min(
        num_blocks(n_ids * _FILTER_BITS_PER_ID, _BITMAP_BITS), MAX_FILTER_BITMAPS
    )

    def hash_to_block_and_bits(key: Column) -> tuple[Column, Column]:
        bits = (
            F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(_BITMAP_BITS))
            for probe in range(_FILTER_PROBES)
        )
        return F.pmod(F.xxhash64(key), F.lit(n_bitmaps)), F.array(*bits)

    block, bits = hash_to_block_and_bits(
        ids["id"].cast(docs.select(doc_id).schema[0].dataType)
    )
    bit_positions = ids.select(block.alias("block"), F.explode(bits).alias("bit"))
    bitmaps = F.broadcast(
        store(
            bit_positions.groupBy("block").agg(
                F.bitmap_construct_agg("bit").alias("bitmap")
            )
        )
    )

    def is_set(bit: Column) -> Column:
        byte = F.substring(bitmaps["bitmap"], F.shiftright(bit, 3).cast("int") + 1, 1)
        return (
            F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
            == 1
        )

    block, bits = hash_to_block_and_bits(docs[doc_id])
    join_condition = [
        block == bitmaps["block"],
        *(is_set(bits[probe]) for probe in range(_FILTER_PROBES)),
    ]
    return docs.join(bitmaps, join_condition, "semi"), docs.join(
        bitmaps, join_condition, "anti"
    )


def split_by_id(
    docs: DataFrame, doc_id: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose id is null or in the single-column DataFrame ``ids``, and all other rows.

    ``docs`` is not shuffled if there are at most ``MAX_BROADCAST_IDS`` ids, which are then broadcast, or if it is a
    table bucketed by id. Otherwise the rows that pass a Bloom filter of the ids are shuffled by id, with the same
    result. The false positive rate is about 1 in 70 up to 30 million ids, 1 in 10 at 100 million, and nearly 100% at
    a billion, where bucketing is the only way to avoid shuffling the unmatched rows.
    """
    ids = store(ids.toDF("id").dropna().distinct())
    n_ids = ids.count()
    docs_with_id = docs.filter(F.isnotnull(doc_id))
    if n_ids <= MAX_BROADCAST_IDS:
        ids, candidates, non_candidates = (
            F.broadcast(ids),
            docs_with_id,
            docs_with_id.limit(0),
        )
    else:
        candidates, non_candidates = _split_by_bloom_filter(
            docs_with_id, doc_id, ids, n_ids
        )
    matched, unmatched = (
        candidates.join(ids, docs[doc_id] == ids["id"], how) for how in ("semi", "anti")
    )
    return matched.union(docs.filter(F.isnull(doc_id))), unmatched.union(non_candidates)


def num_blocks(n_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed to hold ``n_rows`` rows, with a minimum of one."""
    return max(1, -(-n_rows // rows_per_block))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
