"""A split-block Bloom filter stored as a table, so both building and probing are fully distributed.

Each value hashes to one block and sets one bit in each of that block's eight 64-bit words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.functions.rules import holds
from fallow.operators.keyed import lookup
from fallow.sources.scratch import materialize

WORDS = tuple(f"word_{index}" for index in range(8))

# Sixteen bits per value give a false positive rate of about 0.1%.
VALUES_PER_BLOCK = 32
MIN_BLOCKS = 1024


def _block(block_count: int) -> Column:
    return F.pmod("_hash", F.lit(block_count)).alias("block")


def _bit_mask(word: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(xxhash64(_hash, '{word}') & 63 AS INT))")


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, sized by their distinct count.

    Returns ``block``, its eight words and the filter's ``block_count`` for each non-empty block.
    """
    hashes = materialize(
        df.filter(F.col(column).isNotNull())
        .select(F.xxhash64(column).alias("_hash"))
        .distinct()
    )
    block_count = max(MIN_BLOCKS, hashes.count() // VALUES_PER_BLOCK)
    words = (F.bit_or(_bit_mask(word)).alias(word) for word in WORDS)
    return hashes.groupBy(_block(block_count)).agg(
        *words, F.lit(block_count).cast("bigint").alias("block_count")
    )


def filter_definitely_absent(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose value is null or definitely not in the filter. False positives drop a few absent values."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return df
    hashed = df.withColumn("_hash", F.xxhash64(column)).select(
        "*", _block(first_block.block_count)
    )
    maybe_present = F.col(column).isNotNull()
    for word in WORDS:
        maybe_present &= F.col(word).bitwiseAND(_bit_mask(word)) != 0
    return (
        lookup(hashed, bloom_filter, "block", "left")
        .filter(~holds(maybe_present))
        .select(*df.columns)
    )
