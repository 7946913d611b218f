"""Key-based joins, set operations and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = str | Sequence[str]

# Maximum build-side rows per shuffle partition in a hash join, because the hash table cannot spill to disk.
MAX_HASHED_FACTS = 2_000_000


def key_columns(key: Key) -> list[str]:
    """Convert a key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to ``lookup_df``.

    Adaptive query execution splits a hot key across tasks only if the join has its own shuffles. A
    plain join next to an aggregation on the same key reuses that aggregation's shuffle and is never
    split. Adding the key's hash to the join key prevents this reuse, and lets the sort compare numbers
    instead of long URLs. A side that Spark measures as small is still broadcast.
    """
    key_cols = key_columns(key)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(
        left_types[name] != right_types[name] or "collate" in left_types[name]
        for name in key_cols
    ):
        # Keys with mismatched types or a collation can compare equal but hash differently.
        return df.join(lookup_df, key_cols, how)
    key_hash = F.xxhash64(*key_cols).alias("_key_hash")
    return (
        df.select(key_hash, "*")
        .join(lookup_df.select(key_hash, "*"), ["_key_hash", *key_cols], how)
        .drop("_key_hash")
    )


def with_hash_join_hint(build_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffled hash join with ``build_df`` as the build side. It must have few rows per key.

    A sort-merge join would sort the probe side, using memory proportional to its hottest key. No hint is added
    if ``build_df`` is small enough to broadcast or too large to fit in memory.
    """
    conf = build_df.sparkSession._jconf
    size_bytes = build_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    fits_in_memory = row_count <= MAX_HASHED_FACTS * conf.numShufflePartitions()
    return (
        build_df.hint("shuffle_hash")
        if fits_in_memory and size_bytes > conf.autoBroadcastJoinThreshold()
        else build_df
    )


def restrict_to_keys(
    df: DataFrame, keys_df: DataFrame, key: Key = "entity_id"
) -> DataFrame:
    """Return the rows whose key exists in ``keys_df`` (left semi join)."""
    return lookup(df, keys_df.select(*key_columns(key)).distinct(), key, "left_semi")


def except_by_key(
    left: DataFrame, right: DataFrame, key: Key = "entity_id"
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right`` (left anti join)."""
    return lookup(left, right.select(*key_columns(key)).distinct(), key, "left_anti")


def union_by_key(
    left: DataFrame, right: DataFrame, key: Key = "entity_id"
) -> DataFrame:
    """Union ``left`` with the rows of ``right`` whose key is not in ``left``. Missing columns are filled with null."""
    return left.unionByName(except_by_key(right, left, key), allowMissingColumns=True)


def flag_keys(
    df: DataFrame, keys_df: DataFrame, flag_col: str, key: Key = "entity_id"
) -> DataFrame:
    """Add a non-null boolean column ``flag_col`` indicating whether the row's key exists in ``keys_df``."""
    flags = (
        keys_df.select(*key_columns(key)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(df, flags, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def deduplicate_by_key(df: DataFrame, key: Key, order_by: Column | str) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Partial aggregation reduces rows before the shuffle."""
    key_cols = key_columns(key)
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.min_by(F.struct(*value_cols), order_by).alias("_first"))
        .select(*key_cols, "_first.*")
    )
