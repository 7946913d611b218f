"""Scalable lag/lead, quantiles and row numbers for groups of any size.

A window function sorts each group in a single task. These operators split a group into blocks along its sort order,
process each block separately, and then merge the results using only one or two rows per block.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.sources.scratch import materialize

VALUES_PER_BLOCK = 65_536


def number_block(column: str) -> Column:
    """Bucket an integer column into blocks of at most :data:`VALUES_PER_BLOCK` distinct values."""
    return F.floor(F.col(column) / VALUES_PER_BLOCK)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the lag and lead of ``columns`` within each key group.

    They are null at group boundaries. ``order_col`` must be unique within a group, and ``block`` must be
    non-decreasing in ``order_col``.
    """
    row_struct = F.struct(*columns)
    block_window = Window.partitionBy(block, *keys).orderBy(order_col)
    lag_lead_df = df.withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "following": F.lead(row_struct).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("following").isNull()
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    boundary_df = lag_lead_df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(row_struct).over(key_window)),
            "following": F.coalesce("following", F.lead(row_struct).over(key_window)),
        }
    )
    return lag_lead_df.filter(~is_boundary).unionByName(boundary_df)


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``total`` weight and the exact ``quantiles`` of an integer column per key, one column each.

    ``histogram`` must have one row per combination of non-null keys and value. Quantile q of n sorted values
    is the value at position ceil(q * n).
    """
    bucketed_df = histogram.select(
        *keys, value_col, weight_col, number_block(value_col).alias("_block")
    )
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.sum(weight_col).alias("_size"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(key_window.orderBy("_block")) - F.col("_size")).alias(
                "_earlier"
            ),
            F.sum("_size").over(key_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    cumulative_df = bucketed_df.join(block_offsets, [*keys, "_block"]).withColumn(
        "_position", F.col("_earlier") + F.sum(weight_col).over(block_window)
    )

    def build_quantile_expr(q: Fraction) -> Column:
        return F.min(
            F.when(
                F.col("_position") * q.denominator >= F.col("total") * q.numerator,
                F.col(value_col),
            )
        )

    return cumulative_df.groupBy(*keys, "total").agg(
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items())
    )


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame without moving it to a single partition.

    The sorted partitions are materialized first, because recomputing them could change the partition boundaries.
    """
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed_df.groupBy("_part").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    # This unpartitioned window only processes one summary row per partition.
    offsets = partition_stats.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_last")).alias("_shift"),
    )
    numbered_df = indexed_df.join(offsets, "_part").withColumn(
        output_col, F.col("_serial") + F.col("_shift")
    )
    return numbered_df.drop("_part", "_serial", "_shift")
