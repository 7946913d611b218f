"""Repartition by row count to keep task sizes bounded as the input grows.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. Rows with many
repeated names and keys compress so well that a single task would otherwise sort or group millions of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
# Smaller tasks are not worth the overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses the available cores, with at most :data:`ROWS_PER_TASK` rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, -(-row_count // ROWS_PER_TASK))


def repartition_by_range(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by ``columns``, deriving the partition count from the estimated ``row_count``.

    Grouping by these columns then needs no further shuffle, nor does a write that is partitioned by the leading ones.
    A skewed value in one column is split across partitions by the next column.
    """
    return df.repartitionByRange(task_count(df.sparkSession, row_count), *columns)
