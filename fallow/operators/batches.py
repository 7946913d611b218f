"""Split a stored table into batches for an incremental backfill."""

from bisect import bisect_right
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.functions.times import day_of, start_of_day


def _split_dates(df: DataFrame, time_col: str, num_batches: int) -> list[date]:
    """Return the start date of each batch after the first, computed from exact daily row counts."""
    daily_counts = sorted(
        df.filter(F.col(time_col).isNotNull())
        .groupBy(day_of(time_col))
        .count()
        .collect()
    )
    if not daily_counts:
        return [date.max] * (num_batches - 1)
    cumulative = list(accumulate(count for _, count in daily_counts))
    return [
        daily_counts[bisect_right(cumulative, cumulative[-1] * i // num_batches)][0]
        for i in range(1, num_batches)
    ]


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int, nulls_last: bool = False
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` time-ordered batches of similar size, with each row in exactly one.

    Null timestamps go into the first batch, or the last if ``nulls_last`` is set. The split is deterministic,
    so an interrupted load can resume. Each batch is a range filter, which enables file skipping on tables
    stored in time order.
    """
    if num_batches < 2:
        return [df]
    ts = F.col(time_col)
    bounds = [
        start_of_day(F.lit(day)) for day in _split_dates(df, time_col, num_batches)
    ]
    ranges = [
        ts < bounds[0],
        *((ts >= start) & (ts < end) for start, end in pairwise(bounds)),
        ts >= bounds[-1],
    ]
    ranges[-1 if nulls_last else 0] |= ts.isNull()
    return [df.filter(condition) for condition in ranges]
