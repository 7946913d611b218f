"""Compute the gaps between consecutive logins for each service name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.functions.times import seconds_between
from fallow.operators.activity import valid_logins
from fallow.operators.keyed import lookup
from fallow.operators.ordered import number_block, with_neighbours
from fallow.sources.scratch import materialize

LOGINS_PER_BLOCK = 100_000


def login_gaps(
    logins: DataFrame,
    activity: DataFrame,
    keys: Sequence[str],
    logins_per_block: int = LOGINS_PER_BLOCK,
) -> DataFrame:
    """Return ``keys`` and the integer ``gap_seconds`` for each pair of consecutive distinct login timestamps.

    ``activity`` holds the ``activity_summary`` of the names to process and is unique on ``keys``.
    Most names are sorted as a single block. To handle skew, a hot key is split into blocks of ``logins_per_block``
    microseconds, which bounds block size even during bursts. Only each block's first and last timestamps
    are needed to compute the gaps between blocks.
    """
    offset_micros = F.timestamp_diff(
        "MICROSECOND", F.col("first_login_at"), F.col("login_at")
    )
    block = F.when(
        F.col("login_count") > logins_per_block,
        F.floor(offset_micros / logins_per_block),
    )
    blocks = (
        lookup(valid_logins(logins), materialize(activity), "entity_name")
        .groupBy(*keys, block.alias("_block"))
        .agg(F.sort_array(F.collect_set("login_at")).alias("times"))
    )
    within_block_pairs = blocks.select(
        *keys, "times", F.posexplode("times").alias("place", "later")
    ).selectExpr(*keys, "get(times, place - 1) AS earlier", "later")
    block_bounds = blocks.selectExpr(
        *keys, "_block", "times[0] AS later", "element_at(times, -1) AS end"
    )
    adjacent_blocks = with_neighbours(
        block_bounds, keys, "_block", number_block("_block"), ["end"]
    )
    cross_block_pairs = adjacent_blocks.selectExpr(
        *keys, "previous.end AS earlier", "later"
    )
    pairs = within_block_pairs.unionByName(cross_block_pairs).filter(
        "earlier IS NOT NULL"
    )
    return pairs.select(*keys, seconds_between("earlier", "later").alias("gap_seconds"))
