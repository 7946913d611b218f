"""Aggregate logins per entity name over given time spans.

Most names have only a few spans and are handled by a range join. For a skewed name with many spans, that
join would pair every span with every login. Its span bounds and logins are instead merged into one
timeline, and all spans are computed from running totals. This is linear in both inputs and is partitioned
into one-hour blocks to distribute it across the cluster. Both strategies are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallow.functions.times import (
    TimestampLike,
    cutoff,
    day_bucket,
    hour_bucket,
    just_before,
    moment,
)
from fallow.operators.activity import logins_within
from fallow.operators.keyed import with_hash_join_hint, lookup
from fallow.sources.scratch import materialize

# A login is joined to at most this many spans.
MAX_JOINED_SPANS = 64


class Measure(NamedTuple):
    """A login metric: its per-row SQL expression, aggregate function, and function to merge partial aggregates."""

    value: str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


MEASURES: Mapping[str, Measure] = {
    "login_count": Measure("1L", F.sum, _null_safe_add),
    "first_login_at": Measure("login_at", F.min, F.least),
    "last_login_at": Measure("login_at", F.max, F.greatest),
    "first_received_at": Measure("received_at", F.min, F.least),
}
COUNT_AND_BOUNDS = ("login_count", "first_login_at", "last_login_at")


def _values(measures: Sequence[str]) -> list[Column]:
    return [F.expr(MEASURES[name].value).alias(name) for name in measures]


def _build_agg_exprs(measures: Sequence[str]) -> list[Column]:
    return [MEASURES[name].aggregate(name).alias(name) for name in measures]


def _build_timeline(
    logins: DataFrame, probes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Build one row per key and ``_at`` with its login aggregates and a flag marking probe (lookup) timestamps.

    Logins outside a key's probe range are clamped to its boundaries. This does not affect the results and
    reduces them to two rows per key before the shuffle.
    """
    probe_times = probes.select(*keys, "_at")
    probe_bounds = probe_times.groupBy(*keys).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )
    clamped_time = F.greatest(F.least("login_at", "_last"), just_before("_first"))
    events = lookup(logins, materialize(probe_bounds), keys).select(
        *keys, clamped_time.alias("_at"), *_values(measures)
    )
    return (
        events.unionByName(
            probe_times.withColumn("_probed", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys, "_at")
        .agg(F.bool_or("_probed").alias("_probed"), *_build_agg_exprs(measures))
    )


def _with_running_totals(
    logins: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    before: Sequence[str],
    after: Sequence[str],
) -> DataFrame:
    """Add ``before_<measure>`` (logins before ``_at``) and ``after_<measure>`` (at or after it) to each probe."""
    measures = list(dict.fromkeys([*before, *after]))
    side_measures = [("before", name) for name in before] + [
        ("after", name) for name in after
    ]

    def build_window_exprs(
        partition_cols: Sequence[str],
        order_col: str,
        prefix: str,
        after_includes_row: bool,
    ) -> list[Column]:
        window = Window.partitionBy(*partition_cols)
        start = Window.unboundedPreceding
        frames = {
            "before": window.orderBy(order_col).rowsBetween(start, -1),
            "after": window.orderBy(F.desc(order_col)).rowsBetween(
                start, 0 if after_includes_row else -1
            ),
        }
        return [
            MEASURES[name]
            .aggregate(name)
            .over(frames[side])
            .alias(f"{prefix}{side}_{name}")
            for side, name in side_measures
        ]

    timeline = materialize(_build_timeline(logins, probes, keys, measures)).withColumn(
        "_block", hour_bucket("_at")
    )
    block_keys = ["_block", *keys]
    intra_block_totals = timeline.select(
        *block_keys,
        "_at",
        "_probed",
        *build_window_exprs(block_keys, "_at", "_near_", after_includes_row=True),
    )
    inter_block_totals = (
        timeline.groupBy(*block_keys)
        .agg(F.bool_or("_probed").alias("_probed"), *_build_agg_exprs(measures))
        .select(
            *block_keys,
            "_probed",
            *build_window_exprs(keys, "_block", "_far_", after_includes_row=False),
        )
    )
    probe_totals = intra_block_totals.filter("_probed").join(
        inter_block_totals.filter("_probed"), block_keys
    )
    total_exprs = (
        MEASURES[name]
        .combine(F.col(f"_near_{side}_{name}"), F.col(f"_far_{side}_{name}"))
        .alias(f"{side}_{name}")
        for side, name in side_measures
    )
    return lookup(
        probes, probe_totals.select(*keys, "_at", *total_exprs), [*keys, "_at"], "left"
    )


def _explode_span_bounds(spans: DataFrame) -> DataFrame:
    bounds_expr = "inline(array(struct(true AS _opens, _start AS _at), struct(false AS _opens, _end AS _at)))"
    return spans.selectExpr("_span", "entity_name", bounds_expr)


def _aggregate_by_prefix_sums(spans: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute :data:`COUNT_AND_BOUNDS` per span from the running totals at its start and end."""
    before = ["login_count", "last_login_at"]
    after = ["first_login_at"]
    boundary_totals = _with_running_totals(
        logins, _explode_span_bounds(spans), ["entity_name"], before, after
    )
    totals = boundary_totals.groupBy("_span").agg(
        F.expr(
            "sum(IF(_opens, -before_login_count, before_login_count)) AS login_count"
        ),
        F.expr("min(IF(_opens, after_first_login_at, NULL)) AS first_login_at"),
        F.expr("max(IF(_opens, NULL, before_last_login_at)) AS last_login_at"),
    )
    return totals.filter("login_count > 0")


def _aggregate_by_time_buckets(
    spans: DataFrame, logins: DataFrame, days: int, measures: Sequence[str]
) -> DataFrame:
    """Compute the given measures per span, for spans of exactly ``days`` days.

    A minimum cannot be derived by subtracting running totals. Instead, time is split into buckets of the span
    length, so every span is a suffix of one bucket plus a prefix of the next.
    """
    boundary_totals = _with_running_totals(
        logins.withColumn("_era", day_bucket("login_at", days)),
        _explode_span_bounds(spans).withColumn("_era", day_bucket("_at", days)),
        ["entity_name", "_era"],
        before=measures,
        after=measures,
    )
    partial_totals = boundary_totals.withColumns(
        {name: F.expr(f"IF(_opens, after_{name}, before_{name})") for name in measures}
    )
    return partial_totals.groupBy("_span").agg(*_build_agg_exprs(measures))


def _aggregate_by_range_join(
    spans: DataFrame, span_count: int, logins: DataFrame, measures: Sequence[str]
) -> DataFrame:
    matched_logins = lookup(
        logins, with_hash_join_hint(spans, span_count), "entity_name"
    ).filter("_start <= login_at AND login_at < _end")
    return (
        matched_logins.select("_span", *_values(measures))
        .groupBy("_span")
        .agg(*_build_agg_exprs(measures))
    )


def _with_span_totals(
    df: DataFrame,
    logins: DataFrame,
    span: tuple[TimestampLike, TimestampLike],
    measures: Sequence[str],
    aggregate_skewed: Callable[[DataFrame, DataFrame], DataFrame],
    max_joined_spans: int,
) -> DataFrame:
    """Add the measures to each row, using a range join or, for names over the span limit, ``aggregate_skewed``."""
    start, end = map(moment, span)
    indexed_df = materialize(
        df.withColumns(
            {"_span": F.monotonically_increasing_id(), "_start": start, "_end": end}
        )
    )
    spans = indexed_df.filter("entity_name IS NOT NULL AND _start < _end").select(
        "_span", "entity_name", "_start", "_end"
    )
    name_stats = spans.groupBy("entity_name").agg(
        F.count("*").alias("spans"),
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
    )
    global_stats = name_stats.agg(
        F.sum("spans"), F.max("spans"), F.min("_start"), F.max("_end")
    )
    span_count, max_spans_per_name, min_start, max_end = global_stats.first()
    logins = (
        logins_within(logins, min_start, max_end)
        if max_spans_per_name
        else logins.limit(0)
    )
    if max_spans_per_name and max_spans_per_name > max_joined_spans:
        skewed_names = materialize(name_stats.filter(F.col("spans") > max_joined_spans))
        non_skewed_spans = materialize(
            lookup(spans, skewed_names, "entity_name", "left_anti")
        )
        totals = _aggregate_by_range_join(
            non_skewed_spans, span_count, logins, measures
        ).unionByName(
            aggregate_skewed(
                lookup(spans, skewed_names, "entity_name", "left_semi"), logins
            )
        )
    else:
        totals = _aggregate_by_range_join(spans, span_count or 0, logins, measures)
    return indexed_df.join(totals, "_span", "left").select(*df.columns, *measures)


def with_logins_between(
    df: DataFrame,
    logins: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    max_joined_spans: int = MAX_JOINED_SPANS,
) -> DataFrame:
    """Add ``login_count, first_login_at, last_login_at`` for each row's entity name over ``start <= login_at < end``.

    If no logins match, the count is 0 and the timestamps are null.
    """
    result_df = _with_span_totals(
        df,
        logins,
        (start, end),
        COUNT_AND_BOUNDS,
        _aggregate_by_prefix_sums,
        max_joined_spans,
    )
    return result_df.fillna({"login_count": 0})


def with_trailing_totals(
    df: DataFrame,
    logins: DataFrame,
    end: TimestampLike,
    days: int,
    measures: Sequence[str],
    max_joined_spans: int = MAX_JOINED_SPANS,
) -> DataFrame:
    """Add the requested :data:`MEASURES` over the ``days`` days before ``end``; they are null if no logins match."""
    aggregate_skewed = partial(_aggregate_by_time_buckets, days=days, measures=measures)
    return _with_span_totals(
        df,
        logins,
        (cutoff(end, days), end),
        measures,
        aggregate_skewed,
        max_joined_spans,
    )
