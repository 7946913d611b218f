"""Approximate login reports using HyperLogLog sketches of users and a Bloom filter of entity names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions.times import just_before, month_of
from fallow.operators import bloom
from fallow.operators.activity import (
    attach_activity,
    valid_logins,
    logins_before,
    recent_logins,
)
from fallow.plans.candidates import aged_entities, scoped_entities
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize, resolve_output_folder
from fallow.sources.storage import PartitionedTable, get_distinct_months, publish
from fallow.sources.tables import Source, Tables, scan_table

# 2**13 registers: at most about 8 KB per sketch, and a standard error of 1.2%. Small sets are nearly exact.
SKETCH_PRECISION = 13
SKETCH_SCHEMA = {"entity_name": "string", "users": "binary", "month": "date"}


def _build_user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", SKETCH_PRECISION)


def approx_service_users(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate distinct users and exact login counts per active service within the activity window."""
    tables = Tables(spark, source)
    usage = (
        recent_logins(tables.logins, policy)
        .groupBy("entity_name")
        .agg(
            F.count("*").alias("login_count"),
            F.max("login_at").alias("last_login_at"),
            F.hll_sketch_estimate(_build_user_sketch()).alias("user_estimate"),
        )
    )
    active_entities = attach_activity(scoped_entities(spark, tables, policy), usage)
    return active_entities.select(
        "entity_id", "login_count", "last_login_at", "user_estimate"
    )


def monthly_user_sketches(logins: DataFrame) -> DataFrame:
    """Build an HLL sketch, ``users``, for each ``entity_name`` and ``month`` with at least one identified user."""
    user_logins = valid_logins(logins).filter("user_id IS NOT NULL")
    return user_logins.groupBy("entity_name", month_of("login_at").alias("month")).agg(
        _build_user_sketch().alias("users")
    )


def estimate_rolling_users(
    sketches: DataFrame, last_month: Column, span_months: int
) -> DataFrame:
    """Merge :func:`monthly_user_sketches` over rolling windows of ``span_months`` that end by ``last_month``."""
    # Each name has one row per month. Repartition before exploding to shuffle each sketch once, not once per window.
    return (
        sketches.repartition("entity_name")
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.lit(span_months - 1)))
        )
        .withColumn("month_start", F.add_months("month", "months_on"))
        .filter(F.col("month_start") <= last_month)
        .groupBy("entity_name", "month_start")
        .agg(
            F.count("*").cast("int").alias("active_months"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
        )
    )


def approx_rolling_users(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    span_months: int = 6,
) -> DataFrame:
    """Store monthly user sketches and use them to estimate rolling distinct users per entity name.

    New sketches are merged with the stored sketches for the same months. Loads are incremental and idempotent:
    a later call with the same ``out_dir`` needs only new log rows, and replayed rows have no effect.
    """
    table = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/monthly_user_sketches",
        SKETCH_SCHEMA,
        ["month"],
    )
    sketches = monthly_user_sketches(
        logins_before(scan_table(spark, source, "logins"), policy.as_of)
    )
    if table.versions.newest():
        sketches = materialize(sketches)
        combined = sketches.unionByName(
            table.read().filter(
                F.col("month").isin(get_distinct_months(sketches, "month"))
            )
        )
        sketches = combined.groupBy("entity_name", "month").agg(
            F.hll_union_agg("users").alias("users")
        )
    table.replace_partitions(sketches)
    return estimate_rolling_users(
        table.read(), month_of(just_before(policy.as_of)), span_months
    )


def write_name_bloom_filter(logins: DataFrame, out_dir: str | None) -> DataFrame:
    """Write a Bloom filter of the logged entity names, using just over 2 bytes per name."""
    return publish(
        bloom.build_filter(logins, "entity_name"), out_dir, "logged_name_filter"
    )


def approx_unused_screen(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Find never-used services using a stored Bloom filter of the logged entity names.

    Bloom filter false positives hide about 0.1% of never-used services, but a used service is never reported.
    """
    tables = Tables(spark, source)
    name_filter = write_name_bloom_filter(
        logins_before(tables.logins, policy.as_of), out_dir
    )
    aged = aged_entities(spark, tables, policy).drop("current_revision")
    return bloom.filter_definitely_absent(aged, "entity_name", name_filter)
