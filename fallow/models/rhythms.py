"""Cluster services by their hourly login distribution."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.operators.activity import valid_logins, logins_before
from fallow.policy import DEFAULT_POLICY, Policy
from fallow.sources.scratch import materialize
from fallow.sources.storage import publish
from fallow.sources.tables import Source, scan_table

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4
MIN_LOGINS = 20

# K-means has converged when at most this fraction of the profiles would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Squared distances below this are treated as floating-point error.
EPSILON = 1e-20

Centroids = dict[int, list[float]]


def hour_profiles(logins: DataFrame) -> DataFrame:
    """Return ``entity_name, login_count, profile`` (fraction of logins per hour) for names with enough logins."""
    hourly_fractions = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(HOURS_PER_DAY)
    )
    return (
        valid_logins(logins)
        .withColumn("hour", F.hour("login_at"))
        .groupBy("entity_name")
        .agg(
            F.count("*").alias("login_count"),
            F.expr(f"array({hourly_fractions})").alias("profile"),
        )
        .filter(F.col("login_count") >= MIN_LOGINS)
    )


def _busiest_part_of_day() -> Column:
    width = HOURS_PER_DAY // NUM_CLUSTERS
    parts = (
        " + ".join(f"profile[{hour}]" for hour in range(start, start + width))
        for start in range(0, HOURS_PER_DAY, width)
    )
    login_counts = (
        f"array({', '.join(f'rint(({part}) * login_count)' for part in parts)})"
    )
    return F.expr(
        f"CAST(array_position({login_counts}, array_max({login_counts})) - 1 AS INT)"
    )


def _centroid_array(centroids: Centroids) -> Column:
    """Return the centroids as a constant array indexed by cluster ID, with null for an empty cluster."""
    return F.from_json(
        F.lit(json.dumps([centroids.get(cluster) for cluster in range(NUM_CLUSTERS)])),
        "array<array<double>>",
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = F.transform(
        _centroid_array(centroids),
        lambda centroid, cluster: F.when(
            centroid.isNotNull(),
            F.struct(_squared_distance(centroid), cluster.alias("id")),
        ),
    )
    return F.array_min(distances)["id"]


def _update_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each cluster and the fraction of profiles that were reassigned."""
    mean = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    cluster_stats = (
        profiles.withColumns(
            {"cluster_id": assignment, "earlier_id": previous_assignment}
        )
        .groupBy("cluster_id")
        .agg(
            mean.alias("mean"),
            F.count("*").alias("size"),
            F.expr("count_if(cluster_id <> earlier_id) AS moved"),
        )
        .take(NUM_CLUSTERS)
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.size for row in cluster_stats), 1
    )
    return {row.cluster_id: row.mean for row in cluster_stats}, reassigned_fraction


def _reseed_empty_cluster(
    profiles: DataFrame, assignment: Column, centroids: Centroids
) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its assigned centroid."""
    if len(centroids) == NUM_CLUSTERS:
        return centroids
    distance = _squared_distance(_centroid_array(centroids)[assignment])
    farthest = (
        profiles.filter(distance > EPSILON)
        .orderBy(distance.desc(), "entity_name")
        .select("profile")
        .first()
    )
    return (
        centroids
        if farthest is None
        else {
            **centroids,
            min(set(range(NUM_CLUSTERS)) - set(centroids)): farthest.profile,
        }
    )


def cluster_profiles(profiles: DataFrame) -> tuple[Column, Centroids]:
    """Run k-means and return the cluster assignment expression and the centroids.

    Clusters are initialised from each profile's busiest quarter of the day instead of at random. The result is
    deterministic and no worse than that baseline, and the clusters tend to be ordered from night (0)
    to evening (3). Each iteration is one aggregation that collects only the four centroids to the driver.
    """
    assignment = _busiest_part_of_day()
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    while centroids:
        new_assignment = _nearest_cluster(
            _reseed_empty_cluster(profiles, assignment, centroids)
        )
        new_centroids, reassigned_fraction = _update_centroids(
            profiles, new_assignment, assignment
        )
        if reassigned_fraction == 0 or (
            reassigned_fraction <= CONVERGENCE_THRESHOLD
            and len(centroids) == NUM_CLUSTERS
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    return assignment, centroids


def usage_rhythm_clusters(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster service names by hourly usage to distinguish office-hours use, evening use and nightly automation.

    The cluster centroids are written to ``out_dir``.
    """
    profiles = materialize(
        hour_profiles(logins_before(scan_table(spark, source, "logins"), policy.as_of))
    )
    assignment, centroids = cluster_profiles(profiles)
    centroids_df = spark.range(1, numPartitions=1).select(
        F.posexplode(_centroid_array(centroids)).alias("cluster_id", "profile")
    )
    publish(centroids_df.filter("profile IS NOT NULL"), out_dir, "rhythm_centres")
    distance = _squared_distance(_centroid_array(centroids)[F.col("cluster_id")])
    return (
        profiles.withColumn("cluster_id", assignment)
        .withColumn("squared_distance", distance)
        .drop("profile")
    )
