"""Cluster counties into peer groups by specialty mix."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from provider_atlas import scratch
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.ordering import with_row_position
from provider_atlas.reports.specialty_mix import grouping_counts

MIN_PROVIDERS = 10
MAX_STEPS = 100
SEEDS = range(10)


@dataclass(frozen=True)
class Clustering:
    """County cluster assignments with centroid distances, and each cluster's mean profile."""

    counties: DataFrame
    mean_profiles: DataFrame


def cluster_counties(providers: DataFrame, num_clusters: int) -> Clustering:
    """Cluster counties with at least `MIN_PROVIDERS` providers by their specialty grouping shares."""
    counts = grouping_counts(providers)
    groupings = counts.agg(sort_array(collect_set("taxonomy_grouping"))).scalar()
    profiles = scratch.checkpoint(
        counts.groupBy("county_fips")
        .agg(
            map_from_entries(
                collect_list(struct("taxonomy_grouping", "provider_count"))
            ),
            F.sum("provider_count"),
        )
        .toDF("county_fips", "mix", "provider_count")
        .filter(col("provider_count") >= MIN_PROVIDERS)
        .withColumn("groupings", groupings)
        .selectExpr(
            "county_fips",
            "provider_count",
            "transform(groupings, name -> coalesce(mix[name], 0) / provider_count) AS profile",
        )
    )
    assignments = scratch.checkpoint(
        profiles.join(_assign_clusters(profiles, num_clusters), "profile")
    )
    means = scratch.checkpoint(
        assignments.select("cluster_id", posexplode("profile").alias("place", "share"))
        .groupBy("cluster_id", "place")
        .agg(avg("share").alias("mean_share"))
    )
    centroid = sort_array(collect_list(struct("place", "mean_share")))["mean_share"]
    centroid_lookup = Lookup.of(
        means.groupBy("cluster_id").agg(centroid.alias("centre")), "cluster_id"
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return Clustering(
        centroid_lookup.attach(assignments).select(
            "county_fips",
            "provider_count",
            "cluster_id",
            distance.alias("profile_distance"),
        ),
        means.select(
            "cluster_id",
            get(groupings, "place").alias("taxonomy_grouping"),
            "mean_share",
        ),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign a `cluster_id` to each distinct profile, ensuring no cluster is empty."""
    distinct_profiles, num_profiles = scratch.materialize_with_count(
        scratch.checkpoint, profiles.groupBy("profile").count()
    )
    if num_profiles <= num_clusters:
        numbered = with_row_position(distinct_profiles, ["profile"])
        return numbered.selectExpr("profile", "int(row_position - 1) AS cluster_id")
    points = distinct_profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster_id", maxIter=MAX_STEPS
    )
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).select("profile", "cluster_id")
    raise RuntimeError(
        f"Every start of k-means left one of the {num_clusters} clusters empty"
    )
