"""County-level geographic access to each specialty grouping."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from provider_atlas import scratch
from provider_atlas.functions.measures import per_10k, sum_if
from provider_atlas.operators.distances import nearest_sources
from provider_atlas.reports.specialty_mix import grouping_counts


def steps_to_specialty(
    clean_df: DataFrame, zip_county_df: DataFrame, county_names_df: DataFrame
) -> DataFrame:
    """Return the hop count from each county to the nearest county offering each grouping.

    Counties are adjacent if they share a ZIP. `step_count` and `nearest_county_fips` are null
    when no provider is reachable.
    """
    nodes_df = (
        county_names_df.select(col("fipscounty").alias("node")).dropna().distinct()
    )
    edges_df = zip_county_df.selectExpr("county AS node", "zip AS hub").dropna()
    sources_df = grouping_counts(clean_df).selectExpr(
        "county_fips AS node", "taxonomy_grouping AS kind"
    )
    sources_df = sources_df.join(nodes_df, "node", "semi")
    distances_df = nearest_sources(edges_df.join(nodes_df, "node", "semi"), sources_df)
    groupings = sources_df.agg(collect_set("kind")).scalar()
    return (
        nodes_df.withColumn("kind", explode(groupings))
        .join(distances_df, ["node", "kind"], "left")
        .selectExpr(
            "node AS county_fips",
            "kind AS taxonomy_grouping",
            "steps AS step_count",
            "source AS nearest_county_fips",
        )
    )


def catchment_access(
    clean_df: DataFrame, zip_county_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Compute two-step floating catchment area (2SFCA) access per populated county and grouping.

    A catchment consists of a county and the populated counties that share a ZIP with it. Each
    county's provider count is divided by its catchment population, and these ratios are then
    summed over each catchment. Providers are pre-aggregated, so only the county graph is joined.
    """
    populated_df = scratch.checkpoint(counties_df.filter("population > 0"))
    county_zips_df = zip_county_df.selectExpr("zip", "county AS county_fips").distinct()
    county_zips_df = county_zips_df.join(populated_df, "county_fips", "semi")
    catchments_df = scratch.checkpoint(
        county_zips_df.join(
            county_zips_df.selectExpr("zip", "county_fips AS member"), "zip"
        )
        .select("county_fips", "member")
        .union(populated_df.select("county_fips", "county_fips"))
        .distinct()
    )

    def group_by_catchment(df: DataFrame, *keys: str) -> GroupedData:
        members_df = df.withColumnRenamed("county_fips", "member")
        return catchments_df.join(members_df, "member").groupBy("county_fips", *keys)

    population_df = group_by_catchment(populated_df).agg(
        F.sum("population").alias("catchment_population")
    )
    supply_df = scratch.checkpoint(
        grouping_counts(clean_df).join(population_df, "county_fips")
    )
    access_df = group_by_catchment(supply_df, "taxonomy_grouping").agg(
        sum_if(col("member") == col("county_fips"), "provider_count").alias(
            "provider_count"
        ),
        F.sum("provider_count").alias("reachable_providers"),
        F.sum(per_10k("provider_count", "catchment_population")).alias(
            "access_per_10k"
        ),
    )
    groupings = supply_df.agg(collect_set("taxonomy_grouping")).scalar()
    return (
        population_df.withColumn("taxonomy_grouping", explode(groupings))
        .join(access_df, ["county_fips", "taxonomy_grouping"], "left")
        .fillna(0)
        .select(*access_df.columns[:-1], "catchment_population", "access_per_10k")
    )
