"""Validate the ZIP-to-county crosswalk and compare county assignment strategies."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP, best_counties, ratio_order
from provider_atlas.functions.measures import provider_count, sum_if
from provider_atlas.functions.parsing import parse_ratio
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.schemas import RATIO_COLUMNS

SUM_TOLERANCE = Decimal("0.001")


def count_providers_per_zip(providers: DataFrame) -> DataFrame:
    """Return the `provider_count` for each five-digit `zip`."""
    return providers.groupBy(col(ZIP).alias("zip")).agg(provider_count())


def audit_ratios(zip_county: DataFrame, providers: DataFrame) -> DataFrame:
    """Find ZIPs whose county ratios are invalid or do not sum to one, with provider counts."""
    ratio = col("ratio")
    return (
        zip_county.dropna(subset="zip")
        .withColumn("ratio", parse_ratio("tot_ratio"))
        .groupBy("zip")
        .agg(
            count("*").alias("row_count"),
            count_distinct("county").alias("county_count"),
            count_if(ratio.isNull() | ~ratio.between(0, 1)).alias("bad_ratios"),
            coalesce(F.sum(ratio), lit(0)).alias("ratio_sum"),
        )
        .filter((col("bad_ratios") > 0) | (F.abs(col("ratio_sum") - 1) > SUM_TOLERANCE))
        .join(count_providers_per_zip(providers), "zip", "left")
        .fillna({"provider_count": 0})
    )


def assign_counties_by_strategy(
    candidates: DataFrame, ratio_columns: list[str]
) -> DataFrame:
    """Return the counties assigned by population and by ratio, per ZIP and ratio column."""
    candidates = scratch.checkpoint(candidates)
    unpivoted = candidates.unpivot(
        ["zip", "county_fips", "population"], ratio_columns, "ratio_name", "ratio"
    )
    ratio_assignments = first_per_key(
        unpivoted, ["zip", "ratio_name"], ratio_order("ratio")
    )
    population_assignments = best_counties(candidates).selectExpr(
        "zip", "county_fips AS county_by_population"
    )
    return ratio_assignments.join(population_assignments, "zip").selectExpr(
        "zip",
        "ratio_name",
        "county_by_population",
        "county_fips AS county_by_ratio",
        "ratio AS winning_ratio",
    )


def compare_strategies(candidates: DataFrame) -> DataFrame:
    """Find ZIPs where any of the four ratios assigns a different county than population does."""
    assignments = assign_counties_by_strategy(candidates, RATIO_COLUMNS)
    return assignments.filter("county_by_population IS DISTINCT FROM county_by_ratio")


def compute_strategy_impact(providers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the providers each county would gain and lose if assigned by total address ratio."""
    assignments = (
        count_providers_per_zip(providers)
        .join(assign_counties_by_strategy(candidates, ["tot_ratio"]), "zip")
        .selectExpr(
            "provider_count",
            "county_by_population IS DISTINCT FROM county_by_ratio AS moves",
            "stack(2, county_by_population, false, county_by_ratio, true)"
            " AS (county_fips, under_ratio)",
        )
        .dropna(subset="county_fips")
    )
    is_ratio_strategy = col("under_ratio")
    is_reassigned = col("moves")
    return assignments.groupBy("county_fips").agg(
        sum_if(~is_ratio_strategy, "provider_count").alias("by_population"),
        sum_if(is_ratio_strategy, "provider_count").alias("by_ratio"),
        sum_if(is_ratio_strategy & is_reassigned, "provider_count").alias("gained"),
        sum_if(~is_ratio_strategy & is_reassigned, "provider_count").alias("lost"),
    )


def find_reassigned_zips(
    providers: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Find ZIPs whose county differs between two mappings, with affected provider counts.

    `change` is `added` or `dropped` for a ZIP present in only one mapping, otherwise `reassigned`.
    """
    before = current.selectExpr("zip", "county_fips", "true AS in_current")
    after = proposed.selectExpr(
        "zip", "county_fips AS new_county_fips", "true AS in_proposed"
    )
    change_type = expr("""CASE WHEN in_current IS NULL THEN 'added'
                WHEN in_proposed IS NULL THEN 'dropped' ELSE 'reassigned' END""")
    return (
        before.join(after, "zip", "full")
        .filter("county_fips IS DISTINCT FROM new_county_fips")
        .select("zip", change_type.alias("change"), "county_fips", "new_county_fips")
        .join(count_providers_per_zip(providers), "zip", "left")
        .fillna({"provider_count": 0})
    )


def get_latest_populations(county_population: DataFrame) -> DataFrame:
    """Return each county's most recently appended census row with a valid population."""
    valid_populations = county_population.filter(col("population") >= 0)
    latest_first = [desc("created_at"), desc("population")]
    return first_per_key(valid_populations, ["state_fips", "county_fips"], latest_first)
