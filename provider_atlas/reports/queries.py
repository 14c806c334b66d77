"""Entry points that run the supply reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from provider_atlas.cleaning.registry import Registry
from provider_atlas.reports import access, sites, specialty_mix, supply


def providers_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers by county, entity type and specialty."""
    return supply.providers_per_county(Registry.at(spark, data_dir).clean())


def county_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties within each state by providers per 10,000 residents."""
    registry = Registry.at(spark, data_dir)
    return supply.county_density(registry.scored(), registry.counties)


def metro_area_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider supply by metro area, with one group for non-metro counties."""
    registry = Registry.at(spark, data_dir)
    return supply.metro_area_supply(
        registry.scored(), registry.counties, registry.county_names
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers, specialties and ZIPs by county, with state and national totals."""
    return supply.geography_rollup(Registry.at(spark, data_dir).scored())


def ratio_weighted_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per county, allocating each across its ZIP's counties by address ratio."""
    registry = Registry.at(spark, data_dir)
    return supply.ratio_weighted_supply(registry.standardized(), registry.zip_county)


def supply_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider density by county income quintile and specialty grouping."""
    registry = Registry.at(spark, data_dir)
    return supply.supply_by_income(
        registry.clean(), registry.counties, registry.county_measures
    )


def registration_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's current providers by first registration year, with running totals."""
    return supply.registration_growth(Registry.at(spark, data_dir).scored())


def specialty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers and counties served at each level of the specialty hierarchy."""
    return specialty_mix.specialty_rollup(Registry.at(spark, data_dir).clean())


def top_specialties_per_county(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the most common primary specialties in each county."""
    return specialty_mix.top_specialties(Registry.at(spark, data_dir).clean(), top)


def specialty_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's missing specialty groupings, with population-based expected counts."""
    registry = Registry.at(spark, data_dir)
    specialties_df = registry.specialty_lookup.rows
    return specialty_mix.specialty_gaps(
        registry.clean(), registry.counties, specialties_df
    )


def specialty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location quotient of each specialty grouping in each county."""
    return specialty_mix.specialty_concentration(Registry.at(spark, data_dir).clean())


def specialty_pairs(
    spark: SparkSession, data_dir: str, min_count: int = 2
) -> DataFrame:
    """Find pairs of specialties that frequently co-occur on the same provider."""
    registry = Registry.at(spark, data_dir)
    providers_df = registry.standardized()
    return specialty_mix.specialty_pairs(
        providers_df, registry.taxonomy_codes, min_count
    )


def frequent_zip_specialties(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find (ZIP, specialty) pairs that account for at least `min_share` of all providers."""
    return specialty_mix.hot_spots(
        Registry.at(spark, data_dir).standardized(), min_share
    )


def steps_to_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each county to the nearest provider of each specialty grouping."""
    registry = Registry.at(spark, data_dir)
    return access.steps_to_specialty(
        registry.clean(), registry.zip_county, registry.county_names
    )


def catchment_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute access per county and grouping, sharing providers between adjacent counties."""
    registry = Registry.at(spark, data_dir)
    return access.catchment_access(
        registry.clean(), registry.zip_county, registry.counties
    )


def practice_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into sites by street address and ZIP."""
    return sites.practice_sites(Registry.at(spark, data_dir).scored())


def facility_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each individual to the earliest-registered organization at the same site."""
    return sites.facility_affiliations(Registry.at(spark, data_dir).standardized())


def approx_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites per state and specialty grouping, with all subtotals."""
    return sites.site_estimates(Registry.at(spark, data_dir).clean())
