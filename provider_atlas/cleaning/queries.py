"""Queries that run individual cleaning stages on a directory of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_atlas import schemas
from provider_atlas.cleaning import geography, specialties, validation
from provider_atlas.cleaning.census_measures import (
    MEASURES,
    join_county_measures,
    get_latest_measures,
)
from provider_atlas.cleaning.registry import Registry
from provider_atlas.storage.warehouse import Warehouse


def standardize_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid provider's trimmed names and address, display name and five-digit ZIP."""
    return Registry.at(spark, data_dir).standardized().select(schemas.STANDARD_COLUMNS)


def provider_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider and specialty slot, making secondary specialties searchable."""
    registry = Registry.at(spark, data_dir)
    return specialties.explode_slots(registry.standardized(), registry.taxonomy_codes)


def zip_best_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ZIP to the most populous county it overlaps."""
    return Registry.at(spark, data_dir).best_counties


def provider_county_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each provider's candidate counties so that its assignment can be audited."""
    registry = Registry.at(spark, data_dir)
    return geography.rank_provider_counties(
        registry.standardized(), registry.county_candidates
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's data quality flags and score from 0 to 100."""
    scored_df = Registry.at(spark, data_dir).scored()
    return scored_df.select("npi", *schemas.QUALITY_FLAGS, "data_quality_score")


def census_measures(
    spark: SparkSession, data_dir: str, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Build and store the county table of population, median income and median home value."""
    table = Warehouse.temporary(spark).table("county_measures")
    table.replace(
        get_latest_measures(Registry.at(spark, data_dir).census_payloads, measures)
    )
    return table.read()


def enrich_with_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean provider with its county's population, income and home value."""
    registry = Registry.at(spark, data_dir)
    return join_county_measures(
        registry.standardized(), registry.best_counties, registry.county_measures
    )
