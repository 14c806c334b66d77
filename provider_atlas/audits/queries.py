"""Entry points that run the audits on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from provider_atlas.audits import addresses, crosswalk, deliveries, keys, records
from provider_atlas.cleaning.registry import Registry


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record quality by state and entity type."""
    return records.quality_scorecard(Registry.at(spark, data_dir).scored())


def empty_text_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose specialty or score changes if nulls are loaded as empty strings."""
    return records.compute_empty_text_score_shift(Registry.at(spark, data_dir).scored())


def taxonomy_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with inconsistent taxonomy slots, by issue type."""
    registry = Registry.at(spark, data_dir)
    return records.find_slot_issues(registry.standardized(), registry.taxonomy_codes)


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample for manual review, stratified by state and quality score."""
    return records.stratified_sample(Registry.at(spark, data_dir).scored(), per_stratum)


def record_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 13)
) -> DataFrame:
    """Compute record age percentiles as of the full snapshot date, by state and entity type."""
    return records.compute_record_age_percentiles(
        Registry.at(spark, data_dir).scored(), as_of
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null natural keys in all inputs before they break a load or a join."""
    registry = Registry.at(spark, data_dir)
    return keys.duplicate_keys(
        {name: registry.read(name) for name in keys.NATURAL_KEYS}
    )


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes referenced by providers but missing from the lookup tables."""
    registry = Registry.at(spark, data_dir)
    return keys.find_unmatched_lookup_keys(
        registry.scored(),
        registry.taxonomy_codes,
        registry.zip_county,
        registry.counties,
    )


def state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose reported practice state differs from their assigned county's state."""
    registry = Registry.at(spark, data_dir)
    return addresses.state_mismatches(
        registry.scored(), registry.zip_county, registry.county_names
    )


def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing leading zeros in postal codes and report the resulting county changes."""
    registry = Registry.at(spark, data_dir)
    return addresses.repair_postal_codes(registry.scored(), registry.county_lookup.rows)


def infer_county_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county from city and state for providers whose ZIP has no county match."""
    registry = Registry.at(spark, data_dir)
    return addresses.infer_county_from_city(registry.scored(), registry.zip_county)


def crosswalk_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs whose county ratios are invalid or do not sum to one."""
    registry = Registry.at(spark, data_dir)
    return crosswalk.audit_ratios(registry.zip_county, registry.standardized())


def county_strategy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs whose county would change if assigned by crosswalk ratio instead of population."""
    return crosswalk.compare_strategies(Registry.at(spark, data_dir).county_candidates)


def county_strategy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers each county would gain or lose if assigned by total address ratio."""
    registry = Registry.at(spark, data_dir)
    return crosswalk.compute_strategy_impact(
        registry.standardized(), registry.county_candidates
    )


def weekly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status and late and rejected update counts for each weekly file."""
    return deliveries.weekly_file_audit(Registry.at(spark, data_dir).provider_updates)


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the loads would quarantine, by source and reason, without writing data."""
    registry = Registry.at(spark, data_dir)
    # Lookup tables are delivered as CSV, where empty strings are read as null.
    lookup_names = ["taxonomy_codes", "zip_county", "county_names"]
    lookup_tables = {
        name: registry.read(name).replace("", None) for name in lookup_names
    }
    return deliveries.count_load_rejections(
        {"providers": registry.providers, **lookup_tables}
    )


def crosswalk_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ZIPs the next crosswalk release would reassign, with provider counts."""
    registry = Registry.at(spark, data_dir)
    proposed = registry.replacing(zip_county=registry.zip_county_next).best_counties
    return crosswalk.find_reassigned_zips(
        registry.standardized(), registry.best_counties, proposed
    )


def stale_population_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs whose county assignment depends on a stale population from an older census load."""
    registry = Registry.at(spark, data_dir)
    latest_populations = crosswalk.get_latest_populations(registry.county_population)
    proposed = registry.replacing(county_population=latest_populations).best_counties
    return crosswalk.find_reassigned_zips(
        registry.standardized(), registry.best_counties, proposed
    )
