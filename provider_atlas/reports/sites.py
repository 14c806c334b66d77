"""Reports on practice sites: groups of providers that share a street address and ZIP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    struct,
    when,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.identity import is_individual, is_organization
from provider_atlas.functions.measures import provider_count
from provider_atlas.functions.places import address_key, has_site, site_key
from provider_atlas.functions.text import null_if_empty
from provider_atlas.operators.lookup import Lookup

HLL_PRECISION = 14


def practice_sites(clean_df: DataFrame) -> DataFrame:
    """Count providers by entity type and distinct primary specialties for each site."""
    return (
        clean_df.filter(has_site())
        .groupBy(
            col(ZIP).alias("zip"), address_key().alias("address_key"), "county_fips"
        )
        .agg(
            provider_count(),
            count_if(is_individual()).alias("individuals"),
            count_if(is_organization()).alias("organizations"),
            count_distinct(null_if_empty("primary_taxonomy_code")).alias("specialties"),
        )
    )


def facility_affiliations(providers_df: DataFrame) -> DataFrame:
    """Link each individual to the earliest-registered organization at the same site.

    The result includes the site's organization and colleague counts. Sites are pre-aggregated to
    avoid a many-to-many join between individuals and organizations.
    """
    provider_sites_df = scratch.checkpoint(
        providers_df.select(
            "npi",
            "entity_type_code",
            site_key().alias("site"),
            when(
                is_organization(),
                struct(
                    isnull("enumeration_date"), "enumeration_date", "npi", "entity_name"
                ),
            ).alias("seniority"),
        )
    )
    shared_sites_df = (
        provider_sites_df.dropna(subset="site")
        .groupBy("site")
        .agg(
            F.min("seniority").alias("senior"),
            count("seniority").alias("organization_count"),
            (count_if(is_individual()) - 1).alias("colleague_count"),
        )
        .filter("colleague_count >= 0 AND colleague_count + organization_count > 0")
    )
    return (
        Lookup.of(shared_sites_df, "site")
        .attach(provider_sites_df.filter(is_individual()))
        .select(
            "npi",
            col("senior.npi").alias("organization_npi"),
            col("senior.entity_name").alias("organization_name"),
            "organization_count",
            "colleague_count",
        )
        .fillna(0)
    )


def site_estimates(clean_df: DataFrame) -> DataFrame:
    """Estimate distinct sites by state and specialty grouping. Null keys mark cube subtotals.

    Providers are scanned once to build a HyperLogLog sketch per state and grouping. Subtotals are
    unions of those sketches. The standard error is about 0.8%.
    """
    keys = ["state_name", "taxonomy_grouping"]
    return (
        clean_df.filter(has_site())
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(provider_count(), hll_sketch_agg(site_key(), HLL_PRECISION).alias("sites"))
        .cube(keys)
        .agg(
            F.sum("provider_count").alias("provider_count"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("site_estimate"),
        )
    )
