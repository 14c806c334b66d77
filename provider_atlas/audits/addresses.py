"""Detect incorrect or incomplete practice addresses and suggest corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)

from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.places import restore_zip_leading_zeros
from provider_atlas.functions.text import fold_ascii_case, is_non_empty
from provider_atlas.operators.lookup import Lookup


def state_mismatches(
    providers: DataFrame, zip_county: DataFrame, county_names: DataFrame
) -> DataFrame:
    """Find providers whose reported state matches neither their county's state code nor name.

    `other_county_agrees` is true when the ZIP also covers a county in the reported state.
    """
    state_aliases = county_names.select(
        col("fipscounty").alias("county_fips"),
        explode(array(fold_ascii_case("state"), fold_ascii_case("state_name"))).alias(
            "stated"
        ),
    ).distinct()
    aliases_by_county = state_aliases.groupBy("county_fips").agg(
        collect_set("stated").alias("spellings")
    )
    aliases_by_zip = (
        zip_county.select(col("zip").alias(ZIP), col("county").alias("county_fips"))
        .join(state_aliases, "county_fips")
        .select(ZIP, "stated", lit(True).alias("other_county_agrees"))
        .distinct()
    )
    providers_with_state = providers.filter(is_non_empty("provider_state"))
    mismatched = (
        Lookup.of(aliases_by_county, "county_fips")
        .attach(
            providers_with_state.withColumn(
                "stated", fold_ascii_case("provider_state")
            ),
            "inner",
        )
        .filter(~array_contains("spellings", col("stated")))
    )
    return (
        Lookup.of(aliases_by_zip, ZIP, "stated")
        .attach(mismatched)
        .select(
            "npi",
            "provider_state",
            ZIP,
            "county_fips",
            "state_name",
            "other_county_agrees",
        )
        .fillna({"other_county_agrees": False})
    )


def repair_postal_codes(providers: DataFrame, zip_counties: DataFrame) -> DataFrame:
    """Return providers whose postal code lost leading zeros, with the repaired ZIP and county."""
    repaired_counties = zip_counties.select(
        col(ZIP).alias("repaired_zip"), col("county_fips").alias("repaired_county_fips")
    )
    repairable = providers.select(
        "npi",
        "provider_postal_code",
        ZIP,
        "county_fips",
        restore_zip_leading_zeros("provider_postal_code").alias("repaired_zip"),
    ).dropna(subset="repaired_zip")
    county_changed = ~col("county_fips").eqNullSafe(col("repaired_county_fips"))
    return (
        Lookup.of(repaired_counties, "repaired_zip")
        .attach(repairable)
        .select(
            *repairable.columns,
            "repaired_county_fips",
            county_changed.alias("county_changed")
        )
    )


def infer_county_from_city(providers: DataFrame, zip_county: DataFrame) -> DataFrame:
    """For providers with no county, suggest the one covering the most ZIPs in their city."""

    def normalize_city_state(city_col: str, state_col: str) -> list:
        return [
            fold_ascii_case(city_col).alias("city"),
            fold_ascii_case(state_col).alias("state"),
        ]

    sort_key = struct(-col("zips"), "county")
    suggestions = (
        zip_county.dropna(subset=["zip", "county"])
        .select(
            "zip",
            "county",
            *normalize_city_state("usps_zip_pref_city", "usps_zip_pref_state")
        )
        .filter(is_non_empty("city") & is_non_empty("state"))
        .groupBy("city", "state", "county")
        .agg(count_distinct("zip").alias("zips"))
        .groupBy("city", "state")
        .agg(
            min_by("county", sort_key).alias("suggested_county_fips"),
            F.max("zips").alias("supporting_zips"),
            count("*").alias("candidate_counties"),
        )
    )
    providers_without_county = providers.filter(isnull("county_fips"))
    return (
        Lookup.of(suggestions, "city", "state")
        .attach(
            providers_without_county.select(
                "npi", *normalize_city_state("provider_city", "provider_state")
            )
        )
        .drop("city", "state")
        .fillna(0)
    )
