"""ZIP-to-county assignment.

The assignment depends only on the ZIP, so it is computed once on the lookup tables. Providers
then join to one row per ZIP, which avoids fanning out, ranking or shuffling provider rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, struct

from provider_atlas.functions.parsing import parse_ratio
from provider_atlas.functions.places import county_census_key
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.schemas import COUNTY_COLUMNS, RATIO_COLUMNS, SHORT_RATIO_TYPE

ZIP = "provider_postal_code_clean"
COUNTY_ATTRIBUTES = ["county_fips", "county_name", "state_name", "population"]


def list_counties(county_names: DataFrame, county_population: DataFrame) -> DataFrame:
    """Return one row per county FIPS with its first name in sort order and maximum population."""
    names_df = county_names.filter(col("fipscounty").isNotNull()).select(
        col("fipscounty").alias("county_fips"),
        col("countyname_fips").alias("county_name"),
        "state_name",
        county_census_key("fipscounty").alias("census_key"),
    )
    name_order = [asc_nulls_last("county_name"), asc_nulls_last("state_name")]
    populations = county_population.groupBy(
        struct("state_fips", "county_fips").alias("census_key")
    ).agg(F.max("population").alias("population"))
    return (
        first_per_key(names_df, ["county_fips"], name_order)
        .join(populations, "census_key", "left")
        .select(COUNTY_ATTRIBUTES)
    )


def county_candidates(zip_county: DataFrame, counties: DataFrame) -> DataFrame:
    """Return crosswalk rows that have a non-null ZIP, with decimal ratios and county attributes."""
    ratios = [parse_ratio(name).alias(name) for name in RATIO_COLUMNS]
    return (
        zip_county.filter(col("zip").isNotNull())
        .select("zip", col("county").alias("county_fips"), *ratios)
        .join(counties, "county_fips", "left")
    )


def population_order() -> list[Column]:
    """Return the sort order for county assignment: population, then address ratio, descending."""
    return [desc("population"), desc("tot_ratio"), asc_nulls_last("county_fips")]


def ratio_order(ratio_col: str) -> list[Column]:
    """Return the alternative sort order: address ratio, then population, descending."""
    return [desc(ratio_col), desc("population"), asc_nulls_last("county_fips")]


def best_counties(candidates: DataFrame) -> DataFrame:
    """Return the most populous county per ZIP, with its address ratio to four decimal places."""
    return first_per_key(candidates, ["zip"], population_order()).select(
        "zip",
        *COUNTY_ATTRIBUTES,
        col("tot_ratio").try_cast(SHORT_RATIO_TYPE).alias("zip_county_ratio")
    )


def county_lookup(county_by_zip: DataFrame) -> Lookup:
    """Build a lookup of the clean table's county columns, keyed by provider ZIP."""
    return Lookup.of(county_by_zip.select(col("zip").alias(ZIP), *COUNTY_COLUMNS), ZIP)


def rank_provider_counties(providers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rank the candidate counties for each provider's ZIP. Rank 1 is the assigned county."""
    pairs = candidates.groupBy("zip", *COUNTY_ATTRIBUTES).agg(
        F.max("tot_ratio").alias("tot_ratio")
    )
    rank = row_number().over(Window.partitionBy("zip").orderBy(*population_order()))
    return (
        Lookup.of(pairs.withColumn("county_rank", rank), "zip")
        .attach(providers.select("npi", col(ZIP).alias("zip")), "inner")
        .select("npi", "county_rank", "zip", *COUNTY_ATTRIBUTES, "tot_ratio")
    )
