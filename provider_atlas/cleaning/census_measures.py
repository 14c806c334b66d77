"""County measures from the census responses, such as income and home value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.parsing import parse_int
from provider_atlas.functions.places import county_census_key
from provider_atlas.operators.lookup import Lookup
from provider_atlas.sources import census

# Maps census variable codes to measure column names.
MEASURES = {
    "B01001_001E": "population",
    "B19013_001E": "median_income",
    "B25077_001E": "median_home_value",
}
CENSUS_KEY = ["state_fips", "county_fips"]


def get_latest_measures(
    responses: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Return one row per county with the latest valid value of each measure.

    Measures are selected independently, so a missing value does not overwrite an earlier one.
    The census encodes "not available" as a negative number.
    """

    def get_latest_value(name: str) -> Column:
        versioned_value = when(col(name) >= 0, struct("fetched_at", "payload_id", name))
        return F.max(versioned_value)[name].alias(name)

    valid_df = census.extract_data_rows(census.parse_responses(responses)).filter(
        isnull("reason")
    )
    columns = {
        name: parse_int(census.get_cell(header)) for header, name in measures.items()
    }
    return (
        valid_df.withColumns(columns)
        .groupBy(CENSUS_KEY)
        .agg(*map(get_latest_value, columns))
    )


def get_county_measures(counties: DataFrame, measures: DataFrame) -> DataFrame:
    """Inner join counties to their measures. The result is keyed by five-digit `county_fips`."""
    keyed_measures = measures.withColumn("census_key", struct(*CENSUS_KEY)).drop(
        *CENSUS_KEY
    )
    return (
        counties.select(
            "county_fips", county_census_key("county_fips").alias("census_key")
        )
        .join(keyed_measures, "census_key")
        .drop("census_key")
    )


def join_county_measures(
    providers: DataFrame, county_by_zip: DataFrame, county_measures: DataFrame
) -> DataFrame:
    """Return each provider's entity type, assigned county and county measures."""
    measures_by_zip = county_by_zip.select(col("zip").alias(ZIP), "county_fips").join(
        county_measures, "county_fips", "left"
    )
    return (
        Lookup.of(measures_by_zip, ZIP)
        .attach(providers.select("npi", "entity_type", ZIP))
        .select("npi", "entity_type", *county_measures.columns)
    )
