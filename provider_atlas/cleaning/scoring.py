"""Data quality flags and scoring from 0 to 100."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from provider_atlas.functions.text import is_non_empty
from provider_atlas.schemas import QUALITY_FLAGS

POINTS_PER_CHECK = 20
SCORES = range(0, 101, POINTS_PER_CHECK)


def with_quality_score(df: DataFrame) -> DataFrame:
    """Add the four quality flags and the score to standardized rows with county columns.

    The flags check that values are present and well-formed, not that they exist in a lookup
    table. A non-empty name and each true flag are weighted equally.
    """

    def all_not_null(*columns: str):
        return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))

    flags = {
        "has_complete_address": all_not_null(
            "provider_location_address_1", "provider_city", "provider_state"
        ),
        "has_valid_zip": all_not_null("provider_postal_code_clean"),
        "has_primary_taxonomy": is_non_empty("primary_taxonomy_code"),
        "has_county_info": all_not_null("county_fips", "county_name"),
    }
    checks = [is_non_empty("entity_name"), *map(col, QUALITY_FLAGS)]
    num_passed = sum(check.cast("int") for check in checks)
    return df.withColumns(flags).withColumn(
        "data_quality_score", num_passed * POINTS_PER_CHECK
    )
