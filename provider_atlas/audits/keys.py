"""Checks for duplicate, null and unmatched keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from provider_atlas.functions.identity import npi_from_number
from provider_atlas.functions.measures import provider_count
from provider_atlas.operators.lookup import Lookup

NATURAL_KEYS = {
    "providers": ["npi"],
    "provider_updates": ["npi", "file_date"],
    "deactivations": ["npi"],
    "taxonomy_codes": ["code"],
    "zip_county": ["zip", "county"],
    "county_names": ["fipscounty"],
    "county_population": ["state_fips", "county_fips"],
}


def _select_keyed_rows(table_name: str, df: DataFrame) -> DataFrame:
    key_columns = NATURAL_KEYS[table_name]
    first_key, second_key = [
        *(f"trim(string({column}))" for column in key_columns),
        "string(NULL)",
    ][:2]
    return df.selectExpr(
        f"struct('{table_name}' AS table_name, {first_key} AS key_1, {second_key} AS key_2) AS key",
        f"{' OR '.join(f'{column} IS NULL' for column in key_columns)} AS incomplete",
        f"array({', '.join(f'string({column})' for column in df.columns)}) AS content",
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find natural keys that are duplicated or contain nulls, with total and distinct row counts.

    Keys are counted on their own first, so full rows are shuffled only for invalid keys.
    """
    keyed_rows = reduce(
        DataFrame.union, [_select_keyed_rows(name, df) for name, df in tables.items()]
    )
    invalid_keys = (
        keyed_rows.groupBy("key", "incomplete")
        .count()
        .filter("count > 1 OR incomplete")
    )
    return (
        Lookup.of(invalid_keys.select("key"), "key")
        .attach(keyed_rows, "semi")
        .groupBy("key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("content").alias("distinct_rows"),
        )
        .select("key.*", "row_count", "distinct_rows")
    )


def find_unmatched_lookup_keys(
    providers: DataFrame,
    taxonomy_codes: DataFrame,
    zip_county: DataFrame,
    counties: DataFrame,
) -> DataFrame:
    """Find referenced keys missing from the lookup tables, with affected provider counts."""
    referenced_keys = (
        providers.selectExpr(
            "bigint(npi) AS number",
            """stack(3,
                'taxonomy_codes', nullif(primary_taxonomy_code, ''),
                'zip_county', provider_postal_code_clean,
                'county_names', county_fips
            ) AS (lookup_name, missing_key)""",
        )
        .dropna(subset="missing_key")
        .groupBy("lookup_name", "missing_key")
        .agg(provider_count(), npi_from_number(F.min("number")).alias("first_npi"))
    )
    lookup_keys = (
        taxonomy_codes.selectExpr("'taxonomy_codes'", "code", "true")
        .union(zip_county.selectExpr("'zip_county'", "zip", "true").distinct())
        .union(
            counties.selectExpr(
                "'county_names'", "county_fips", "population IS NOT NULL"
            )
        )
        .toDF("lookup_name", "missing_key", "complete")
    )
    failed_lookup = when(isnull("complete"), col("lookup_name")).otherwise(
        "county_population"
    )
    return (
        referenced_keys.join(lookup_keys, ["lookup_name", "missing_key"], "left")
        .filter("complete IS NOT TRUE")
        .withColumn("lookup_name", failed_lookup)
        .drop("complete")
    )
