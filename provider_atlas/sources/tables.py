"""Read the input tables, stored in one directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from provider_atlas import schemas

TABLE_SCHEMAS = {
    "providers": schemas.PROVIDERS,
    "provider_updates": schemas.PROVIDER_UPDATES,
    "deactivations": schemas.DEACTIVATIONS,
    "provider_csv_lines": schemas.PROVIDER_CSV_LINES,
    "taxonomy_codes": schemas.TAXONOMY_CODES,
    "zip_county": schemas.ZIP_COUNTY,
    "zip_county_next": schemas.ZIP_COUNTY,
    "county_names": schemas.COUNTY_NAMES,
    "county_population": schemas.COUNTY_POPULATION,
    "census_payloads": schemas.CENSUS_PAYLOADS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
