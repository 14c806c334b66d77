"""Reports on provider supply by geography.

Providers are counted first, using partial aggregation. Joins and windows then run on the
aggregates, whose size scales with the number of counties rather than providers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.identity import is_individual, is_organization
from provider_atlas.functions.measures import per_10k, provider_count, sum_if
from provider_atlas.functions.parsing import parse_ratio
from provider_atlas.functions.text import null_if_empty
from provider_atlas.operators.ordering import with_tile

INCOME_GROUPS = 5


def providers_per_county(clean_df: DataFrame) -> DataFrame:
    """Count providers by county, entity type and specialty, including groups with null keys."""
    return clean_df.groupBy(
        "county_fips",
        "county_name",
        "state_name",
        "entity_type",
        "taxonomy_grouping",
        "taxonomy_classification",
    ).agg(provider_count())


def county_supply(clean_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Add `provider_count` to every county, using 0 for counties without providers."""
    counts_df = clean_df.groupBy("county_fips").agg(provider_count())
    return counties_df.join(counts_df, "county_fips", "left").fillna(
        {"provider_count": 0}
    )


def county_density(clean_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Compute providers per 10,000 residents for every county and rank it within its state."""
    rank = F.rank().over(Window.partitionBy("state_name").orderBy(desc("per_10k")))
    return (
        county_supply(clean_df, counties_df)
        .withColumn("per_10k", per_10k("provider_count", "population"))
        .withColumn("state_rank", when(isnotnull("per_10k"), rank))
    )


def metro_area_supply(
    clean_df: DataFrame, counties_df: DataFrame, county_names_df: DataFrame
) -> DataFrame:
    """Aggregate supply by metro area, grouping non-metro counties under a null `cbsa_code`.

    The rate excludes providers in counties whose population is unknown or zero.
    """
    county_cbsa_df = county_names_df.groupBy(
        col("fipscounty").alias("county_fips")
    ).agg(F.min(null_if_empty("cbsa_code")).alias("cbsa_code"))
    cbsa_names_df = county_names_df.groupBy("cbsa_code").agg(
        F.min("cbsa_name").alias("cbsa_name")
    )
    is_populated = col("population") > 0
    return (
        county_supply(clean_df, counties_df)
        .join(county_cbsa_df, "county_fips")
        .groupBy("cbsa_code")
        .agg(
            count("*").alias("county_count"),
            F.sum("provider_count").alias("provider_count"),
            sum_if(is_populated, "population").alias("population"),
            sum_if(is_populated, "provider_count").alias("rated_providers"),
        )
        .join(cbsa_names_df, "cbsa_code", "left")
        .withColumn("per_10k", per_10k("rated_providers", "population"))
        .select(
            "cbsa_code",
            "cbsa_name",
            "county_count",
            "provider_count",
            "population",
            "per_10k",
        )
    )


def geography_rollup(clean_df: DataFrame) -> DataFrame:
    """Count providers, specialties and ZIPs at the county, state and national levels."""
    geo_cols = ["state_name", "county_fips"]
    # Count each provider once by ZIP and once by specialty. These two small grouping sets cover
    # all three levels; grouping by both columns would yield nearly as many rows as the input.
    counts_df = scratch.checkpoint(
        clean_df.withColumn("specialty", null_if_empty("primary_taxonomy_code"))
        .groupingSets(
            [[*geo_cols, ZIP], [*geo_cols, "specialty"]], *geo_cols, ZIP, "specialty"
        )
        .agg(
            (grouping(ZIP) == 0).alias("by_zip"),
            provider_count(),
            count_if(is_individual()).alias("individuals"),
            count_if(is_organization()).alias("organizations"),
        )
    )
    count_cols = ["provider_count", "individuals", "organizations"]

    def aggregate_level(level: str, keys: list[str]) -> DataFrame:
        totals_df = counts_df.groupBy(keys).agg(
            *[
                sum_if(col("by_zip"), col_name).alias(col_name)
                for col_name in count_cols
            ],
            count_distinct("specialty").alias("specialties"),
            count_distinct(ZIP).alias("zips"),
        )
        return totals_df.select(lit(level).alias("area_level"), "*")

    return (
        aggregate_level("county", geo_cols)
        .unionByName(aggregate_level("state", ["state_name"]), allowMissingColumns=True)
        .unionByName(aggregate_level("nation", []), allowMissingColumns=True)
    )


def ratio_weighted_supply(
    providers_df: DataFrame, zip_county_df: DataFrame
) -> DataFrame:
    """Count providers per county, allocating each across its ZIP's counties by address ratio."""
    zip_window = Window.partitionBy(ZIP)
    shares_df = (
        zip_county_df.dropna(subset=["zip", "county"])
        .groupBy(col("zip").alias(ZIP), col("county").alias("county_fips"))
        .agg(F.max(parse_ratio("tot_ratio")).alias("weight"))
        .filter(col("weight") > 0)
        .withColumns(
            {
                "share": col("weight").cast("double")
                / F.sum("weight").over(zip_window),
                "is_only_county": count("*").over(zip_window) == 1,
            }
        )
    )
    return (
        providers_df.groupBy(ZIP, "entity_type")
        .agg(provider_count())
        .join(shares_df, ZIP)
        .groupBy("county_fips", "entity_type")
        .agg(
            F.sum(col("provider_count") * col("share")).alias("weighted_providers"),
            F.sum("provider_count").alias("possible_providers"),
            sum_if(col("is_only_county"), "provider_count").alias("certain_providers"),
        )
    )


def supply_by_income(
    clean_df: DataFrame, counties_df: DataFrame, measures_df: DataFrame
) -> DataFrame:
    """Compute providers per 10,000 residents by county income quintile and specialty grouping."""
    income_df = measures_df.select("county_fips", "median_income").dropna()
    eligible_df = counties_df.filter(col("population") > 0).join(
        income_df, "county_fips"
    )
    binned_df = with_tile(
        eligible_df, ["median_income", "county_fips"], INCOME_GROUPS, "income_quintile"
    )
    quintiles_df = binned_df.groupBy("income_quintile").agg(
        count("*").alias("county_count"),
        F.sum("population").alias("population"),
        F.min("median_income").alias("min_income"),
        F.max("median_income").alias("max_income"),
    )
    return (
        clean_df.groupBy("county_fips", "taxonomy_grouping")
        .agg(provider_count())
        .join(binned_df, "county_fips")
        .groupBy("income_quintile", "taxonomy_grouping")
        .agg(F.sum("provider_count").alias("provider_count"))
        .join(quintiles_df, "income_quintile")
        .select(
            "income_quintile",
            "taxonomy_grouping",
            *quintiles_df.columns[1:],
            "provider_count",
        )
        .withColumn("per_10k", per_10k("provider_count", "population"))
    )


def registration_growth(clean_df: DataFrame) -> DataFrame:
    """Count new and cumulative providers per county by year of `enumeration_date`."""
    running_window = Window.partitionBy("county_fips").orderBy("registration_year")
    previous_total = col("cumulative_providers") - col("new_providers")
    return (
        clean_df.dropna(subset="enumeration_date")
        .groupBy("county_fips", year("enumeration_date").alias("registration_year"))
        .agg(count("*").alias("new_providers"))
        .withColumn("cumulative_providers", F.sum("new_providers").over(running_window))
        .withColumn("growth_rate", try_divide("new_providers", previous_total))
    )
