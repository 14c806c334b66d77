"""Reports on the geographic distribution and co-occurrence of specialties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.measures import provider_count
from provider_atlas.functions.slots import used_codes
from provider_atlas.functions.text import is_non_empty
from provider_atlas.operators.lookup import Lookup
from provider_atlas.schemas import SPECIALTY_NAMES


def grouping_counts(clean_df: DataFrame) -> DataFrame:
    """Return checkpointed provider counts by county and specialty grouping, excluding null keys."""
    keys = ["county_fips", "taxonomy_grouping"]
    return scratch.checkpoint(
        clean_df.dropna(subset=keys).groupBy(keys).agg(provider_count())
    )


def _code_counts(providers_df: DataFrame, geo_col: str, *extra_cols: str) -> DataFrame:
    """Count providers by `geo_col` and primary specialty.

    The taxonomy code is expensive to compute, so empty codes are filtered after aggregation.
    """
    grouped = providers_df.dropna(subset=geo_col).groupBy(
        geo_col, "primary_taxonomy_code", *extra_cols
    )
    counts_df = scratch.checkpoint(grouped.agg(provider_count()))
    return counts_df.filter(is_non_empty("primary_taxonomy_code"))


def specialty_rollup(clean_df: DataFrame) -> DataFrame:
    """Compute provider count, counties served and share of parent at each specialty level."""
    grouping, classification, specialization = SPECIALTY_NAMES
    depth = lit(3) - F.grouping(classification) - F.grouping(specialization)
    parent_window = Window.partitionBy(
        "tree_depth",
        when(col("tree_depth") > 1, col(grouping)),
        when(col("tree_depth") > 2, col(classification)),
    )
    share = col("provider_count") / F.sum("provider_count").over(parent_window)
    return (
        clean_df.groupBy(*SPECIALTY_NAMES, "county_fips")
        .agg(provider_count())
        .groupingSets(
            [SPECIALTY_NAMES[:levels] for levels in (1, 2, 3)], *SPECIALTY_NAMES
        )
        .agg(
            depth.alias("tree_depth"),
            F.sum("provider_count").alias("provider_count"),
            count_distinct("county_fips").alias("counties_served"),
        )
        .select("tree_depth", *SPECIALTY_NAMES, "provider_count", "counties_served")
        .withColumn("share_of_parent", share)
    )


def top_specialties(clean_df: DataFrame, top_n: int) -> DataFrame:
    """Return each county's `top_n` primary specialties and their share of the county total."""
    specialty_cols = ["primary_taxonomy_code", "taxonomy_classification"]
    counts_df = _code_counts(clean_df, "county_fips", "taxonomy_classification")
    totals_df = counts_df.groupBy("county_fips").agg(
        F.sum("provider_count").alias("county_total")
    )
    window = Window.partitionBy("county_fips").orderBy(
        desc("provider_count"), specialty_cols[0]
    )
    share = (col("provider_count") / col("county_total")).alias("county_share")
    return (
        counts_df.withColumn("specialty_rank", row_number().over(window))
        .filter(col("specialty_rank") <= top_n)
        .join(totals_df, "county_fips")
        .select(
            "county_fips", "specialty_rank", *specialty_cols, "provider_count", share
        )
    )


def specialty_gaps(
    clean_df: DataFrame, counties_df: DataFrame, specialties_df: DataFrame
) -> DataFrame:
    """Find each populated county's missing groupings, with population-based expected counts."""
    populated_df = scratch.checkpoint(counties_df.filter(col("population") > 0))
    counts_df = grouping_counts(clean_df).join(populated_df, "county_fips", "semi")
    supply_df = counts_df.groupBy("taxonomy_grouping").agg(
        F.sum("provider_count").alias("supply")
    )
    # The taxonomy has only a few dozen groupings, so attach them to each county as one array.
    groupings_df = (
        specialties_df.select("taxonomy_grouping")
        .dropna()
        .distinct()
        .join(supply_df, "taxonomy_grouping", "left")
        .agg(collect_list(struct("taxonomy_grouping", "supply")))
    )
    total_population = populated_df.agg(F.sum("population")).scalar()
    expected_providers = (
        coalesce("supply", lit(0.0)) * col("population") / total_population
    )
    return (
        populated_df.select("county_fips", "population", inline(groupings_df.scalar()))
        .join(counts_df, ["county_fips", "taxonomy_grouping"], "anti")
        .withColumn("expected_providers", expected_providers)
        .drop("supply")
    )


def specialty_concentration(clean_df: DataFrame) -> DataFrame:
    """Compute location quotients: each grouping's county share divided by its national share."""
    counts_df = grouping_counts(clean_df)
    county_total = F.sum("provider_count").over(Window.partitionBy("county_fips"))
    grouping_total = F.sum("provider_count").over(
        Window.partitionBy("taxonomy_grouping")
    )
    national_total = counts_df.agg(F.sum("provider_count")).scalar()
    return (
        counts_df.withColumn("county_share", col("provider_count") / county_total)
        .withColumn("national_share", grouping_total / national_total)
        .withColumn("location_quotient", col("county_share") / col("national_share"))
    )


def specialty_pairs(
    providers_df: DataFrame, taxonomy_df: DataFrame, min_count: int
) -> DataFrame:
    """Compute lift for pairs of known taxonomy codes shared by at least `min_count` providers.

    Providers with the same set of codes are pre-aggregated into one basket. A basket has at most
    15 codes, so pairs are generated by exploding each row, without a self-join.
    """
    baskets_df = scratch.checkpoint(
        providers_df.groupBy(
            sort_array(array_distinct(used_codes())).alias("codes")
        ).count()
    )
    code_lookup = Lookup.of(taxonomy_df.select("code"), "code")
    matched_df = code_lookup.attach(
        baskets_df.withColumn("code", explode("codes")), "semi"
    )
    code_counts_df = matched_df.groupBy("code").agg(F.sum("count"))
    total_providers = (
        matched_df.select("codes", "count").distinct().agg(F.sum("count")).scalar()
    )
    remaining_codes = F.slice("codes", col("place") + 2, size("codes"))
    count_product = col("a_count").cast("double") * col("b_count")
    return (
        baskets_df.select("*", posexplode("codes").alias("place", "code_a"))
        .withColumn("code_b", explode(remaining_codes))
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("both_count"))
        .filter(col("both_count") >= min_count)
        .join(code_counts_df.toDF("code_a", "a_count"), "code_a")
        .join(code_counts_df.toDF("code_b", "b_count"), "code_b")
        .select("code_a", "code_b", "both_count", "a_count", "b_count")
        .withColumn(
            "lift", col("both_count").cast("double") * total_providers / count_product
        )
    )


def hot_spots(providers_df: DataFrame, min_share: float) -> DataFrame:
    """Find (ZIP, primary specialty) pairs that account for at least `min_share` of all providers.

    The cardinality of ZIP and code combinations is bounded, so exact counts are feasible.
    """
    counts_df = _code_counts(providers_df, ZIP).toDF(
        "zip", "primary_taxonomy_code", "count_estimate"
    )
    total = counts_df.agg(F.sum("count_estimate")).scalar()
    share = col("count_estimate") / col("total_providers")
    return counts_df.withColumn("total_providers", total).filter(share >= min_share)
