"""Data quality audits for provider records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    row_number,
    sha2,
    struct,
    when,
)

from provider_atlas import scratch
from provider_atlas.cleaning.scoring import SCORES, with_quality_score
from provider_atlas.cleaning.standardize import replace_nulls_with_empty
from provider_atlas.functions.measures import provider_count
from provider_atlas.functions.slots import (
    PRIMARY_FLAG,
    count_slots,
    primary_code,
    used_codes,
)
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.projection import with_columns_once

AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
QUANTILE_ACCURACY = 2_000


def quality_scorecard(providers: DataFrame) -> DataFrame:
    """Compute missing-field counts and mean and median scores by state and entity type."""
    score = col("data_quality_score")
    # With only six possible scores, cumulative counts give the exact median without a sort.
    median_candidates = [
        when(2 * count_if(score <= level) >= count("*"), level) for level in SCORES
    ]
    return providers.groupBy("state_name", "entity_type").agg(
        provider_count(),
        count_if(col("entity_name") == "").alias("no_name"),
        count_if(~col("has_complete_address")).alias("no_address"),
        count_if(~col("has_valid_zip")).alias("no_zip"),
        count_if(~col("has_primary_taxonomy")).alias("no_taxonomy"),
        count_if(~col("has_county_info")).alias("no_county"),
        count_if(score == max(SCORES)).alias("perfect"),
        avg(score).alias("mean_score"),
        coalesce(*median_candidates).alias("median_score"),
    )


def compute_empty_text_score_shift(scored: DataFrame) -> DataFrame:
    """Find providers whose specialty or score would change if nulls were stored as empty strings.

    `scored` must still include the taxonomy slots. Both variants are computed in the same row.
    """
    baseline = scored.withColumns(
        {"code": col("primary_taxonomy_code"), "score": col("data_quality_score")}
    )
    nulls_replaced = replace_nulls_with_empty(baseline).withColumn(
        "primary_taxonomy_code", primary_code()
    )
    variants = struct(
        col("code").alias("primary_taxonomy_code"),
        col("primary_taxonomy_code").alias("code_if_empty"),
        col("score").alias("data_quality_score"),
        col("data_quality_score").alias("score_if_empty"),
    )
    comparison = with_columns_once(
        with_quality_score(nulls_replaced), {"readings": variants}
    )
    return comparison.select("npi", "readings.*").filter(
        "data_quality_score != score_if_empty OR nvl(primary_taxonomy_code, '') != code_if_empty"
    )


def find_slot_issues(providers: DataFrame, taxonomy_codes: DataFrame) -> DataFrame:
    """Return one row per provider and taxonomy slot issue, with the number of affected slots."""
    is_primary = f"{{switch}} = '{PRIMARY_FLAG}'"
    slot_columns = {
        "codes": used_codes(),
        "marked": count_slots(is_primary),
        "marked_empty": count_slots(is_primary + " AND coalesce({code}, '') = ''"),
    }
    consistency_issues = with_columns_once(providers, slot_columns).selectExpr(
        "npi",
        """stack(4,
            'no_primary', if(marked = 0, size(codes), 0),
            'several_primaries', if(marked > 1, marked, 0),
            'primary_without_code', marked_empty,
            'repeated_code', size(codes) - size(array_distinct(codes))
        ) AS (issue, slot_count)""",
    )
    unmatched_code_issues = (
        Lookup.of(taxonomy_codes.select("code"), "code")
        .attach(providers.select("npi", explode(used_codes()).alias("code")), "anti")
        .groupBy("npi")
        .agg(
            lit("unlisted_code").alias("issue"),
            count("*").cast("int").alias("slot_count"),
        )
    )
    return consistency_issues.filter(col("slot_count") > 0).unionByName(
        unmatched_code_issues
    )


def stratified_sample(providers: DataFrame, per_stratum: int) -> DataFrame:
    """Sample deterministically by state and score, with weights that sum to the provider count.

    Selects the providers with the lowest SHA-256 hash of their NPI. Each partition emits only its
    local top N per stratum, so a skewed stratum is not shuffled in full to a single task.
    """
    stratum = struct("state_name", "data_quality_score").alias("stratum")
    candidates = scratch.checkpoint(providers.select("npi", "entity_name", stratum))
    stratum_sizes = candidates.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sample_rank = row_number().over(
        Window.partitionBy("stratum").orderBy(sha2("npi", 256))
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        candidates.withColumn("draw", sample_rank)
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, "stratum")
        .select(
            "npi",
            "entity_name",
            "stratum.*",
            "stratum_size",
            weight.alias("sample_weight"),
        )
    )


def compute_record_age_percentiles(providers: DataFrame, as_of: date) -> DataFrame:
    """Compute percentiles of days since `last_update_date`, by state and entity type.

    Percentiles are approximated with mergeable sketches, with at most 0.05% rank error per group.
    """
    age_days = datediff(lit(as_of), "last_update_date")
    quantiles = percentile_approx(
        age_days, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        providers.dropna(subset="last_update_date")
        .groupBy("state_name", "entity_type")
        .agg(provider_count(), quantiles.alias("ages"))
        .withColumns(
            {name: get("ages", index) for index, name in enumerate(AGE_QUANTILES)}
        )
        .drop("ages")
    )
