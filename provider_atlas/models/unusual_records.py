"""Anomaly scoring for records whose values are individually valid but rare in combination.

A value's surprise score is the smoothed log2 ratio of the mode's count to its own count within
the same context. The mode scores 0, and contexts with few records cannot produce high scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    format_string,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    transform,
    when,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.cleaning.specialties import explode_slots
from provider_atlas.functions.identity import credential_key
from provider_atlas.functions.text import is_non_empty, match_key
from provider_atlas.operators.lookup import Lookup

ASPECTS = ["credential", "specialties", "location", "updates"]


def _observation(aspect: str, context: list, value: Column) -> Column:
    return struct(
        lit(aspect).alias("aspect"),
        concat(*context).alias("context"),
        value.alias("value"),
    )


def _observations(
    providers: DataFrame, updates: DataFrame, taxonomy_codes: DataFrame
) -> DataFrame:
    """Build the (aspect, context, value) triples to score for each provider."""
    secondary_groupings = (
        explode_slots(providers, taxonomy_codes)
        .filter("NOT is_primary")
        .groupBy("npi")
        .agg(collect_set("taxonomy_grouping").alias("other_groupings"))
    )
    update_activity = (
        updates.select("npi", "update_id", ZIP)
        .distinct()
        .groupBy("npi")
        .agg(format_string("%d updates at %d ZIPs", count("*"), count_distinct(ZIP)))
        .toDF("npi", "activity")
    )
    base_features = array(
        _observation("credential", ["taxonomy_grouping"], credential_key()),
        _observation(
            "credential", [lit("type in "), "taxonomy_grouping"], col("entity_type")
        ),
        _observation(
            "location", [lit("state in "), "state_name"], match_key("provider_state")
        ),
        _observation("location", [lit("city in "), ZIP], match_key("provider_city")),
        _observation(
            "updates", ["entity_type"], coalesce("activity", lit("no updates"))
        ),
    )
    specialty_features = transform(
        coalesce("other_groupings", array()),
        lambda grouping: _observation("specialties", ["taxonomy_grouping"], grouping),
    )
    return (
        providers.join(secondary_groupings, "npi", "left")
        .join(update_activity, "npi", "left")
        .select(
            "npi",
            "data_quality_score",
            concat(base_features, specialty_features).alias("observations"),
        )
    )


def score_anomalies(
    providers: DataFrame, updates: DataFrame, taxonomy_codes: DataFrame
) -> DataFrame:
    """Return each cleaned provider's surprise score per aspect, total and most anomalous value.

    The aspects are credential and entity type given the grouping, secondary groupings given the
    primary one, reported state and city given the ZIP, and the number of updates and distinct ZIPs.
    `updates` must contain standardized update records.
    """
    observations = scratch.checkpoint(
        _observations(providers, updates, taxonomy_codes)
    ).select("npi", "data_quality_score", inline("observations"))
    keys = ["aspect", "context"]
    valid_observations = observations.filter(
        isnotnull("context") & is_non_empty("value")
    )
    counts = scratch.checkpoint(valid_observations.groupBy(*keys, "value").count())
    mode_counts = Lookup.of(
        counts.groupBy(keys).agg(F.max("count").alias("usual")), *keys
    )
    surprise = log2((col("usual") + 1) / (col("count") + 1)).alias("bits")
    value_scores = (
        mode_counts.attach(counts)
        .filter("count < usual")
        .select(*keys, "value", surprise)
    )

    def max_surprise(aspect: str) -> Column:
        aspect_max = F.max(when(col("aspect") == aspect, col("bits")))
        return coalesce(aspect_max, lit(0.0)).alias(f"{aspect}_surprise")

    score_cols = [f"{aspect}_surprise" for aspect in ASPECTS]
    top_anomaly = F.max(when(isnotnull("bits"), struct("bits", "aspect", "value")))
    return (
        Lookup.of(value_scores, *keys, "value")
        .attach(observations)
        .groupBy("npi", "data_quality_score")
        .agg(*map(max_surprise, ASPECTS), top_anomaly.alias("standout"))
        .select(
            "npi",
            "data_quality_score",
            sum(map(col, score_cols)).alias("unusual_score"),
            *score_cols,
            col("standout.aspect").alias("most_unusual_aspect"),
            col("standout.value").alias("most_unusual_value"),
        )
    )
