"""Provider supply by county after applying updates and deactivations.

`providers` and `updates` are cleaned rows; `notices` are raw.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
)

from provider_atlas import scratch
from provider_atlas.changes.deactivations import aggregate_notices_by_provider
from provider_atlas.changes.versions import VERSION, get_versions_per_file


def _get_first_and_latest_versions(
    providers: DataFrame, updates: DataFrame, notices: DataFrame, columns: list[str]
) -> DataFrame:
    """Return each provider's `first` and `newest` values of `columns`, `is_new` and `is_active`."""
    versions = updates.select("npi", *VERSION, *columns).unionByName(
        providers.select("npi", *columns), allowMissingColumns=True
    )
    version = struct(*VERSION, *columns)
    return (
        versions.groupBy("npi")
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("newest"),
            every(isnotnull("file_date")).alias("is_new"),
        )
        .join(aggregate_notices_by_provider(notices), "npi", "left")
        .withColumn("is_active", isnull("latest_date"))
    )


def active_providers_per_county(
    providers: DataFrame, updates: DataFrame, notices: DataFrame
) -> DataFrame:
    """Count active, deactivated and new providers by county, entity type and taxonomy grouping."""
    group_columns = ["county_fips", "entity_type", "taxonomy_grouping"]
    is_active = col("is_active")
    return (
        _get_first_and_latest_versions(providers, updates, notices, group_columns)
        .groupBy([col("newest")[name].alias(name) for name in group_columns])
        .agg(
            count_if(is_active).alias("active_count"),
            count_if(~is_active).alias("deactivated_count"),
            count_if(is_active & col("is_new")).alias("new_active_count"),
        )
    )


def county_turnover(
    providers: DataFrame, updates: DataFrame, notices: DataFrame
) -> DataFrame:
    """Reconcile each county's provider count in the full snapshot with its current active count.

    `closing_count = opening_count + registered + moved_in - moved_out - deactivated`.
    Deactivations count toward the provider's latest county. Null counties are grouped in one row.
    """
    opening_and_closing = _get_first_and_latest_versions(
        providers, updates, notices, ["county_fips"]
    ).selectExpr(
        "is_new",
        "is_active",
        "NOT is_new AND first.county_fips IS DISTINCT FROM newest.county_fips AS moved",
        "stack(2, first.county_fips, false, newest.county_fips, true) AS (county_fips, at_close)",
    )
    metric_conditions = {
        "opening_count": "NOT at_close AND NOT is_new",
        "registered": "at_close AND is_new",
        "moved_in": "at_close AND moved",
        "moved_out": "NOT at_close AND moved",
        "deactivated": "at_close AND NOT is_active",
        "closing_count": "at_close AND is_active",
    }
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in metric_conditions.items()
    ]
    return opening_and_closing.groupBy("county_fips").agg(*counts)


def build_active_periods(
    providers: DataFrame, updates: DataFrame, notices: DataFrame
) -> DataFrame:
    """Build the date range during which each provider version was active in a county.

    `since` is null for the full snapshot. `until` is exclusive and null for open-ended periods.
    """
    next_file_date = lead("file_date").over(
        Window.partitionBy("npi").orderBy("file_date")
    )
    return (
        get_versions_per_file(providers, updates, ["county_fips"])
        .withColumn("next_file", next_file_date)
        .join(aggregate_notices_by_provider(notices), "npi", "left")
        .select(
            "npi",
            "county_fips",
            col("file_date").alias("since"),
            least("next_file", "earliest_date").alias("until"),
        )
        .filter("county_fips IS NOT NULL AND (since < until) IS NOT FALSE")
    )


def compute_supply_on_dates(active_periods: DataFrame, dates: DataFrame) -> DataFrame:
    """Count active providers per county and date, with the net change from the previous date.

    Each period emits +1 at its start and -1 at its end. A running sum of these deltas gives the
    counts without cross joining providers and dates. `dates` is expected to be small.
    """
    deltas = scratch.checkpoint(
        active_periods.selectExpr(
            "county_fips", "stack(2, since, 1, until, -1) AS (as_of_date, step)"
        )
        .filter("step = 1 OR as_of_date IS NOT NULL")
        .groupBy("county_fips", "as_of_date")
        .agg(F.sum("step").alias("step"))
    )
    report_dates = dates.toDF("day").distinct().agg(collect_list("day")).scalar()
    date_spine = (
        deltas.select("county_fips")
        .distinct()
        .withColumn("as_of_date", explode(report_dates))
    )
    county_window = Window.partitionBy("county_fips")
    date_window = county_window.orderBy("as_of_date")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("active_count", coalesce(F.sum("step").over(date_window), lit(0)))
        .filter(isnull("step"))
        .withColumn(
            "net_change", col("active_count") - lag("active_count").over(date_window)
        )
        .withColumn("peak", F.max("active_count").over(county_window))
        .filter(col("peak") > 0)
        .select("as_of_date", "county_fips", "active_count", "net_change")
    )
