"""Change history derived from the update files. `providers` and `updates` are cleaned rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from provider_atlas import scratch
from provider_atlas.changes.versions import (
    latest_version_order,
    get_versions_per_file,
    get_version_transitions,
)
from provider_atlas.functions.text import null_if_empty
from provider_atlas.operators.lookup import filter_by_keys
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.schemas import CLEAN_WIDTHS, EXPORT_COLUMNS

TRACKED_COLUMNS = [
    "entity_name",
    "provider_location_address_1",
    "provider_postal_code_clean",
    "county_fips",
    "primary_taxonomy_code",
]
COMPARED_FIELDS = ["entity_type_code", *CLEAN_WIDTHS, "primary_taxonomy_code"]


def provider_history(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each provider's tracked columns.

    `valid_from` is null for the version from the full snapshot; `valid_to` is exclusive and null
    for the current version.
    """
    version_window = Window.partitionBy("npi").orderBy("file_date")
    tracked_values = struct(*TRACKED_COLUMNS)
    valid_to = lead("file_date").over(version_window)
    return (
        get_versions_per_file(providers, updates, TRACKED_COLUMNS)
        .withColumn(
            "opens_period",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(version_window)),
        )
        .filter("opens_period")
        .select(
            "npi",
            row_number().over(version_window).alias("version_number"),
            *TRACKED_COLUMNS,
            col("file_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def count_field_changes(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count filled, cleared and altered values per update file and field."""
    values = array(
        [null_if_empty(col(name).cast("string")) for name in COMPARED_FIELDS]
    )
    before = col("previous")
    after = col("current")
    return (
        get_version_transitions(providers, updates, values)
        .filter(before != after)
        .withColumn("field_name", lit(COMPARED_FIELDS))
        .select("file_date", inline(arrays_zip("field_name", "previous", "current")))
        .filter(~before.eqNullSafe(after))
        .groupBy("file_date", "field_name")
        .agg(
            count_if(before.isNull()).alias("filled_count"),
            count_if(after.isNull()).alias("cleared_count"),
            count_if(before != after).alias("altered_count"),
        )
    )


def count_county_moves(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count provider moves between each pair of counties, skipping versions with no county."""
    has_county = isnotnull("county_fips")
    transitions = get_version_transitions(
        providers.filter(has_county), updates.filter(has_county), col("county_fips")
    )
    return (
        transitions.filter(col("previous") != col("current"))
        .withColumnsRenamed(
            {"previous": "from_county_fips", "current": "to_county_fips"}
        )
        .groupBy("from_county_fips", "to_county_fips")
        .agg(
            count("*").alias("move_count"),
            count_distinct("npi").alias("provider_count"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
    )


def get_changed_export_rows(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return export rows added or changed by the updates, with the changed column names."""
    new_rows = scratch.checkpoint(
        first_per_key(updates, ["npi"], latest_version_order()).select(EXPORT_COLUMNS)
    )
    old_rows = filter_by_keys(providers, new_rows, "npi").select(
        "npi", struct(EXPORT_COLUMNS).alias("old")
    )
    changed_columns = concat_ws(
        ",",
        *[
            expr(f"if({name} <=> old.{name}, NULL, '{name}')")
            for name in EXPORT_COLUMNS
        ],
    )
    is_new = isnull("old")
    return (
        new_rows.join(old_rows, "npi", "left")
        .filter(is_new | (changed_columns != ""))
        .select(
            *EXPORT_COLUMNS,
            when(is_new, "added").otherwise("changed").alias("change_type"),
            when(~is_new, changed_columns).alias("changed_columns"),
        )
    )
