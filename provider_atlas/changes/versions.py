"""Provider record versioning: the row in the full file, followed by its valid updates.

Updates are ordered by file date, then by line number, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, struct

from provider_atlas import scratch
from provider_atlas.cleaning.validation import is_accepted
from provider_atlas.operators.lookup import filter_by_keys
from provider_atlas.operators.ordering import (
    first_per_key,
    quantile_cuts,
    with_previous,
)

VERSION = ["file_date", "update_id"]


def latest_version_order() -> list[Column]:
    """Return the newest-first sort order. Full-file rows have a null version and sort last."""
    return [desc_nulls_last(column) for column in VERSION]


def is_newer_than(date_col: str, id_col: str) -> Column:
    """Check whether a row's version is newer than the one in the given columns. Null is oldest."""
    other_version = struct(
        col(date_col).alias("file_date"), col(id_col).alias("update_id")
    )
    return struct(*VERSION) > other_version


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid record for each provider from the raw updates."""
    return first_per_key(updates.filter(is_accepted()), ["npi"], latest_version_order())


def latest_files(updates: DataFrame, num_files: int) -> DataFrame:
    """Return the rows of the `num_files` most recent update files."""
    dates = (
        updates.select("file_date")
        .distinct()
        .orderBy(desc("file_date"))
        .take(num_files)
    )
    return updates.filter(col("file_date").isin([row.file_date for row in dates]))


def get_versions_per_file(
    providers: DataFrame, updates: DataFrame, columns: list[str]
) -> DataFrame:
    """Return `columns` from each provider's full-file row and its latest row per update file.

    Both inputs must be cleaned. The result has at most one row per provider and file, so window
    partitions stay small even for frequently updated providers.
    """
    latest_df = first_per_key(updates, ["npi", "file_date"], latest_version_order())
    return latest_df.select("npi", "file_date", *columns).unionByName(
        providers.select("npi", *columns), allowMissingColumns=True
    )


def get_version_transitions(
    providers: DataFrame, updates: DataFrame, value: Column
) -> DataFrame:
    """Return each update's `current` value with the `previous` value from the preceding version.

    Both inputs must be cleaned, and `value` must be non-null. First versions are excluded.
    """
    current = value.alias("current")
    update_values = scratch.checkpoint(
        updates.select("npi", *VERSION, current).distinct()
    )
    baseline_df = filter_by_keys(
        providers, update_values.select("npi").distinct(), "npi"
    )
    versions = update_values.unionByName(
        baseline_df.select("npi", current), allowMissingColumns=True
    )
    boundaries = quantile_cuts(update_values, "update_id")
    return with_previous(versions, "current", "npi", *VERSION, boundaries).dropna(
        subset="previous"
    )
