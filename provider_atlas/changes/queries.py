"""Provider update and deactivation queries that run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from provider_atlas import scratch
from provider_atlas.changes import (
    active_supply,
    deactivations,
    history,
    merge,
    versions,
)
from provider_atlas.cleaning.registry import Registry
from provider_atlas.schemas import (
    AUDIT_COLUMNS,
    CLEAN_COLUMNS,
    STATUS_COLUMNS,
    VERSION_COLUMNS,
)
from provider_atlas.storage.csv_export import publish_csv
from provider_atlas.storage.warehouse import Warehouse


def resolve_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of replaced NPIs to its final replacement."""
    return deactivations.resolve_replacements(
        Registry.at(spark, data_dir).deactivations
    )


def export_changes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the export rows added or changed by the updates as CSV, and return them."""
    registry = Registry.at(spark, data_dir)
    updates = registry.clean(registry.provider_updates)
    changed_df = scratch.checkpoint(
        history.get_changed_export_rows(registry.clean(), updates)
    )
    publish_csv(changed_df, path or scratch.new_path(spark, "export"))
    return changed_df


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each provider's name, location and specialty."""
    registry = Registry.at(spark, data_dir)
    updates = registry.scored(registry.provider_updates)
    table = Warehouse.temporary(spark).table("provider_history")
    table.replace(history.provider_history(registry.scored(), updates))
    return table.read()


def update_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values filled, cleared or altered per field in each weekly file."""
    registry = Registry.at(spark, data_dir)
    updates = registry.standardized(registry.provider_updates)
    return history.count_field_changes(registry.standardized(), updates)


def county_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider moves by origin and destination county across the weekly updates."""
    registry = Registry.at(spark, data_dir)
    return history.count_county_moves(
        registry.scored(), registry.scored(registry.provider_updates)
    )


def active_providers_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and deactivated providers per county after all updates and deactivations."""
    registry = Registry.at(spark, data_dir)
    return active_supply.active_providers_per_county(
        registry.clean(),
        registry.clean(registry.provider_updates),
        registry.deactivations,
    )


def weekly_county_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active providers per county as of each weekly file date."""
    registry = Registry.at(spark, data_dir)
    periods = active_supply.build_active_periods(
        registry.scored(),
        registry.scored(registry.provider_updates),
        registry.deactivations,
    )
    return active_supply.compute_supply_on_dates(
        periods, registry.provider_updates.select("file_date")
    )


def county_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations, moves and deactivations per county since the full file."""
    registry = Registry.at(spark, data_dir)
    return active_supply.county_turnover(
        registry.scored(),
        registry.scored(registry.provider_updates),
        registry.deactivations,
    )
