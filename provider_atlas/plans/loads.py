"""Load source files into their staging tables.

Rows that fail column validation are quarantined. A missing column or a key violation fails the
load. A failed load or an empty source leaves the table unchanged.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from provider_atlas import scratch
from provider_atlas.cleaning.registry import Registry
from provider_atlas.cleaning.staging import (
    LAYOUTS,
    refusal_reason,
    split_for_staging,
    with_exact_ratios,
)
from provider_atlas.cleaning.standardize import replace_nulls_with_empty
from provider_atlas.functions.audit import audit_timestamps
from provider_atlas.operators.constraints import (
    find_key_violations,
    require_no_violations,
    split_by_reason,
)
from provider_atlas.operators.ordering import with_row_position
from provider_atlas.operators.partitioning import repartition_small_input
from provider_atlas.schemas import header_mapping
from provider_atlas.sources import census, delivered
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.threads import run_concurrently

log = logging.getLogger(__name__)

CENSUS_QUARANTINES = ["census_responses", "staged_county_population"]


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a pipeline step. `capped` is true if a row limit truncated the input."""

    rows_written: int = 0
    rows_rejected: int = 0
    capped: bool = False


def load_providers(
    warehouse: Warehouse,
    path: str,
    run_time: datetime | None = None,
    max_rows: int | None = None,
    empty_for_null: bool = False,
    file_date: date | None = None,
) -> RowCounts:
    """Overwrite the staged providers from the full registry file (Parquet unless named `.csv`).

    `max_rows` limits the load to the smallest NPIs for a deterministic trial run. `empty_for_null`
    stores null strings as empty strings for consumers that expect them. If `file_date` is set,
    the file supersedes weekly updates up to that date in every later rebuild.
    """
    read = delivered.read_large_csv if path.endswith(".csv") else delivered.read_parquet
    records = read(warehouse.spark, path, header_mapping(LAYOUTS["providers"]))
    if records.isEmpty():
        return RowCounts()
    key_violations = find_key_violations(records, "npi")
    if empty_for_null:
        records = replace_nulls_with_empty(records)
    validated_df = repartition_small_input(records, "npi").withColumn(
        "reason", refusal_reason("providers")
    )
    cutoff = None if max_rows is None else _find_cutoff_npi(validated_df, max_rows)
    if cutoff is not None:
        log.warning("The cap of %d rows cut the provider load short", max_rows)
        validated_df = validated_df.filter(isnotnull("reason") | (col("npi") < cutoff))
    output_df = validated_df.withColumns(audit_timestamps(run_time))
    tag = file_date and file_date.isoformat()
    table = warehouse.providers
    quarantine = warehouse.quarantine("staged_providers")
    (table_draft, quarantine_draft), _ = run_concurrently(
        warehouse.spark,
        lambda: table.draft_split(output_df, quarantine, tag),
        lambda: require_no_violations(
            key_violations, "The registry file has null or repeated npis"
        ),
    )
    counts = RowCounts(
        table.publish(table_draft),
        quarantine.publish(quarantine_draft),
        cutoff is not None,
    )
    log.info("Loaded the registry file: %s", counts)
    return counts


def _find_cutoff_npi(records: DataFrame, max_rows: int) -> str | None:
    """Return the first valid NPI past `max_rows`, if any, without shuffling the wide rows."""
    if max_rows < 0:
        raise ValueError("A row cap cannot be negative")
    numbered = with_row_position(
        records.filter("reason IS NULL").select("npi"), ["npi"]
    )
    return numbered.filter(col("row_position") > max_rows).agg(F.min("npi")).first()[0]


def load_taxonomy(
    warehouse: Warehouse, path: str, run_time: datetime | None = None
) -> RowCounts:
    """Overwrite the staged taxonomy codes from a CSV file. A duplicate code fails the load."""
    return _load_lookup(warehouse, "taxonomy_codes", path, run_time, key="code")


def load_crosswalk(
    warehouse: Warehouse, path: str, run_time: datetime | None = None
) -> RowCounts:
    """Overwrite the staged ZIP-to-county crosswalk from a CSV file, with exact decimal ratios."""
    return _load_lookup(warehouse, "zip_county", path, run_time)


def load_county_names(
    warehouse: Warehouse, path: str, run_time: datetime | None = None
) -> RowCounts:
    """Overwrite the staged county and state names from a CSV file."""
    return _load_lookup(warehouse, "county_names", path, run_time)


def _load_lookup(
    warehouse: Warehouse,
    source: str,
    path: str,
    run_time: datetime | None,
    key: str | None = None,
) -> RowCounts:
    df = delivered.read_csv(warehouse.spark, path, header_mapping(LAYOUTS[source]))
    df, row_count = scratch.materialize_with_count(scratch.checkpoint, df)
    if not row_count:
        return RowCounts()
    if key:
        require_no_violations(
            find_key_violations(df.dropna(subset=key), key),
            f"{source} has a repeated {key}",
        )
    return _stage(warehouse, source, *split_for_staging(source, df), run_time)


def load_census(
    warehouse: Warehouse,
    path: str,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> RowCounts:
    """Append the rows of landed census responses to the population table.

    Invalid responses and rejected rows are quarantined under `run_id`, preserving earlier runs.
    The append is idempotent per `run_id`; without one, every call appends.
    """
    run_id = run_id or uuid.uuid4().hex
    responses = census.read_responses(warehouse.spark, path)
    parsed = scratch.checkpoint(census.parse_responses(responses))
    valid_df, rejected_df = split_by_reason(
        scratch.checkpoint(census.extract_data_rows(parsed)), col("reason")
    )
    response_quarantine, row_quarantine = (
        warehouse.quarantine(f"{name}/{run_id}") for name in CENSUS_QUARANTINES
    )
    response_draft, row_draft = run_concurrently(
        warehouse.spark,
        lambda: response_quarantine.draft(census.skipped_responses(parsed)),
        lambda: row_quarantine.draft(
            rejected_df.select("payload_id", "header", "cells", "reason")
        ),
    )
    written = warehouse.county_population.append(
        valid_df.withColumns(audit_timestamps(run_time)), run_id
    )
    skipped = response_quarantine.publish(response_draft)
    rejected = row_quarantine.publish(row_draft)
    log.info(
        "Appended %d census rows, dropped %d, skipped %d bodies",
        written,
        rejected,
        skipped,
    )
    return RowCounts(written, rejected)


def import_staged_tables(warehouse: Warehouse, registry: Registry) -> None:
    """Overwrite the five staging tables with externally staged data, without rejecting any rows."""
    warehouse.providers.replace(repartition_small_input(registry.providers, "npi"))
    warehouse.taxonomy_codes.replace(registry.taxonomy_codes)
    warehouse.zip_county.replace(with_exact_ratios(registry.zip_county))
    warehouse.county_names.replace(registry.county_names)
    warehouse.county_population.replace(registry.county_population)


def _stage(
    warehouse: Warehouse,
    source: str,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    run_time: datetime | None,
) -> RowCounts:
    """Write the table and its quarantine, and publish both unless either write fails."""
    table_name = f"staged_{source}"
    table = warehouse.declared(table_name)
    quarantine = warehouse.quarantine(table_name)
    table_draft, quarantine_draft = run_concurrently(
        warehouse.spark,
        lambda: table.draft(valid_df.withColumns(audit_timestamps(run_time))),
        lambda: quarantine.draft(rejected_df),
    )
    written = table.publish(table_draft)
    rejected = quarantine.publish(quarantine_draft)
    log.info("Loaded %d rows into %s and quarantined %d", written, table_name, rejected)
    return RowCounts(written, rejected)
