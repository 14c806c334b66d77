"""Merge update records into the warehouse's clean table."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from provider_atlas import schemas, scratch
from provider_atlas.changes import kept
from provider_atlas.changes.versions import VERSION, is_newer_than, get_latest_updates
from provider_atlas.cleaning import validation
from provider_atlas.cleaning.registry import Registry
from provider_atlas.functions.audit import run_timestamp
from provider_atlas.plans.loads import RowCounts
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.threads import run_concurrently

log = logging.getLogger(__name__)


def merge_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    registry: Registry | None = None,
    run_time: datetime | None = None,
) -> RowCounts:
    """Upsert valid update records into the clean table and quarantine invalid ones.

    Stored rows are versioned, so the merge is idempotent and files may arrive out of order.
    Uses the staged lookup tables unless a `registry` is given. The latest accepted records are
    journaled before the table is modified so that a rebuild can replay them.
    """
    registry = registry or Registry.staged_in(warehouse)
    latest_updates = scratch.checkpoint(
        get_latest_updates(updates.select(kept.RECORD_COLUMNS))
    )
    rejected = validation.get_rejected_records(updates)
    (changes, written_count), rejected_count, _ = run_concurrently(
        warehouse.spark,
        lambda: _build_upsert_rows(warehouse, registry.clean(latest_updates), run_time),
        lambda: warehouse.journal("quarantine/provider_updates").append_unseen(
            rejected
        ),
        lambda: warehouse.journal("accepted_updates").append_unseen(latest_updates),
    )
    if written_count:
        warehouse.clean.upsert(changes)
    log.info(
        "Merged %d providers into the clean table and quarantined %d lines",
        written_count,
        rejected_count,
    )
    return RowCounts(written_count, rejected_count)


def _build_upsert_rows(
    warehouse: Warehouse, cleaned_updates: DataFrame, run_time: datetime | None
) -> tuple[DataFrame, int]:
    """Return the new rows and newer versions to upsert into the clean table, and their count.

    An update overwrites every value, even with null, but preserves `created_at`. Each row's
    deactivation status reflects its notices, including any that arrived before the provider record.
    """
    incoming = scratch.checkpoint(
        cleaned_updates.select(*schemas.CLEAN_COLUMNS, *VERSION)
    )
    existing = warehouse.clean.matching(
        incoming, "npi", "created_at", *schemas.VERSION_COLUMNS
    )
    now = run_timestamp(run_time)
    upsert_rows = (
        incoming.join(existing, "npi", "left")
        .filter(is_newer_than(*schemas.VERSION_COLUMNS))
        .withColumns(
            {
                "source_file_date": col("file_date"),
                "source_update_id": col("update_id"),
                "created_at": coalesce("created_at", now),
                "updated_at": now,
            }
        )
    )
    return scratch.materialize_with_count(
        scratch.checkpoint, kept.with_kept_marks(warehouse, upsert_rows, incoming)
    )


def merge_outcome(run_time: datetime) -> Column:
    """Classify each row as `inserted`, `updated` or `kept` by the merge that ran at `run_time`."""
    now = run_timestamp(run_time)
    return (
        when(col("created_at") == now, "inserted")
        .when(col("updated_at") == now, "updated")
        .otherwise("kept")
    )
