"""Audit timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from provider_atlas.schemas import AUDIT_COLUMNS, TIMESTAMP_TYPE


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return the run time in UTC (default: now) as a literal, so task retries are deterministic."""
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    return lit(run_time.isoformat()).cast(TIMESTAMP_TYPE)


def audit_timestamps(run_time: datetime | None = None) -> dict[str, Column]:
    """Return the `created_at` and `updated_at` columns for rows written by a run."""
    return dict.fromkeys(AUDIT_COLUMNS, run_timestamp(run_time))
