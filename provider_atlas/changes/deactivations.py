"""Apply NPI deactivation notices as soft deletes: providers are flagged, never removed."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    isnull,
    lit,
    sha2,
    to_json,
    trim,
)

from provider_atlas import scratch
from provider_atlas.functions.audit import run_timestamp
from provider_atlas.functions.identity import is_npi
from provider_atlas.functions.parsing import parse_us_date
from provider_atlas.operators.chains import resolve_chains
from provider_atlas.operators.constraints import first_violated_rule, split_by_reason
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.schemas import DEACTIVATIONS
from provider_atlas.storage.catalog import KeyedTable
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.threads import run_concurrently

log = logging.getLogger(__name__)


def _parse_deactivation_date() -> Column:
    return parse_us_date(trim("deactivation_date"))


def _rejection_reason() -> Column:
    return first_violated_rule(
        {
            "bad_npi": ~is_npi(trim("npi")),
            "bad_date": _parse_deactivation_date().isNull(),
        }
    )


def valid_notices(notices: DataFrame) -> DataFrame:
    """Return notices with a well-formed NPI and a valid date, trimming NPIs and parsing dates."""
    return notices.filter(_rejection_reason().isNull()).withColumns(
        {
            "npi": trim("npi"),
            "deactivation_date": _parse_deactivation_date(),
            "replacement_npi": trim("replacement_npi"),
        }
    )


def aggregate_notices_by_provider(notices: DataFrame) -> DataFrame:
    """Return the earliest and latest deactivation dates and first received time for each NPI."""
    return (
        valid_notices(notices)
        .groupBy("npi")
        .agg(
            F.min("deactivation_date").alias("earliest_date"),
            F.max("deactivation_date").alias("latest_date"),
            F.min("received_at").alias("first_received"),
        )
    )


def match_notices(
    warehouse: Warehouse, notices: DataFrame, table: KeyedTable
) -> DataFrame:
    """Return rows of `table` with a valid notice, joined to `aggregate_notices_by_provider` output.

    Valid notices are journaled for later merges and rebuilds. Invalid notices and those whose NPI
    is missing from the table are quarantined without duplicates.
    """
    provider_notices = scratch.checkpoint(aggregate_notices_by_provider(notices))

    def match_and_quarantine() -> DataFrame:
        existing = table.matching(provider_notices).withColumn("_held", lit(True))
        joined = scratch.checkpoint(provider_notices.join(existing, "npi", "left"))
        quarantined_count = _quarantine_notices(
            warehouse, notices, unknown=joined.filter(isnull("_held"))
        )
        log.info("Set %d notices aside", quarantined_count)
        return joined.filter("_held").drop("_held")

    journal = warehouse.journal("accepted_notices")
    append_to_journal = partial(
        journal.append_unseen, provider_notices.drop("earliest_date")
    )
    return run_concurrently(warehouse.spark, match_and_quarantine, append_to_journal)[0]


def _quarantine_notices(
    warehouse: Warehouse, notices: DataFrame, unknown: DataFrame
) -> int:
    valid, invalid = split_by_reason(notices, _rejection_reason())
    unknown_npis = Lookup.of(
        unknown.select(col("npi").alias("trimmed_npi")), "trimmed_npi"
    )
    unmatched = unknown_npis.attach(
        valid.withColumn("trimmed_npi", trim("npi")), "semi"
    )
    rejected = invalid.unionByName(
        unmatched.drop("trimmed_npi").withColumn("reason", lit("unknown_npi"))
    )
    notice_json = to_json(
        array([col(name).cast("string") for name in DEACTIVATIONS.names])
    )
    quarantine = warehouse.journal("quarantine/deactivations")
    return quarantine.append_unseen(
        rejected.withColumn("notice_digest", sha2(notice_json, 256))
    )


def mark_deactivated(
    warehouse: Warehouse, notices: DataFrame, run_time: datetime | None = None
) -> int:
    """Soft-delete providers in the clean table, recording each one's latest deactivation date.

    Previously stored dates are also considered, so this is idempotent and order-independent.
    Returns the number of providers updated.
    """
    matched = match_notices(warehouse, notices, warehouse.clean)
    deactivation_date = greatest("deactivation_date", "latest_date")
    changes = (
        matched.filter(~deactivation_date.eqNullSafe(col("deactivation_date")))
        .withColumns({"deactivation_date": deactivation_date, "is_active": lit(False)})
        .withColumn("updated_at", run_timestamp(run_time))
    )
    updated_count = changes.count()
    if updated_count:
        warehouse.clean.upsert(changes)
    log.info("Marked %d providers as deactivated", updated_count)
    return updated_count


def resolve_replacements(notices: DataFrame) -> DataFrame:
    """Resolve each replaced NPI to its final replacement and count the links in the chain.

    Each NPI's link comes from its latest notice with a well-formed replacement NPI.
    """
    replacement_notices = valid_notices(notices).filter(is_npi("replacement_npi"))
    links = first_per_key(
        replacement_notices, ["npi"], [desc("deactivation_date"), "replacement_npi"]
    )
    chains = resolve_chains(links.selectExpr("npi AS node", "replacement_npi AS next"))
    return chains.select(
        col("node").alias("npi"),
        col("next").alias("replacement_npi"),
        col("last").alias("final_npi"),
        col("links").cast("int").alias("link_count"),
        isnull("last").alias("in_loop"),
    )
