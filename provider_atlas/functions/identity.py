"""Column expressions for provider identity: NPI, entity type and display name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lpad,
    replace,
    trim,
    when,
)

from provider_atlas.functions.text import as_column, match_key, matches, null_if_empty

INDIVIDUAL = 1
ORGANIZATION = 2

# Entity type labels for the clean table and for public reports.
TABLE_LABELS = {INDIVIDUAL: "Individual", ORGANIZATION: "Organization"}
REPORT_LABELS = {INDIVIDUAL: "Provider", ORGANIZATION: "Facility"}

# The columns that make up an individual's name, in display order.
NAME_PARTS = [
    "provider_name_prefix",
    "provider_first_name",
    "provider_middle_name",
    "provider_last_name",
    "provider_name_suffix",
    "provider_credential",
]
UNNAMED_ORGANIZATION = "Unknown Organization"
NAME_WIDTH = 200


def is_npi(column: Column | str) -> Column:
    """Check whether the value is exactly ten ASCII digits. The check digit is not validated."""
    return matches(column, "[0-9]{10}")


def npi_from_number(column: Column | str) -> Column:
    """Convert a numeric NPI to a zero-padded string. Numbers are cheaper to aggregate and shuffle."""
    return lpad(as_column(column).cast("string"), 10, "0")


def credential_key() -> Column:
    """Normalize credentials to uppercase words without periods, so that `M.D.` matches `md`."""
    return match_key(replace("provider_credential", lit(".")))


def is_individual() -> Column:
    """Check whether a standardized row describes an individual."""
    return col("entity_type_code") == INDIVIDUAL


def is_organization() -> Column:
    """Check whether a standardized row describes an organization."""
    return col("entity_type_code") == ORGANIZATION


def entity_label_sql(labels: dict[int, str]) -> str:
    """Return a CASE expression that labels `entity_type_code`, as a SQL string for reuse in views."""
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in labels.items())
    return f"CASE entity_type_code {cases} ELSE 'Unknown' END"


def display_name() -> Column:
    """Return an individual's full name with title and credential, or an organization's legal name."""
    full_name = trim(concat_ws(" ", *map(null_if_empty, NAME_PARTS)))
    org_name = coalesce(
        null_if_empty("provider_organization_name"), lit(UNNAMED_ORGANIZATION)
    )
    return when(is_individual(), full_name).otherwise(org_name).substr(1, NAME_WIDTH)
