"""Validation rules that raw records must pass to be loaded into the clean table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from provider_atlas.functions.identity import is_npi
from provider_atlas.functions.text import matches
from provider_atlas.operators.constraints import (
    first_violated_rule,
    require_no_violations,
)

# Rejection reasons that indicate a corrupt source file rather than a deactivated or mistyped record.
FATAL_REASONS = ["npi_too_long", "entity_code_out_of_range"]


def is_accepted() -> Column:
    """Check whether a raw record has a well-formed NPI and an entity code of 1 or 2."""
    return is_npi("npi") & matches("entity_type_code", " *0*[12] *")


def rejection_reason() -> Column:
    """Return the rejection reason for a raw record, or null if it is accepted."""
    return first_violated_rule(
        {
            "npi_too_long": length("npi") > 10,
            "bad_npi": ~is_npi("npi"),
            "bad_entity_code": ~matches("entity_type_code", " *[0-9]+ *"),
            "entity_code_out_of_range": ~is_accepted(),
        }
    )


def entity_code() -> Column:
    """Cast the entity code of an accepted record to an integer."""
    return col("entity_type_code").try_cast("int")


def validate_records(records: DataFrame) -> DataFrame:
    """Return each record's `accepted` flag, rejection reason and, if accepted, entity code."""
    return records.select(
        "npi",
        is_accepted().alias("accepted"),
        rejection_reason().alias("reason"),
        when(is_accepted(), entity_code()).alias("entity_type_code"),
    )


def get_rejected_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return rejected records with all columns plus `reason`. If `strict`, raise on fatal reasons."""
    rejected_df = records.filter(~is_accepted()).withColumn(
        "reason", rejection_reason()
    )
    if strict:
        fatal_df = rejected_df.filter(col("reason").isin(FATAL_REASONS))
        require_no_violations(
            fatal_df.select("npi", "entity_type_code", "reason"),
            "Strict validation failed",
        )
    return rejected_df
