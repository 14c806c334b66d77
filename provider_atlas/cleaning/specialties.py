"""Specialty name lookup and extraction of providers' primary and secondary specialties."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from provider_atlas.functions.slots import primary_slot, slot_structs
from provider_atlas.functions.text import is_non_empty
from provider_atlas.operators.lookup import Lookup
from provider_atlas.schemas import SPECIALTY_NAMES

NAME_WIDTH = 100
_TAXONOMY_LEVELS = ["grouping_name", "classification", "specialization"]


def specialty_lookup(
    taxonomy_codes: DataFrame, join_key: str = "primary_taxonomy_code"
) -> Lookup:
    """Build a lookup of the three taxonomy level names for each code, keyed by `join_key`."""
    name_cols = [
        substring(level, 1, NAME_WIDTH).alias(name)
        for level, name in zip(_TAXONOMY_LEVELS, SPECIALTY_NAMES, strict=True)
    ]
    return Lookup.of(
        taxonomy_codes.select(col("code").alias(join_key), *name_cols), join_key
    )


def explode_slots(providers: DataFrame, taxonomy_codes: DataFrame) -> DataFrame:
    """Return one row per provider and non-empty slot, with specialty names and a primary flag."""
    slots = (
        providers.select(
            "npi", primary_slot().alias("primary_slot"), slot_structs().alias("slots")
        )
        .select("npi", "primary_slot", inline("slots"))
        .filter(is_non_empty("taxonomy_code"))
        .withColumn("is_primary", col("slot").eqNullSafe(col("primary_slot")))
    )
    return (
        specialty_lookup(taxonomy_codes, "taxonomy_code")
        .attach(slots)
        .select(
            "npi",
            "slot",
            "taxonomy_code",
            "primary_switch",
            "is_primary",
            *SPECIALTY_NAMES
        )
    )
