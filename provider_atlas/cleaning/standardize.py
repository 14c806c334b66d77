"""Row-level standardization of provider records, with no lookups required."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from provider_atlas.cleaning.validation import entity_code, is_accepted
from provider_atlas.functions.identity import (
    TABLE_LABELS,
    display_name,
    entity_label_sql,
)
from provider_atlas.functions.places import five_digit_zip
from provider_atlas.functions.slots import primary_code
from provider_atlas.schemas import CLEAN_WIDTHS, REGISTRY_COLUMNS


def standardize(records: DataFrame) -> DataFrame:
    """Keep valid records, trim and truncate them, and add type, name, ZIP and primary specialty.

    Other columns pass through, so updates keep their `file_date` and `update_id`.
    """
    truncated_cols = {
        name: expr(f"left(trim({name}), {width})")
        for name, width in CLEAN_WIDTHS.items()
    }
    derived_cols = {
        "entity_type": expr(entity_label_sql(TABLE_LABELS)),
        "entity_name": display_name(),
        "provider_postal_code_clean": five_digit_zip("provider_postal_code"),
        "primary_taxonomy_code": primary_code(),
        "primary_taxonomy_switch": lit(None).cast("string"),
    }
    valid_df = records.filter(is_accepted())
    return valid_df.withColumns(
        {"entity_type_code": entity_code(), **truncated_cols}
    ).withColumns(derived_cols)


def replace_nulls_with_empty(records: DataFrame) -> DataFrame:
    """Replace nulls in registry columns with empty strings, as a loader that conflates them would."""
    return records.fillna("", subset=REGISTRY_COLUMNS)
