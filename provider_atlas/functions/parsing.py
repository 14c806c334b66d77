"""Strict number and date parsers. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

from provider_atlas.functions.text import as_column, matches, quote_identifier
from provider_atlas.schemas import RATIO_TYPE

_NUMBER_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(column: Column | str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return when(matches(column, "[+-]?[0-9]+"), as_column(column).try_cast("int"))


def parse_ratio(column: str) -> Column:
    """Parse a crosswalk ratio in plain or scientific notation as a decimal with scale 10.

    The magnitude is checked first because an extreme exponent makes the decimal cast fail or
    run very slowly. Values that are already decimals are returned unchanged.
    """
    trimmed = f"trim(string({quote_identifier(column)}))"
    ratio_type = RATIO_TYPE.simpleString()
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    return expr(f"""CASE WHEN {trimmed} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
                 WHEN {magnitude} < 1e-12 THEN CAST(0 AS {ratio_type})
                 WHEN {magnitude} < 1e6 THEN try_cast({trimmed} AS {ratio_type}) END""")


def parse_us_date(column: Column | str) -> Column:
    """Parse a valid calendar date in strict MM/DD/YYYY format. Year 0000 is rejected."""
    column = as_column(column)
    iso_date = concat_ws(
        "-", column.substr(7, 4), column.substr(1, 2), column.substr(4, 2)
    )
    return when(
        matches(column, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), iso_date.try_cast("date")
    )
