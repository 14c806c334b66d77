"""Provider location expressions: ZIP code, county code, practice site and phone number."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    lpad,
    regexp_replace,
    right,
    struct,
    when,
)

from provider_atlas.functions.text import as_column, match_key, matches


def five_digit_zip(postal_code: Column | str) -> Column:
    """Return the first five characters of a trimmed postal code if they are digits, else null."""
    postal_code = as_column(postal_code)
    return when(postal_code.rlike(r"\A[0-9]{5}"), postal_code.substr(1, 5))


def restore_zip_leading_zeros(postal_code: Column | str) -> Column:
    """Recover the ZIP from a ZIP or ZIP+4 missing one or two leading zeros, else return null."""
    return (
        when(matches(postal_code, "[0-9]{3,4}"), lpad(postal_code, 5, "0"))
        .when(matches(postal_code, "[0-9]{7,8}"), lpad(postal_code, 9, "0"))
        .substr(1, 5)
    )


def county_census_key(county_code: Column | str) -> Column:
    """Split a five-digit county code into the state and county FIPS codes used in census data."""
    return struct(
        left(county_code, lit(2)).alias("state_fips"),
        right(county_code, lit(3)).alias("county_fips"),
    )


def address_key() -> Column:
    """Normalize address line 1 into a match key that ignores case and punctuation."""
    return match_key("provider_location_address_1")


def has_site() -> Column:
    """Check whether a standardized row has both a ZIP and a non-empty address key."""
    address_line = col("provider_location_address_1")
    has_zip = col("provider_postal_code_clean").isNotNull()
    return has_zip & address_line.isNotNull() & address_line.rlike("[A-Za-z0-9]")


def site_key() -> Column:
    """Return the practice site key of a standardized row, or null if it has no site."""
    return when(has_site(), concat_ws(" ", "provider_postal_code_clean", address_key()))


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to ten digits; null for other lengths or all-identical digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(matches(digits, r"(?!(.)\1{9})[0-9]{10}"), digits)
