"""Text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches, including any trailing newline. False for null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only plain spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def fold_ascii_case(text: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters only, for comparing place names."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def match_key(text: Column | str, letters: str = "A-Za-z0-9") -> Column:
    """Extract runs of the `letters` character class as uppercase, space-separated words."""
    words = array_join(regexp_extract_all(text, lit(f"([{letters}]+)")), " ")
    # Fast path: most registry values are already normalized, and checking is much cheaper.
    is_normalized = matches(text, "[A-Z0-9]++(?: [A-Z0-9]++)*+")
    return when(is_normalized, as_column(text)).otherwise(upper(words))


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of length `size`."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))")))
