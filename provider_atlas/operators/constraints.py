"""Database-style constraint checks that Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from provider_atlas.schemas import SourceColumn

MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when a constraint violation makes the entire load unsafe."""


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null if none is."""
    (name, condition), *remaining_rules = rules.items()
    violated_rule = when(condition, name)
    for name, condition in remaining_rules:
        violated_rule = violated_rule.when(condition, name)
    return violated_rule


def layout_rules(layout: Sequence[SourceColumn]) -> dict[str, Column]:
    """Build the not-null and maximum-length rules for a source file layout."""
    not_null_rules = {f"{c.name}_missing": isnull(c.name) for c in layout if c.required}
    length_rules = {
        f"{c.name}_too_long": expr(f"length({c.name}) > {c.max_length}")
        for c in layout
        if c.max_length
    }
    return not_null_rules | length_rules


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split into unchanged valid rows (null `reason`) and rejected rows with a `reason` column."""
    return df.filter(reason.isNull()), df.withColumn("reason", reason).dropna(
        subset="reason"
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of `key` with their `count`."""
    return df.groupBy(key).count().filter((col("count") > 1) | isnull(key))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations` is not empty."""
    examples = [row.asDict() for row in violations.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise ConstraintViolation(f"{message}, for example {examples}")
