"""Projections that avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, but evaluate each only once per row.

    Predicate pushdown inlines projected expressions into the filter. For parsing or a long CASE
    expression, this duplicates work and can make the generated method too large for the JVM to
    compile. Spark does not push down filters on a generator's output.
    """
    values = struct([value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))
