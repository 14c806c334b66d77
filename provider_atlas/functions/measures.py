"""Rates and counts shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from provider_atlas.functions.text import as_column


def per_10k(providers: Column | str, population: Column | str) -> Column:
    """Return providers per 10,000 residents, or null if the population is not positive."""
    population = as_column(population)
    return when(population > 0, as_column(providers) * 10_000 / population)


def sum_if(condition: Column, column: Column | str) -> Column:
    """Sum `column` over the rows that match `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(column))), lit(0))


def provider_count() -> Column:
    """Count the rows in a group, aliased as `provider_count` for the reports."""
    return count("*").alias("provider_count")
