"""All library queries, keyed by name. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from provider_atlas.audits import queries as audits
from provider_atlas.changes import queries as changes
from provider_atlas.cleaning import queries as cleaning
from provider_atlas.matching import queries as matching
from provider_atlas.models import queries as models
from provider_atlas.plans import queries as plans
from provider_atlas.reports import queries as reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (cleaning, plans, changes, reports, audits, matching, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
