"""Access to the input tables and the lookups and cleaned DataFrames derived from them."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from provider_atlas.cleaning import census_measures, geography
from provider_atlas.cleaning.scoring import with_quality_score
from provider_atlas.cleaning.specialties import specialty_lookup
from provider_atlas.cleaning.standardize import standardize
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.partitioning import repartition_small_input
from provider_atlas.schemas import CLEAN_COLUMNS
from provider_atlas.sources.tables import read_table
from provider_atlas.storage.warehouse import Warehouse


def _cached_table(name: str) -> cached_property:
    return cached_property(lambda registry: registry.read(name))


class Registry:
    """A view of the provider registry, its feeds and its lookups.

    Tables are read and derived lazily. Each lookup is built once and reused across batches of
    records.
    """

    providers = _cached_table("providers")
    provider_updates = _cached_table("provider_updates")
    deactivations = _cached_table("deactivations")
    provider_csv_lines = _cached_table("provider_csv_lines")
    taxonomy_codes = _cached_table("taxonomy_codes")
    zip_county = _cached_table("zip_county")
    zip_county_next = _cached_table("zip_county_next")
    county_names = _cached_table("county_names")
    county_population = _cached_table("county_population")
    census_payloads = _cached_table("census_payloads")

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """Create a registry backed by a directory of Parquet tables."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def staged_in(cls, warehouse: Warehouse) -> "Registry":
        """Create a registry backed by the five staging tables of a warehouse."""
        return cls(lambda name: warehouse.declared(f"staged_{name}").read())

    def replacing(self, **overrides: DataFrame) -> "Registry":
        """Return a new registry with the named tables overridden, for what-if analysis."""
        return Registry(
            lambda name: overrides[name] if name in overrides else self.read(name)
        )

    @cached_property
    def counties(self) -> DataFrame:
        """One row per listed county, with its names and population."""
        return geography.list_counties(self.county_names, self.county_population)

    @cached_property
    def county_candidates(self) -> DataFrame:
        """The counties that each ZIP overlaps."""
        return geography.county_candidates(self.zip_county, self.counties)

    @cached_property
    def best_counties(self) -> DataFrame:
        """The county assigned to each ZIP."""
        return geography.best_counties(self.county_candidates)

    @cached_property
    def county_measures(self) -> DataFrame:
        """The latest census measures for the listed counties."""
        measures = census_measures.get_latest_measures(self.census_payloads)
        return census_measures.get_county_measures(self.counties, measures)

    @cached_property
    def county_lookup(self) -> Lookup:
        """County columns keyed by ZIP."""
        return geography.county_lookup(self.best_counties)

    @cached_property
    def specialty_lookup(self) -> Lookup:
        """Specialty names keyed by primary taxonomy code."""
        return specialty_lookup(self.taxonomy_codes)

    def standardized(self, records: DataFrame | None = None) -> DataFrame:
        """Drop invalid raw `records` and standardize the rest. Defaults to the full file."""
        return standardize(self.providers if records is None else records)

    def scored(self, records: DataFrame | None = None) -> DataFrame:
        """Return `standardized` rows with county, quality flags and score, but no specialty names."""
        return with_quality_score(self.county_lookup.attach(self.standardized(records)))

    def clean(self, records: DataFrame | None = None) -> DataFrame:
        """Return `scored` rows with specialty names, covering every column of the clean table."""
        return self.specialty_lookup.attach(self.scored(records))

    def clean_table(self) -> DataFrame:
        """Clean the full file and select `CLEAN_COLUMNS`, for jobs that store or sort whole rows."""
        return self.clean(repartition_small_input(self.providers, "npi")).select(
            CLEAN_COLUMNS
        )
