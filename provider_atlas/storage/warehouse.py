"""The warehouse: a root directory and a catalog database for all data stored by the jobs."""

import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession

from provider_atlas import schemas, scratch
from provider_atlas.files import Folder
from provider_atlas.functions.text import quote_identifier
from provider_atlas.operators.partitioning import shuffle_partitions
from provider_atlas.storage.catalog import (
    CatalogTable,
    TableDefinition,
    KeyedTable,
    sql_string_literal,
)
from provider_atlas.storage.csv_export import VersionedExport
from provider_atlas.storage.journal import Journal
from provider_atlas.storage.paging import PagedTable
from provider_atlas.storage.table import Table

DEFAULT_DATABASE = "provider_atlas"

DECLARED_TABLES = {
    "staged_providers": TableDefinition(
        schemas.STAGED_PROVIDERS, "Records as delivered", "npi"
    ),
    "staged_taxonomy_codes": TableDefinition(
        schemas.STAGED_TAXONOMY_CODES, "Specialties", "code"
    ),
    "staged_zip_county": TableDefinition(
        schemas.STAGED_ZIP_COUNTY, "Counties that each ZIP touches"
    ),
    "staged_county_names": TableDefinition(
        schemas.COUNTY_NAMES, "County, state and metro area names"
    ),
    "staged_county_population": TableDefinition(
        schemas.STAGED_COUNTY_POPULATION, "All census loads"
    ),
    "providers_clean": TableDefinition(
        schemas.PROVIDERS_CLEAN, "Valid providers, scored", "npi"
    ),
}

# Append-only tables: name -> (deduplication key, time column used for partitioning).
JOURNALS = {
    "accepted_updates": (["update_id"], "file_date"),
    "accepted_notices": (["npi", "latest_date", "first_received"], "first_received"),
    "update_intake": (["update_id"], "received_at"),
    "feed_scores": (["update_id"], "received_at"),
    "feed_updates": (["update_id"], "received_at"),
    "feed_notices": (["npi", "deactivation_date", "received_at"], "received_at"),
    "deactivation_conflicts": (["update_id", "deactivation_date"], "file_date"),
    "quarantine/provider_updates": (["update_id"], "received_at"),
    "quarantine/update_intake": (["update_id"], "received_at"),
    "quarantine/deactivations": (["notice_digest"], "received_at"),
}


def _table_property(name: str) -> property:
    return property(lambda warehouse: warehouse.declared(name))


class Warehouse:
    """Provides access to the tables, quarantine tables, exports and run records under `root`.

    The database and each declared table are created on first use if they do not exist. Tables that
    support upserts are created with `buckets` partitions, by default the shuffle partition count.
    """

    providers = _table_property("staged_providers")
    taxonomy_codes = _table_property("staged_taxonomy_codes")
    zip_county = _table_property("staged_zip_county")
    county_names = _table_property("staged_county_names")
    county_population = _table_property("staged_county_population")
    clean = _table_property("providers_clean")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = database
        self._buckets = buckets or shuffle_partitions(spark)
        self._tables: dict[str, CatalogTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"
        return cls(spark, scratch.new_path(spark, "warehouse"), database)

    @cached_property
    def _own_database(self) -> str:
        """Ensure the database exists and is located at the warehouse root, and return its name."""
        database = quote_identifier(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(self.folder.path)}"
        )
        location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if Folder(self.spark, location).path != self.folder.path:
            raise ValueError(
                f"Database {database} belongs to the warehouse at {location}"
            )
        return self.database

    def sql_name(self, name: str) -> str:
        """Return the quoted, qualified name of a table, view or function in this database."""
        return f"{quote_identifier(self._own_database)}.{quote_identifier(name)}"

    def declare(self, *names: str) -> None:
        """Create the named tables if they do not exist. Defaults to all `DECLARED_TABLES`."""
        for name in names or DECLARED_TABLES:
            table_args = self.spark, self.folder.path_of(name), self._own_database, name
            if name == "providers_clean":
                table = PagedTable(*table_args, DECLARED_TABLES[name], self._buckets)
            else:
                table = CatalogTable(*table_args, DECLARED_TABLES[name])
            table.declare()
            self._tables[name] = table

    def declared(self, name: str) -> CatalogTable:
        """Return a declared table. Unknown names are rejected, which prevents SQL injection."""
        if name not in DECLARED_TABLES:
            raise KeyError(
                f"No table {name!r}; the tables are {', '.join(DECLARED_TABLES)}"
            )
        if name not in self._tables:
            self.declare(name)
        return self._tables[name]

    def keyed(self, name: str, definition: TableDefinition) -> KeyedTable:
        """Return a job-owned table that supports upserts. It is added to the catalog on write."""
        path = self.folder.path_of(name)
        return KeyedTable(
            self.spark, path, self._own_database, name, definition, self._buckets
        )

    def table(self, name: str, **table_options) -> Table:
        """Return a job-owned table that takes its schema from the data written to it."""
        return Table(self.spark, self.folder.path_of(name), **table_options)

    def quarantine(self, name: str) -> Table:
        """Return the table of rows rejected by a job's last run, each with its `reason`."""
        return self.table(f"quarantine/{name}")

    def journal(self, name: str) -> Journal:
        """Return an append-only table defined in `JOURNALS`."""
        return Journal(self.spark, self.folder.path_of(name), *JOURNALS[name])

    def export(self, name: str, **csv_options) -> VersionedExport:
        """Return the versioned CSV export with the given name."""
        if not name or "/" in name or name[0] in "._":
            raise ValueError(f"An export needs a plain name, not {name!r}")
        return VersionedExport(
            self.spark, self.folder.path_of(f"exports/{name}"), **csv_options
        )
