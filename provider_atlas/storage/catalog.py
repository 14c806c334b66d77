"""Tables registered in the Spark catalog so they can be queried by name in SQL."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructField, StructType

from provider_atlas import scratch
from provider_atlas.functions.text import quote_identifier
from provider_atlas.operators.lookup import Lookup
from provider_atlas.storage.table import Table, Version

BUCKET_COLUMN = "key_bucket"


def sql_string_literal(value: str) -> str:
    """Escape a value as a SQL string literal, for clauses that do not support parameters."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def _column_ddl(column: StructField) -> str:
    parts = [quote_identifier(column.name), column.dataType.simpleString()]
    if "default" in column.metadata:
        parts.append(f"DEFAULT {column.metadata['default']}")
    if "comment" in column.metadata:
        parts.append(f"COMMENT {sql_string_literal(column.metadata['comment'])}")
    return " ".join(parts)


@dataclass(frozen=True)
class TableDefinition:
    """The schema, comment and optional key column of a catalog table."""

    schema: StructType
    comment: str
    key: str | None = None


class CatalogTable(Table):
    """A fixed-schema table whose catalog entry points to its current version.

    On write, columns are resolved by name and missing columns get their default values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        name: str,
        definition: TableDefinition,
    ):
        super().__init__(spark, path)
        self._database = quote_identifier(database)
        self._definition = definition
        self.sql_name = f"{self._database}.{quote_identifier(name)}"
        self.schema = definition.schema

    def declare(self) -> None:
        """Create the table if absent, or repair a missing or stale catalog entry. Data is kept."""
        if not self.exists():
            self.create(self.schema)
        elif self._number_in_catalog() != str(self.current().number):
            with self._entry_for(self.current()) as temp_table:
                self._install(temp_table)

    def draft(self, df: DataFrame, tag: str | None = None) -> Version:
        return super().draft(self._arrange(df), tag)

    def publish(self, version: Version) -> int:
        with self.publishing(version):
            return version.rows_written

    @contextmanager
    def publishing(self, version: Version) -> Iterator[str]:
        """Yield a draft's SQL name, then publish it and update the catalog if the block succeeds."""
        with self._entry_for(version) as temp_table:
            yield temp_table
            super().publish(version)
            self._install(temp_table)

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Append rows and return their count. Repeating an append with the same tag is a no-op.

        This rewrites the whole table, so it is intended for lookup tables.
        """
        previous = self.current()
        if tag in previous.appends:
            return previous.appends[tag]
        existing_df = self.read(previous)
        version = self.draft(existing_df.unionByName(self._arrange(df)))
        added_count = version.rows_written - existing_df.count()
        self.publish(
            replace(
                version, appends=previous.appends | ({tag: added_count} if tag else {})
            )
        )
        return added_count

    def truncate(self) -> None:
        """Remove all rows, keeping the table definition."""
        self.replace(self.read().limit(0))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Cast the input to the table schema, filling missing columns with their defaults."""
        input_columns = set(df.columns)

        def build_cast_expr(column: StructField) -> str:
            name = quote_identifier(column.name)
            value = (
                name
                if column.name in input_columns
                else column.metadata.get("default", name)
            )
            return f"CAST({value} AS {column.dataType.simpleString()}) AS {name}"

        return df.selectExpr(*map(build_cast_expr, self.schema))

    def _create_entry(
        self, table_name: str, version: Version, layout_ddl: str = ""
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {table_name} ({', '.join(map(_column_ddl, self.schema))})"
            f" USING parquet {layout_ddl} COMMENT {sql_string_literal(self._definition.comment)}"
            f" LOCATION {sql_string_literal(self.folder.path_of(version.folders[0]))}"
            f" TBLPROPERTIES (table_version = {version.number})"
        )

    @contextmanager
    def _entry_for(self, version: Version) -> Iterator[str]:
        """Yield a temporary external table over a version. Dropping it keeps the data files."""
        temp_table = f"{self._database}.version_{uuid.uuid4().hex}"
        try:
            self._create_entry(temp_table, version)
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _install(self, temp_table: str) -> None:
        """Swap in a complete catalog entry so queries never mix partitions from two versions."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {self.sql_name}")

    def _number_in_catalog(self) -> str | None:
        if not self.spark.catalog.tableExists(self.sql_name):
            return None
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
        return dict(properties).get("table_version")


class KeyedTable(CatalogTable):
    """A catalog table with one row per key that supports upserts.

    The table is bucketed by key, and each bucket is stored in its own partition directory. An
    upsert shuffles only the changes, and reads and rewrites only the affected partitions. The
    number of `buckets` is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        name: str,
        definition: TableDefinition,
        buckets: int,
    ):
        super().__init__(spark, path, database, name, definition)
        self.key = definition.key
        self.buckets = len(self.current().folders) or buckets

    def read(self, version: Version | None = None) -> DataFrame:
        paths = self._partition_paths(version or self.current()).values()
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def matching(self, changes_df: DataFrame, *columns: str) -> DataFrame:
        """Return stored rows whose key appears in `changes_df`, optionally selecting `columns`."""
        with self._touched_by(changes_df, "semi") as (matched_df, _):
            return scratch.checkpoint(matched_df.select(*columns or "*"))

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or replace rows by key. `changes_df` is evaluated twice."""
        with self._touched_by(changes_df, "anti") as (unchanged_df, affected_buckets):
            if not affected_buckets:
                return
            version = Table.draft(
                self, unchanged_df.unionByName(self._arrange(changes_df))
            )
        folder_pairs = enumerate(zip(self.current().folders, version.folders))
        folders = [
            new if bucket in affected_buckets else old
            for bucket, (old, new) in folder_pairs
        ]
        self.publish(replace(version, folders=folders))

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key), lit(self.buckets))

    @contextmanager
    def _touched_by(
        self, changes_df: DataFrame, how: str
    ) -> Iterator[tuple[DataFrame, set[int]]]:
        """Join the affected partitions to the changed keys, and yield the result and bucket IDs."""
        key_lookup, (affected_buckets,) = scratch.materialize_with_metrics(
            lambda df: Lookup.of(df, self.key),
            changes_df.select(self.key),
            collect_set(self._bucket()),
        )
        buckets_sql = ", ".join(map(str, [-1, *affected_buckets]))
        # Read through the catalog, which is Spark's only source of bucketing metadata.
        with self._entry_for(self.current()) as temp_table:
            existing_df = (
                self.spark.table(temp_table)
                .filter(f"{BUCKET_COLUMN} IN ({buckets_sql})")
                .drop(BUCKET_COLUMN)
            )
            yield key_lookup.attach(existing_df, how, unique=True), set(
                affected_buckets
            )

    def _partition_paths(self, version: Version) -> dict[str, str]:
        """Map each non-empty partition to its path."""
        partitions_by_folder = {
            name: {*self.folder.names(f"{name}/{BUCKET_COLUMN}=*")}
            for name in {*version.folders}
        }
        return {
            partition: self.folder.path_of(f"{name}/{partition}")
            for bucket, name in enumerate(version.folders)
            if (partition := f"{BUCKET_COLUMN}={bucket}") in partitions_by_folder[name]
        }

    def _arrange(self, df: DataFrame) -> DataFrame:
        return super()._arrange(df).repartition(self.buckets, self.key)

    def _folders_of(self, name: str) -> list[str]:
        return [name] * self.buckets

    def _write_files(self, df: DataFrame, name: str) -> None:
        with self._entry_for(Version(folders=[name])) as temp_table:
            df.select(*self.schema.names, self._bucket()).write.insertInto(temp_table)

    def _create_entry(
        self, table_name: str, version: Version, layout_ddl: str = ""
    ) -> None:
        key = quote_identifier(self.key)
        bucket_ddl = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        super()._create_entry(
            table_name, version, f"PARTITIONED BY ({BUCKET_COLUMN} INT) {bucket_ddl}"
        )
        partition_specs = [
            f"PARTITION ({partition}) LOCATION {sql_string_literal(path)}"
            for partition, path in self._partition_paths(version).items()
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
