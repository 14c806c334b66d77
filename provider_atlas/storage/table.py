"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the old files before the new ones exist. Instead, each write goes to
a new directory and is committed by writing a small version file last. A table supports one writer
at a time. Superseded directories are retained, so concurrent readers are unaffected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import StructType

from provider_atlas.files import Folder

INITIAL_FOLDER = "data-initial"


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot, which references one data directory or one per partition.

    `appends` maps the tag of each append so far to the number of rows it added.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    rows_written: int = 0
    tag: str | None = None
    appends: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table at `path`. `partition_by` and `options` are passed to the writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = Folder(spark, self.folder.path_of("_versions"))
        self._partition_by = list(partition_by)
        self._options = dict(options or {})
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        latest, step = self._newest_seen, 1
        while step:
            if self._versions.has(_file_name(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._newest_seen = latest
        return (
            Version(**self._versions.read_json(_file_name(latest)))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self.current().number > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current snapshot or a given version or draft, unaffected by later writes."""
        version = version or self.current()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}")
        schema = StructType.fromJson(version.schema)
        return self.spark.read.schema(schema).parquet(
            self.folder.path_of(version.folders[0])
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.folder.make(INITIAL_FOLDER)
            self.publish(
                Version(1, self._folders_of(INITIAL_FOLDER), _serialize_schema(schema))
            )

    def draft(self, df: DataFrame, tag: str | None = None) -> Version:
        """Stage `df` as the next version. It is not visible to readers until published."""
        next_version = self.current().number + 1
        observation = Observation()
        with self.folder.draft("data") as name:
            self._write_files(df.observe(observation, count("*").alias("rows")), name)
        schema = _serialize_schema(df.schema)
        return Version(
            next_version, self._folders_of(name), schema, observation.get["rows"], tag
        )

    def draft_split(
        self, df: DataFrame, quarantine: "Table", tag: str | None = None
    ) -> tuple[Version, Version]:
        """Stage rows with a null `reason` in this table and the rest in `quarantine`, in one pass."""
        next_version, next_quarantine_version = (
            table.current().number + 1 for table in (self, quarantine)
        )
        observation = Observation()
        observed_df = df.observe(
            observation, count("*").alias("rows"), count("reason").alias("bad")
        )
        with self.folder.draft("data") as name:
            flagged_df = observed_df.withColumn("refused", isnotnull("reason"))
            flagged_df.write.parquet(self.folder.path_of(name), "append", "refused")
            valid_path = f"{name}/refused=false"
            rejected_path = f"{name}/refused=true"
            self.folder.make(valid_path)
            self.folder.make(rejected_path)
            self.folder.move(rejected_path, name, quarantine.folder)
        total_count = observation.get["rows"]
        rejected_count = observation.get["bad"]
        return (
            Version(
                next_version,
                [valid_path],
                _serialize_schema(df.drop("reason").schema),
                total_count - rejected_count,
                tag,
            ),
            Version(
                next_quarantine_version,
                [name],
                _serialize_schema(df.schema),
                rejected_count,
            ),
        )

    def publish(self, version: Version) -> int:
        """Commit a draft as the current version and return the number of rows written."""
        self._versions.write_json(_file_name(version.number), asdict(version))
        return version.rows_written

    def replace(self, df: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table with `df` and return the row count."""
        return self.publish(self.draft(df, tag))

    def superseded_paths(self) -> list[str]:
        """List unreferenced data directories. They can be expired while no job writes the table."""
        referenced = {name.partition("/")[0] for name in self.current().folders}
        unreferenced = set(self.folder.names("data-*")) - referenced
        return [self.folder.path_of(name) for name in sorted(unreferenced)]

    def _folders_of(self, name: str) -> list[str]:
        return [name]

    def _write_files(self, df: DataFrame, name: str) -> None:
        writer = df.write.options(**self._options)
        writer.parquet(self.folder.path_of(name), "append", self._partition_by or None)


def _file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _serialize_schema(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and `row_count` of each table, computed in a single query."""
    count_dfs = [
        df.select(lit(name).alias("name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)
