"""Append-only tables, deduplicated by key."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    floor,
    lit,
    to_date,
    unix_date,
)
from pyspark.sql.types import StructType

from provider_atlas import scratch
from provider_atlas.files import Folder
from provider_atlas.operators.lookup import filter_by_keys

PERIOD_COLUMN = "period"
PERIOD_DAYS = 30
_SCHEMA_FILE = "_schema.json"


def period_of(time_column: Column | str) -> Column:
    """Return the index of the 30-day period containing a date or timestamp, or 0 for null."""
    return coalesce(floor(unix_date(to_date(time_column)) / PERIOD_DAYS), lit(0))


class Journal:
    """An append-only Parquet directory, partitioned by the 30-day period of `time_column`.

    Rows that share a key are assumed to be exact duplicates, so they fall in the same partition.
    An append therefore lists and reads only its target partitions, regardless of the journal's
    size. Appends are idempotent, so an interrupted one can be completed by retrying it.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], time_column: str
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._key = list(key)
        self._period = period_of(time_column)

    def exists(self) -> bool:
        """Return whether the journal has been created."""
        return self.folder.has(_SCHEMA_FILE)

    def create(self, schema: StructType) -> None:
        """Create an empty journal if it does not exist."""
        if not self.exists():
            self.folder.write_json(_SCHEMA_FILE, schema.toNullable().jsonValue())

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the journal, optionally limited to the given periods."""
        schema = StructType.fromJson(self.folder.read_json(_SCHEMA_FILE))
        names = (
            [""]
            if periods is None
            else [f"{PERIOD_COLUMN}={period}" for period in periods]
        )
        paths = [self.folder.path_of(name) for name in names if self.folder.has(name)]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def append_unseen(self, df: DataFrame) -> int:
        """Deduplicate the input, append the rows with new keys and return their count."""
        self.create(df.schema)
        df, (row_count, periods) = scratch.materialize_with_metrics(
            scratch.checkpoint, df.distinct(), count("*"), collect_set(self._period)
        )
        if any(self.folder.has(f"{PERIOD_COLUMN}={period}") for period in periods):
            existing_keys_df = filter_by_keys(
                self.read(periods).select(self._key), df, *self._key
            )
            new_df = df.join(existing_keys_df, self._key, "anti")
            df, row_count = scratch.materialize_with_count(scratch.checkpoint, new_df)
        if row_count:
            partitioned_df = df.withColumn(PERIOD_COLUMN, self._period).hint(
                "rebalance", PERIOD_COLUMN
            )
            # With the default attempt ID, the commit would also pick up files left by a killed job.
            write_options = {
                "mapreduce.job.application.attempt.id": secrets.randbits(31)
            }
            partitioned_df.write.options(**write_options).parquet(
                self.folder.path, "append", PERIOD_COLUMN
            )
        return row_count
