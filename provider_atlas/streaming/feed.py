"""File-based streaming source and a micro-batch query runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from provider_atlas.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A Parquet landing directory, scanned recursively, with a file limit per micro-batch."""

    path: str
    files_per_batch: int = 1_000

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.path)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint for `name`.

    By default, return once the files available at startup have been processed. With a trigger
    interval such as `every="10 minutes"`, keep polling for new files instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", warehouse.folder.path_of(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
