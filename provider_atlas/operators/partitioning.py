"""Helpers for partitioning and parallelism."""

from pyspark.sql import DataFrame, SparkSession

from provider_atlas.files import get_input_file_sizes

MIN_BYTES_PER_TASK = 512 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by a unique key to parallelize expensive work.

    A Parquet row group is read by a single task, so an input with one or two leaves most cores idle.
    An input with enough files or bytes to occupy half the cores is returned without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    file_sizes = get_input_file_sizes(rows, fewer_than=cores / 2)
    if not file_sizes:
        return rows
    scan_tasks = max(len(file_sizes), sum(file_sizes) // ROW_GROUP_BYTES)
    target_tasks = min(cores, sum(file_sizes) // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(target_tasks, key) if target_tasks > 2 * scan_tasks else rows
    )
