"""Ranking and row numbering without moving an entire table or group into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from provider_atlas import scratch
from provider_atlas.operators.partitioning import shuffle_partitions

MAX_SLICES = 1_000

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. Spark prunes each partition's other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def with_row_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and prepend a consecutive, 1-based `row_position` column.

    Rows are numbered within each partition; only per-partition statistics are collected.
    The checkpoint keeps the partition boundaries stable between the two passes.
    """
    sorted_df = scratch.checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(stats, starts)
    }
    offset_list = [
        offsets.get(partition) for partition in range(max(offsets, default=0) + 1)
    ]
    offset = get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), "_partition")
    return sorted_df.select(
        (col("_serial") + offset).alias("row_position"), *df.columns
    )


def with_tile(
    df: DataFrame, order_by: Order, num_tiles: int, output_col: str
) -> DataFrame:
    """Add a global `ntile` column. Tile sizes differ by at most one, with larger tiles first."""
    numbered = with_row_position(df, order_by)
    tile_size, remainder = divmod(numbered.count(), num_tiles)
    bounds = accumulate(tile_size + (tile < remainder) for tile in range(num_tiles - 1))
    tile = sum(((col("row_position") > bound).cast("int") for bound in bounds), lit(1))
    return numbered.withColumn(output_col, tile).drop("row_position")


def quantile_cuts(df: DataFrame, column: str) -> list[float]:
    """Return quantiles that split a numeric column into about one bucket per shuffle partition."""
    num_buckets = min(max(shuffle_partitions(df.sparkSession), 2), MAX_SLICES)
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_buckets)))


def with_previous(
    df: DataFrame,
    value_col: str,
    key: str,
    period_col: str,
    seq_col: str,
    bounds: Sequence[float],
) -> DataFrame:
    """Add `previous`, the lag of `value_col` per key, ordered by (`period_col`, `seq_col`).

    To handle skew, each key's rows are bucketed by period and by the sequence number `bounds`.
    The lag is computed within each bucket, and only each bucket's first and last rows go through
    the per-key window. Rows with a null period and sequence number sort first.
    """
    splits = [float("-inf"), *(bounds or [0.0]), float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol=seq_col, outputCol="_slice", handleInvalid="keep"
    )
    bucket_window = Window.partitionBy(key, period_col, "_slice").orderBy(seq_col)
    bucketed = bucketizer.transform(df.filter(col(period_col).isNotNull())).withColumns(
        {
            "previous": lag(value_col).over(bucket_window),
            "_opens": lag(seq_col).over(bucket_window).isNull(),
            "_closes": lead(seq_col).over(bucket_window).isNull(),
        }
    )
    boundary_rows = bucketed.filter(col("_opens") | col("_closes")).select(
        *df.columns, "_opens"
    )
    first_rows = (
        boundary_rows.unionByName(
            df.filter(col(period_col).isNull()).withColumn("_opens", lit(True))
        )
        .withColumn(
            "previous",
            lag(value_col).over(Window.partitionBy(key).orderBy(period_col, seq_col)),
        )
        .filter("_opens")
    )
    remaining_rows = bucketed.filter(~col("_opens"))
    columns = [*df.columns, "previous"]
    return first_rows.select(columns).union(remaining_rows.select(columns))
