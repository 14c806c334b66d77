"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from provider_atlas import scratch
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.operators.partitioning import (
    shuffle_partitions,
    repartition_small_input,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and return one row per ID.

    Among duplicates, the row with the maximum `content_col` value is kept. If the IDs are already
    unique, this costs one scan of the ID column and the content is not shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return repartition_small_input(rows, key)
    return first_per_key(
        rows, [key], [desc_nulls_last(content_col), to_json(struct("*"))]
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared scratch directory and clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.save(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count sized for `rows_per_task`, at least the shuffle partition count."""
    return max(shuffle_partitions(spark), ceil(rows / rows_per_task))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def nested_literal(value: object, ddl: str) -> Column:
    """Embed a nested Python value in the query plan as a single literal."""
    return from_json(lit(json.dumps(value)), ddl)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_array = nested_literal(records, ArrayType(schema).simpleString())
    return spark.range(0, 1, numPartitions=1).select(inline(records_array))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by the hash of `key`."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 1) / 2.0**63
    # Pre-filter so that each partition does not send `max_rows` rows to the final sort.
    candidates = rows.filter(normalized_hash <= 2 * max_rows / max(rows.count(), 1))
    return candidates.orderBy(normalized_hash, key).limit(max_rows)
