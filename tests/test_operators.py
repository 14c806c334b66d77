"""Test the generic operators against brute-force results, using hot keys and long chains."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat, spark_partition_id

from provider_atlas.operators import kernels, ordering, partitioning
from provider_atlas.operators.lookup import Lookup
from tests import brute_force
from tests.support import assert_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("several_partitions")


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_keeps_hot_key_rows_evenly_partitioned(spark):
    facts = spark.range(4_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    joined = Lookup.of(spark.range(-1, 4_000).toDF("key"), "key").attach(facts)
    partition_counts = joined.where("key = -1").groupBy(spark_partition_id()).count()
    assert [row["count"] for row in partition_counts.collect()] == [500] * 4


def test_lookup_broadcast_depends_on_measured_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1MB")
    facts = spark.range(1_000_000)
    narrow = Lookup.of(spark.range(100).withColumn("text", lit("x")), "id")
    wide = Lookup.of(
        spark.range(100).withColumn("text", repeat(lit("x"), 20_000)), "id"
    )
    assert narrow.is_small and "BroadcastHashJoin" in get_query_plan(
        narrow.attach(facts)
    )
    assert not wide.is_small and "Broadcast" not in get_query_plan(
        wide.attach(facts, unique=True)
    )


@pytest.mark.parametrize("tiles", ["", "123", "112233445", "1122334455"])
def test_with_tile_assigns_remainder_rows_to_first_tiles(spark, tiles):
    tiled = ordering.with_tile(spark.range(len(tiles)), ["id"], 5, "tile")
    assert_rows(tiled, enumerate(map(int, tiles)))


def test_repartitions_only_inputs_with_few_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "MIN_BYTES_PER_TASK", 10)
    for num_files in (1, 4):
        spark.range(100, numPartitions=num_files).write.parquet(
            str(tmp_path / f"in {num_files}")
        )
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / f"in {num_files}")) for num_files in (1, 4)
    )
    assert (
        partitioning.repartition_small_input(
            single_file_df, "id"
        ).rdd.getNumPartitions()
        == 4
    )
    assert partitioning.repartition_small_input(multi_file_df, "id") is multi_file_df


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_labels_within_partition_match_connected_components(edges):
    batch = pd.DataFrame(edges, columns=["high", "low"])
    batch = batch.assign(high_rank=batch.high * 7 % 31, low_rank=batch.low * 7 % 31)
    (labels,) = kernels.label_pieces([batch[:3], batch[3:]])
    components = [sorted(nodes) for _, nodes in labels.groupby("piece").node]
    assert sorted(components) == brute_force.components(edges)
