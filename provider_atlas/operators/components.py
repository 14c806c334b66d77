"""Connected components and transitive grouping of rows by shared keys."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count

from provider_atlas import scratch
from provider_atlas.operators.kernels import label_pieces
from provider_atlas.operators.lookup import Lookup

MAX_EDGES_PER_TASK = 1_000_000
MIN_EDGES_PER_TASK = 25_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` in an undirected graph of bigint edges (`a`, `b`).

    Each iteration partitions the edges evenly and contracts each partition into local components.
    Local components that share a node form the next, smaller graph. Nodes are ranked randomly in
    every iteration, so a constant fraction is expected to be eliminated and the iteration count is
    logarithmic, regardless of path length or node degree.
    """
    contractions = []
    edges, edge_count = scratch.materialize_with_count(
        scratch.save, edges.select("a", "b")
    )
    while edge_count or not contractions:
        contracted = _contract(
            edges, edge_count, max_edges_per_task, seed=len(contractions)
        )
        contractions.append(contracted.select("node", "component"))
        next_edges = contracted.selectExpr(
            "component AS a", "explode(pieces) AS b"
        ).where("a != b")
        edges, edge_count = scratch.materialize_with_count(
            scratch.save, next_edges.distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        merged = Lookup.of(labels.toDF("component", "merged"), "component").attach(
            contraction
        )
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _contract(
    edges: DataFrame, edge_count: int, max_edges_per_task: int, seed: int
) -> DataFrame:
    """Run one contraction. A node's `component` is the smallest of its per-partition labels."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        ceil(edge_count / max_edges_per_task),
        min(cores, edge_count // MIN_EDGES_PER_TASK),
        1,
    )
    endpoints = [
        f"struct(xxhash64({col}, {seed}) AS rank, {col} AS node)" for col in ("a", "b")
    ]
    oriented_edges = edges.selectExpr(
        f"greatest({', '.join(endpoints)}) AS high",
        f"least({', '.join(endpoints)}) AS low",
    ).selectExpr(
        "high.node AS high",
        "low.node AS low",
        "high.rank AS high_rank",
        "low.rank AS low_rank",
    )
    # Range partitioning co-locates a node's edges but still splits those of a high-degree node.
    return scratch.save(
        oriented_edges.repartitionByRange(num_tasks, "high", "low")
        .mapInPandas(label_pieces, "node bigint, piece bigint")
        .groupBy("node")
        .agg(collect_set("piece").alias("pieces"), F.min("piece").alias("component"))
    )


def group_by_shared_keys(member_keys: DataFrame) -> DataFrame:
    """Group the bigint `member`s that share a `key`, directly or transitively.

    Returns `member`, `first_member` and `group_size` for groups of two or more. Each member is
    linked only to the smallest member of each of its keys, which avoids generating all pairs.
    """
    with scratch.workspace(member_keys.sparkSession) as store:
        member_keys = store(member_keys.dropna(subset="key").select("member", "key"))
        shared_keys = (
            member_keys.groupBy("key")
            .agg(F.min("member").alias("a"), F.max("member").alias("largest"))
            .where("a != largest")
        )
        linked = Lookup.of(shared_keys.select("key", "a"), "key", store=store).attach(
            member_keys, "inner"
        )
        edges = linked.selectExpr("a", "member AS b").where("a != b").distinct()
        labels = scratch.save(connected_components(edges))
    groups = labels.groupBy("component").agg(
        F.min("node").alias("first_member"), count("*").alias("group_size")
    )
    labelled = Lookup.of(groups, "component", store=scratch.save).attach(labels)
    return labelled.select(F.col("node").alias("member"), "first_member", "group_size")
