"""Resolve chains of links to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from provider_atlas import scratch
from provider_atlas.operators.lookup import Lookup, total_bytes


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add the terminal node (`last`) and hop count (`links`) to each edge (`node`, `next`).

    Each node must have at most one outgoing edge. Both columns are null if the chain enters a cycle.

    Pointer jumping doubles the distance covered on each iteration, so a chain of n edges takes
    about log2(n) iterations. Each iteration resolves at least one node of every unresolved acyclic
    chain, so once an iteration makes no progress, only chains that enter a cycle remain.
    """
    paths = edges.selectExpr(
        "node", "next", "next AS reach", "1L AS links", "false AS closed"
    )
    prev_unresolved_count = None
    while True:
        paths, (unresolved_count, size_in_bytes) = scratch.materialize_with_metrics(
            scratch.save, paths, count_if(~col("closed")), total_bytes(paths.schema)
        )
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        successors = paths.selectExpr(
            "node AS reach", "struct(reach, links, closed) AS onward"
        )
        extended_paths = (
            Lookup(successors, ["reach"], size_in_bytes)
            .attach(paths.filter("NOT closed"))
            .selectExpr(
                "node",
                "next",
                "coalesce(onward.reach, reach) AS reach",
                "links + coalesce(onward.links, 0) AS links",
                "coalesce(onward.closed, true) AS closed",
            )
        )
        paths = paths.filter("closed").unionByName(extended_paths)
    return paths.selectExpr(
        "node",
        "next",
        "if(closed, reach, NULL) AS last",
        "if(closed, links, NULL) AS links",
    )
