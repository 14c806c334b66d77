"""Multi-source breadth-first search over a bipartite graph of nodes and hubs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from provider_atlas import scratch


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node`'s nearest `source` of each `kind` and its distance in `steps`.

    Nodes are adjacent if they share a hub in `memberships` (`node`, `hub`). Traversing through hubs
    avoids generating all member pairs. `sources` must hold distinct (`node`, `kind`) rows. Ties go
    to the smallest source, and a node has no row for a kind it cannot reach.
    All kinds are searched together, with one round of joins per BFS level.
    """
    hubs = memberships.groupBy("hub").agg(
        (F.min("node") < F.max("node")).alias("shared")
    )
    graph = scratch.save(
        memberships.distinct().join(hubs.filter("shared"), "hub", "semi")
    )

    def propagate(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        return (
            df.join(graph, from_col)
            .groupBy(to_col, "kind")
            .agg(F.min("source").alias("source"))
        )

    levels = [
        scratch.save(sources.selectExpr("node", "kind", "0 AS steps", "node AS source"))
    ]
    while True:
        # Neighbours are at most one BFS level apart, so only the last two levels need checking.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        neighbours = propagate(propagate(levels[-1], "node", "hub"), "hub", "node")
        frontier = neighbours.join(visited, ["node", "kind"], "anti").withColumn(
            "steps", lit(len(levels))
        )
        frontier, frontier_size = scratch.materialize_with_count(scratch.save, frontier)
        if not frontier_size:
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier)
