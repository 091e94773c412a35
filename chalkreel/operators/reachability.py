"""Multi-source breadth-first search with one join per level."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chalkreel.scratch import materialize_with_count, materialize_scratch_table

# A node's outgoing edges are salted across enough partitions to keep each under this count.
EDGES_PER_PARTITION = 1 << 20
# Number of levels expanded in one query plan before the result is anti-joined with visited nodes and materialized.
STRIDE = 5
# Completed strides are compacted into one table above this count, which keeps the plan of a deep search small.
_STRIDES_PER_TABLE = 8


def compute_hop_distances(
    edges: DataFrame,
    sources: DataFrame,
    edges_per_partition: int = EDGES_PER_PARTITION,
    stride: int = STRIDE,
) -> DataFrame:
    """Return every ``node`` reachable from ``sources`` (``node``, ``origin``) via directed edges (``src``, ``dst``).

    ``hops`` is the shortest distance, and ``origin`` is the smallest origin at that distance. Edges are partitioned
    and sorted once, so only the nodes of the current ``stride`` are shuffled. Visited nodes are read once per stride.
    Within a stride a path may revisit one of them, but such a path is never a shortest path.
    """
    edges = materialize_scratch_table(edges.select("src", "dst"))
    salt_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / edges_per_partition).alias("parts")
    )
    hubs, num_hubs = materialize_with_count(salt_counts.filter("parts > 1"))

    def with_salt_count(df: DataFrame, node_col: str) -> DataFrame:
        if not num_hubs:
            return df.withColumn("parts", F.lit(1))
        return df.join(hubs.toDF(node_col, "parts"), node_col, "left").fillna(
            {"parts": 1}
        )

    salted_edges = with_salt_count(edges, "src").selectExpr(
        "src", "pmod(xxhash64(dst), parts) AS part", "dst"
    )
    outgoing = (
        salted_edges.repartition("src", "part")
        .sortWithinPartitions("src", "part")
        .persist()
    )

    def expand_frontier(reached: DataFrame, level: int) -> DataFrame:
        replicated = with_salt_count(reached, "node").selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS visited"
        )
        joined = replicated.join(
            outgoing,
            F.expr(f"node = src AND visited = part AND hops = {level}"),
            "left",
        )
        paths_expr = "inline(array(struct(node, origin, hops), struct(dst AS node, origin, hops + 1 AS hops)))"
        return _shortest(joined.selectExpr(paths_expr).filter("node IS NOT NULL"))

    visited = []
    frontier = _shortest(sources.withColumn("hops", F.lit(0)))
    try:
        for level in count(0, stride):
            reached = reduce(expand_frontier, range(level, level + stride), frontier)
            new_nodes = (
                reached.join(_union(visited), "node", "left_anti")
                if visited
                else reached
            )
            metrics, is_frontier = Observation(), F.col("hops") == level + stride
            visited.append(
                materialize_scratch_table(
                    new_nodes.observe(
                        metrics, F.count_if(is_frontier).alias("frontier")
                    )
                )
            )
            if not metrics.get["frontier"]:
                return _union(visited)
            frontier = visited[-1].filter(is_frontier)
            if len(visited) > _STRIDES_PER_TABLE:
                visited = [materialize_scratch_table(_union(visited))]
    finally:
        outgoing.unpersist()


def _shortest(paths: DataFrame) -> DataFrame:
    shortest_paths = paths.groupBy("node").agg(
        F.expr("min(struct(hops, origin)) AS way")
    )
    return shortest_paths.select("node", "way.origin", "way.hops")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
