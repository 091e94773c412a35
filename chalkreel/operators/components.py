"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash, shrinking a component by a constant factor
regardless of topology. The iteration count is logarithmic in graph size rather than proportional to diameter, and
each iteration processes less data (Boegeholz et al., "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.scratch import materialize_with_count, materialize_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``src``, ``dst`` edges with its ``component``, an arbitrary member's id."""
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize_scratch_table(_choose_leaders(edges, seed)))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leader_mappings[-1])
        )
        if not edge_count:
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = mapping.join(
            labels.selectExpr("node AS leader", "leader AS final"), "leader", "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader. Seed 0 orders by node id, so a star centred on its minimum id contracts at once."""
    priorities = {
        endpoint: f"xxhash64({seed}, {endpoint})" if seed else "0"
        for endpoint in ("src", "dst")
    }
    endpoints_sql = ", ".join(
        f"struct({priority} AS priority, {endpoint} AS id)"
        for endpoint, priority in priorities.items()
    )
    candidates = edges.selectExpr(
        f"least({endpoints_sql}) AS offer", "explode(array(src, dst)) AS node"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).id AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges.join(
        leaders.selectExpr("node AS src", "leader AS a"), "src"
    ).join(leaders.selectExpr("node AS dst", "leader AS b"), "dst")
    return (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )
