"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.graph.contraction import (
    symmetrize_edges,
    contract_edges,
    map_to_parents,
    map_to_roots,
)
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize


def _assign_min_rank_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Rank nodes randomly, map each to the lowest-ranked of itself and its neighbours, and apply that mapping twice."""
    node_rank = F.xxhash64(F.lit(seed), "source")
    neighbour_rank = F.xxhash64(F.lit(seed), "target")
    min_rank_node = F.when(
        F.min(neighbour_rank) < node_rank, F.min_by("target", neighbour_rank)
    ).otherwise(F.col("source"))
    parents = (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(min_rank_node.alias("parent"))
        .withColumnRenamed("source", "node")
    )
    return map_to_parents(parents, "parent", parents)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component`` (its smallest node) and ``component_size`` for each ``node`` with an edge to another node.

    Each iteration shrinks every component by a constant factor on average, so the iteration count is logarithmic even
    for a long chain, and each iteration processes fewer edges. Partial aggregation prevents skew from hub nodes.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    edges = materialize(edges.filter(is_not_self_loop).select("source", "target"))
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        steps.append(materialize(_assign_min_rank_parents(edges, seed=len(steps))))
        edges = materialize(
            contract_edges(edges, steps[-1]).filter(is_not_self_loop).distinct()
        )

    roots = materialize(map_to_roots(steps[0], "parent", steps[1:]))
    components = roots.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(roots, components, ["parent"], "inner").drop("parent")
