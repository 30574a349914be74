"""Community detection in a bipartite graph, using a parallel variant of the Louvain method.

As in Blondel, Guillaume, Lambiotte and Lefebvre (2008), each level merges nodes into the neighbour with the highest
modularity gain and then contracts the graph. A refinement phase then moves the original nodes to better communities,
which corrects poor early merges. Because all nodes move in parallel, conflicting moves are filtered out.

A node's *volume* is its weighted degree. A *gain* is measured in edge weight: a gain of 1 increases modularity by
1 divided by the total edge weight.
"""

import logging
import math
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.graph.contraction import symmetrize_edges, contract_edges, map_to_roots
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordering import add_row_index
from clicksieve.sources.scratch import LoopState, materialize, materialize_job

log = logging.getLogger(__name__)

NODE = ("node_type", "node")
_END_VOLUMES = {"source": "volume", "target": "target_volume"}

# Maximum fraction of a move's gain that may be lost to concurrent moves to or from the same community.
GAIN_LOSS_TOLERANCE = 0.5

# Moves to or from a community are ordered into bands by gain per volume, then hashed into buckets within each band.
# This limits skew: a window partition holds only one bucket, or only the bucket totals of one community.
_BANDS_PER_DOUBLING = 8
_BUCKETS_PER_BAND = 1024


def typed_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes of a typed graph with their ``volume``.

    A typed edge has a positive integer ``weight``, and ``source`` and ``target`` structs of ``node_type`` and ``node``.
    """
    endpoints = edges.select(F.inline(F.array("source", "target")), "weight")
    return endpoints.groupBy(*NODE).agg(F.sum("weight").alias("volume"))


def find_communities(
    edges: DataFrame,
    source_types: Collection[str],
    seed: int = 42,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each node of a typed graph with its ``volume``, ``community`` and ``community_size``.

    ``source_types`` are the node types on one side of the bipartite graph. Communities are numbered from 0, largest
    first. The result is deterministic for a given graph and seed, and no community spans two connected components.

    Refinement repeats while an iteration increases modularity by more than ``tolerance``. The merge phases before and
    after it run until no merge of two communities would increase modularity.
    """
    edges = materialize(edges)
    total_volume = 2.0 * (edges.agg(F.sum("weight")).first()[0] or 1)
    nodes = materialize(add_row_index(typed_nodes(edges), NODE, "id")[0])
    links = materialize(_with_node_ids(edges, nodes))

    def merge_communities(df: DataFrame, community_links: DataFrame) -> DataFrame:
        return map_to_roots(
            df, "community", _build_merge_hierarchy(community_links, total_volume, seed)
        )

    def contract_and_merge(df: DataFrame) -> DataFrame:
        return merge_communities(
            df,
            materialize(
                _contract_weighted_edges(
                    links, df.select("id", "community").toDF("node", "parent")
                )
            ),
        )

    is_source = F.col("node_type").isin(*source_types).alias("is_source")
    members = LoopState(
        nodes.select("id", "volume", is_source, F.col("id").alias("community"))
    )
    members.advance(partial(merge_communities, community_links=links))
    modularity_delta = math.inf
    while modularity_delta > tolerance:
        modularity_delta = 0.0
        for side in (F.col("is_source"), ~F.col("is_source")):
            members.advance(
                partial(
                    _move_nodes, links, side=side, total_volume=total_volume, seed=seed
                )
            )
            modularity_delta += 2 * _total_gain(members.rows) / total_volume
    members.advance(contract_and_merge)

    sizes = members.rows.groupBy("community").agg(F.count("*").alias("community_size"))
    ranks, _ = add_row_index(
        sizes, [F.col("community_size").desc(), "community"], "rank"
    )
    assignments = join_lookup(
        nodes.join(members.rows.select("id", "community"), "id"),
        ranks,
        ["community"],
        "inner",
    )
    return assignments.select(
        *NODE, "volume", F.col("rank").alias("community"), "community_size"
    )


def _with_node_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    ids = nodes.select(*NODE, "id")
    for endpoint in ("source", "target"):
        edges = (
            join_lookup(edges.select("*", f"{endpoint}.*"), ids, NODE, "inner")
            .drop(endpoint, *NODE)
            .withColumnRenamed("id", endpoint)
        )
    return edges


def _total_gain(moves: DataFrame) -> float:
    return moves.agg(F.sum("gain")).first()[0] or 0.0


def _contract_weighted_edges(links: DataFrame, step: DataFrame) -> DataFrame:
    return (
        contract_edges(links, step)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_merge_hierarchy(
    links: DataFrame, total_volume: float, seed: int
) -> list[DataFrame]:
    """Return one merge step per level. Every merge increases modularity, and the loop stops when no merge would."""
    level, steps = LoopState(links), []
    level.advance(_with_volumes)
    while True:
        step = materialize_job(
            links.sparkSession,
            partial(_select_merges, level.rows, total_volume, seed + len(steps)),
        )
        gain = _total_gain(step)
        if not gain:
            return steps
        steps.append(step)
        log.info(
            "level %d raises modularity by about %.5f",
            len(steps),
            2 * gain / total_volume,
        )
        level.advance(partial(_build_next_level, step=step))


def _with_volumes(links: DataFrame) -> DataFrame:
    """Add the endpoint volumes, which later levels carry forward. Self-loops count towards volume and are dropped."""
    volumes = symmetrize_edges(links).groupBy("target").agg(F.sum("weight"))
    links = links.filter(F.col("source") != F.col("target"))
    for endpoint, volume_col in _END_VOLUMES.items():
        links = join_lookup(links, volumes.toDF(endpoint, volume_col), [endpoint])
    return links


def _swap_endpoints(links: DataFrame, should_swap: Column) -> DataFrame:
    """Swap the endpoints and their volumes on edges where ``should_swap`` is true."""
    opposite_cols = {
        "source": "target",
        "target": "source",
        "volume": "target_volume",
        "target_volume": "volume",
    }
    endpoint_cols = (
        F.when(should_swap, F.col(opposite)).otherwise(F.col(name)).alias(name)
        for name, opposite in opposite_cols.items()
    )
    return links.select(*endpoint_cols, "weight")


def _build_next_level(links: DataFrame, step: DataFrame) -> DataFrame:
    """Contract the edges and update their volumes. One join per endpoint looks up both its parent and new volume."""
    merged_volumes = step.groupBy("parent").agg(
        (F.max("target_volume") + F.sum("volume")).alias("grown")
    )
    node_updates = join_lookup(
        step.select("node", "parent"), merged_volumes, ["parent"]
    )
    node_updates = node_updates.unionByName(
        merged_volumes.withColumn("node", F.col("parent"))
    )
    for endpoint, volume_col in _END_VOLUMES.items():
        updated_cols = {
            endpoint: F.coalesce("parent", endpoint),
            volume_col: F.coalesce("grown", volume_col),
        }
        links = (
            join_lookup(
                links, node_updates.withColumnRenamed("node", endpoint), [endpoint]
            )
            .withColumns(updated_cols)
            .drop("parent", "grown")
        )
    canonical_links = _swap_endpoints(
        links.filter(F.col("source") != F.col("target")),
        F.col("source") > F.col("target"),
    )
    return canonical_links.groupBy(*_END_VOLUMES, *_END_VOLUMES.values()).agg(
        F.sum("weight").alias("weight")
    )


def _select_merges(links: DataFrame, total_volume: float, seed: int) -> DataFrame:
    """Select each node's highest-gain neighbour as its parent, if it has the larger volume and is not itself moving."""
    directed_links = _swap_endpoints(
        links.withColumn("is_reverse", F.explode(F.lit([False, True]))),
        F.col("is_reverse"),
    )

    source_hash = F.xxhash64(F.lit(seed), "source")
    target_hash = F.xxhash64(F.lit(seed), "target")
    volume_diff = F.col("target_volume") - F.col("volume")
    candidates = (
        directed_links.withColumn(
            "gain", _modularity_gain(F.col("target_volume"), total_volume)
        )
        .filter((F.col("source") != F.col("target")) & (F.col("gain") > 0))
        .groupBy("source")
        .agg(
            F.max(
                F.struct(
                    "gain",
                    target_hash.alias("draw"),
                    "target",
                    "target_volume",
                    "volume",
                )
            ).alias("best")
        )
        .select("source", "best.*")
        .filter((volume_diff > 0) | ((volume_diff == 0) & (target_hash > source_hash)))
    )
    feasible = join_lookup(
        candidates,
        candidates.select(F.col("source").alias("target")),
        ["target"],
        "left_anti",
        match_nulls=True,
    )
    accepted = _filter_conflicting_moves(feasible, "target", total_volume)
    return accepted.drop("draw").withColumnsRenamed(
        {"source": "node", "target": "parent"}
    )


def _move_nodes(
    links: DataFrame, members: DataFrame, side: Column, total_volume: float, seed: int
) -> DataFrame:
    """Move the nodes on one side of the graph to their highest-gain community. No two of these nodes are adjacent."""
    volumes = members.groupBy("community").agg(
        F.sum("volume").alias("community_volume")
    )
    active_nodes = join_lookup(members.filter(side), volumes, ["community"]).select(
        F.col("id").alias("source"),
        "volume",
        F.col("community").alias("home"),
        F.col("community_volume").alias("home_volume"),
    )
    neighbours = members.filter(~side).select(F.col("id").alias("target"), "community")
    community_weights = (
        join_lookup(symmetrize_edges(links), neighbours, ["target"], "inner")
        .groupBy("source", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current_community = F.col("community") == F.col("home")
    current_weight = fill_null(F.max(F.when(is_current_community, F.col("weight"))), 0)
    scored_target = F.struct(
        _modularity_gain(F.col("community_volume"), total_volume).alias("attraction"),
        F.xxhash64(F.lit(seed), "community").alias("draw"),
        F.col("community").alias("target"),
    )
    candidates = (
        join_lookup(
            join_lookup(community_weights, volumes, ["community"]),
            active_nodes,
            ["source"],
            "inner",
        )
        .groupBy(*active_nodes.columns)
        .agg(
            F.max(F.when(~is_current_community, scored_target)).alias("best"),
            current_weight.alias("weight"),
        )
        .select("*", "best.*")
        .withColumn(
            "gain",
            F.col("attraction")
            - _modularity_gain(F.col("home_volume") - F.col("volume"), total_volume),
        )
        .filter(F.col("gain") > 0)
    )
    moves = _filter_conflicting_moves(
        _filter_conflicting_moves(candidates, "target", total_volume),
        "home",
        total_volume,
    )
    members_with_moves = members.drop("gain").join(
        moves.select(F.col("source").alias("id"), "target", "gain"), "id", "left"
    )
    return members_with_moves.withColumn(
        "community", F.coalesce("target", "community")
    ).drop("target")


def _modularity_gain(other_volume: Column, total_volume: float) -> Column:
    """Return the ``weight`` between a node and a group of other nodes, minus the weight expected in a random graph."""
    return F.col("weight") - F.col("volume") * (other_volume / total_volume)


def _filter_conflicting_moves(
    moves: DataFrame, community_col: str, total_volume: float
) -> DataFrame:
    """Keep the moves that retain enough gain after higher-ranked moves to (or from) the same community are applied.

    Each gain assumes that no other node moves, so without this check all of a hub's neighbours would merge into it.
    """
    band = F.floor(F.log2(F.col("volume") / F.col("gain")) * _BANDS_PER_DOUBLING)
    bucket = band * _BUCKETS_PER_BAND + F.pmod(
        F.xxhash64("source"), F.lit(_BUCKETS_PER_BAND)
    )
    bucketed_moves = materialize(moves.withColumn("_lot", bucket))

    def preceding_volume(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("volume").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("volume")

    bucket_volumes = bucketed_moves.groupBy(community_col, "_lot").agg(
        F.sum("volume").alias("volume")
    )
    bucket_offsets = bucket_volumes.select(
        community_col, "_lot", preceding_volume([community_col], "_lot").alias("_ahead")
    )
    return (
        bucketed_moves.join(bucket_offsets, [community_col, "_lot"])
        .withColumn(
            "_ahead",
            F.col("_ahead") + preceding_volume([community_col, "_lot"], "source"),
        )
        .filter(
            F.col("volume") * (F.col("_ahead") / total_volume)
            < GAIN_LOSS_TOLERANCE * F.col("gain")
        )
        .select(*moves.columns)
    )
