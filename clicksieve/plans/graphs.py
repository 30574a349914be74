"""Jobs that store the click graph and its communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.graph import click_graph
from clicksieve.plans import layout
from clicksieve.sources.exports import export_csv, export_json
from clicksieve.sources.warehouse import Warehouse


def store_click_graph(warehouse: Warehouse, clicks: DataFrame) -> DataFrame:
    """Overwrite the graph's edges and typed nodes. Return the edges with their endpoint degrees."""
    warehouse.replace(layout.GRAPH_EDGES, click_graph.click_edges(clicks))
    edges = warehouse.read(layout.GRAPH_EDGES)
    warehouse.replace(layout.GRAPH_NODES, click_graph.click_nodes(edges))
    return click_graph.with_degrees(edges, warehouse.read(layout.GRAPH_NODES))


def store_click_communities(
    warehouse: Warehouse, edges: DataFrame, seed: int = 42
) -> DataFrame:
    """Overwrite the communities of the unweighted graph, and report node, edge and community counts."""
    assignments = click_graph.click_communities(edges, seed=seed)
    warehouse.replace(
        layout.GRAPH_COMMUNITIES, assignments.withColumnRenamed("volume", "degree")
    )
    communities = warehouse.read(layout.GRAPH_COMMUNITIES)
    summary = communities.agg(
        F.count("*").alias("nodes"),
        F.zeroifnull(
            F.sum(F.when(F.col("node_type") == click_graph.IP, F.col("degree")))
        ).alias("edges"),
        F.zeroifnull(F.max("community") + 1).alias("communities"),
    )
    export_json(summary, warehouse.path(layout.REPORTS, "click_graph"))
    return communities


def review_communities(
    warehouse: Warehouse,
    edges: DataFrame,
    communities: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Overwrite and return the per-community summary, and export the IPs in fraudulent communities for review."""
    warehouse.replace(
        layout.COMMUNITY_SUMMARY,
        click_graph.community_summary(edges, communities, performance),
    )
    summary = warehouse.read(layout.COMMUNITY_SUMMARY)
    addresses = click_graph.addresses_to_review(communities, summary)
    export_csv(addresses, warehouse.path(layout.EXPORTS, "addresses_to_review"))
    return summary
