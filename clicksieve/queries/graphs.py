"""Queries on the bipartite click graph of IP addresses and ads."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.graph import click_graph
from clicksieve.plans.graphs import (
    review_communities,
    store_click_communities,
    store_click_graph,
)
from clicksieve.sources.scratch import materialize
from clicksieve.sources.tables import read_table
from clicksieve.sources.warehouse import Warehouse


def _load_click_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_graph.click_edges(read_table(spark, data_dir, "raw_clicks"))


def click_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click graph and return its edges with click counts and endpoint degrees."""
    return store_click_graph(
        Warehouse.fresh(spark), read_table(spark, data_dir, "raw_clicks")
    )


CLICK_EDGES_SQL = """
SELECT ip_address, ad_id, count(*) AS click_count,
       count(*) OVER (PARTITION BY ip_address) AS ip_degree, count(*) OVER (PARTITION BY ad_id) AS ad_degree
FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL GROUP BY ip_address, ad_id
"""


def top_degree_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 IPs by degree (number of distinct ads clicked)."""
    return click_graph.top_degree_ips(_load_click_edges(spark, data_dir))


TOP_DEGREE_IPS_SQL = f"""
SELECT DISTINCT ip_address, ip_degree AS connections FROM ({CLICK_EDGES_SQL}) ORDER BY 2 DESC, 1 LIMIT 10
"""


def ad_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's click concentration across IPs and degree statistics for those IPs."""
    return click_graph.ad_graph_features(
        materialize(_load_click_edges(spark, data_dir))
    )


AD_GRAPH_FEATURES_SQL = f"""
SELECT ad_id, ad_degree, count(*) FILTER (ip_degree = 1) / ad_degree AS exclusive_ip_share,
       avg(ip_degree) AS mean_ip_degree, max(share) AS top_ip_share, sum(share * share) AS click_concentration
FROM (SELECT *, click_count / sum(click_count) OVER (PARTITION BY ad_id) AS share FROM ({CLICK_EDGES_SQL}))
GROUP BY ad_id, ad_degree
"""


def induced_subgraph(
    spark: SparkSession, data_dir: str, addresses: int = 20, ads: int = 10
) -> DataFrame:
    """Return a subgraph small enough to plot, induced by the first IPs and ads seen."""
    clicks = read_table(spark, data_dir, "raw_clicks")
    nodes = click_graph.first_seen(
        clicks, "ip_address", addresses
    ), click_graph.first_seen(clicks, "ad_id", ads)
    return click_graph.induced_subgraph(clicks, *nodes)


INDUCED_SUBGRAPH_SQL = f"""
SELECT ip_address, ad_id FROM ({CLICK_EDGES_SQL})
WHERE ip_address IN (
    SELECT ip_address FROM raw_clicks WHERE ip_address IS NOT NULL GROUP BY 1 ORDER BY min(click_id) LIMIT 20
) AND ad_id IN (SELECT ad_id FROM raw_clicks WHERE ad_id IS NOT NULL GROUP BY 1 ORDER BY min(click_id) LIMIT 10)
"""


def click_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and write communities of IPs and ads that may indicate coordinated fraud."""
    communities = store_click_communities(
        Warehouse.fresh(spark), _load_click_edges(spark, data_dir)
    )
    return communities.select("node_type", "node", "community")


def community_fraud_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the click-weighted graph and add the reported fraud rate of each community's ads."""
    communities = materialize(
        click_graph.click_communities(_load_click_edges(spark, data_dir), weighted=True)
    )
    performance = read_table(spark, data_dir, "ad_performance")
    return click_graph.with_community_fraud_rate(
        communities, performance
    ).withColumnRenamed("volume", "node_clicks")


def community_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each community's isolation, density and fraud rate, and export candidate IPs for review."""
    edges = materialize(_load_click_edges(spark, data_dir))
    performance = read_table(spark, data_dir, "ad_performance")
    communities = materialize(click_graph.click_communities(edges, weighted=True))
    return review_communities(Warehouse.fresh(spark), edges, communities, performance)
