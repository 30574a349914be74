"""Bipartite graph of IP addresses and the ads they clicked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import as_indicator, all_not_null
from clicksieve.functions.rates import share
from clicksieve.graph.communities import NODE, find_communities, typed_nodes
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordering import get_top_rows

IP = "ip"
AD = "ad"


def click_edges(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into one edge per (IP, ad) pair, with its ``click_count``."""
    non_null_clicks = clicks.filter(all_not_null("ip_address", "ad_id"))
    return non_null_clicks.groupBy("ip_address", "ad_id").agg(
        F.count("*").alias("click_count")
    )


def _build_typed_edges(edges: DataFrame, weight: Column) -> DataFrame:
    return edges.select(
        F.struct(F.lit(IP).alias("node_type"), F.col("ip_address").alias("node")).alias(
            "source"
        ),
        F.struct(F.lit(AD).alias("node_type"), F.col("ad_id").alias("node")).alias(
            "target"
        ),
        weight.alias("weight"),
    )


def click_nodes(edges: DataFrame) -> DataFrame:
    """Return each node with its ``degree``. Nodes are typed "ip" or "ad" so that identical IDs do not collide."""
    return typed_nodes(_build_typed_edges(edges, F.lit(1))).withColumnRenamed(
        "volume", "degree"
    )


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, attribute: str
) -> DataFrame:
    """Join a node attribute onto both endpoints of each edge, as ``ip_<attribute>`` and ``ad_<attribute>``."""
    for node_type, join_key in ((IP, "ip_address"), (AD, "ad_id")):
        endpoints = nodes.filter(F.col("node_type") == node_type).select(
            F.col("node").alias(join_key),
            F.col(attribute).alias(f"{node_type}_{attribute}"),
        )
        edges = join_lookup(edges, endpoints, [join_key], "inner")
    return edges


def with_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the degrees of both endpoints to each edge."""
    return _join_node_attribute(edges, nodes, "degree")


def top_degree_ips(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` IPs by degree (number of distinct ads clicked)."""
    degrees = edges.groupBy("ip_address").agg(F.count("*").alias("connections"))
    return get_top_rows(degrees, "connections", k, ["ip_address"])


def ad_graph_features(edges: DataFrame) -> DataFrame:
    """Compute per-ad graph features that measure click concentration across IPs and the degrees of those IPs.

    ``click_concentration`` is the probability that two of the ad's clicks, sampled with replacement, share an IP.
    """
    degrees = edges.groupBy("ip_address").agg(F.count("*").alias("ip_degree"))
    total_clicks = F.sum("click_count")
    return (
        join_lookup(edges, degrees, ["ip_address"], "inner")
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("ad_degree"),
            F.avg(as_indicator(F.col("ip_degree") == 1)).alias("exclusive_ip_share"),
            F.avg("ip_degree").alias("mean_ip_degree"),
            (F.max("click_count") / total_clicks).alias("top_ip_share"),
            (F.sum(F.pow("click_count", 2)) / F.pow(total_clicks, 2)).alias(
                "click_concentration"
            ),
        )
    )


def first_seen(clicks: DataFrame, column: str, k: int) -> DataFrame:
    """Return the first ``k`` distinct IPs or ads in ingestion order."""
    first_clicks = (
        clicks.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.min("click_id").alias("first_click"))
    )
    return first_clicks.orderBy("first_click").limit(k).select(column)


def induced_subgraph(edges: DataFrame, ips: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the distinct edges between the given IPs and ads. ``edges`` may also be unaggregated clicks."""
    subgraph_edges = join_lookup(
        join_lookup(edges, ips, ["ip_address"], "left_semi"),
        ads,
        ["ad_id"],
        "left_semi",
    )
    return subgraph_edges.select("ip_address", "ad_id").distinct()


def click_communities(
    edges: DataFrame, weighted: bool = False, seed: int = 42
) -> DataFrame:
    """Detect communities of densely connected IPs and ads, which may indicate coordinated fraud."""
    return find_communities(
        _build_typed_edges(edges, F.col("click_count") if weighted else F.lit(1)),
        [IP],
        seed,
    )


def _community_fraud_rates(communities: DataFrame, performance: DataFrame) -> DataFrame:
    ad_report_counts = performance.groupBy(
        F.lit(AD).alias("node_type"), F.col("ad_id").alias("node")
    ).agg(F.count("*").alias("reports"), F.count_if("fraud").alias("frauds"))
    return (
        communities.join(ad_report_counts, list(NODE))
        .groupBy("community")
        .agg((F.sum("frauds") / F.sum("reports")).alias("community_fraud_rate"))
    )


def with_community_fraud_rate(
    communities: DataFrame, performance: DataFrame
) -> DataFrame:
    """Add the fraction of each community's ad performance reports flagged as fraud, or null if it has no reports."""
    return join_lookup(
        communities, _community_fraud_rates(communities, performance), ["community"]
    )


def community_summary(
    edges: DataFrame, communities: DataFrame, performance: DataFrame
) -> DataFrame:
    """Return one row per community with its size, total clicks from its IPs, and the reported fraud rate of its ads.

    Click farms form isolated, dense subgraphs. ``inside_click_share`` is the fraction of the community's clicks that
    target its own ads, and ``density`` is the fraction of its possible (IP, ad) pairs that have an edge.
    """
    is_intra_community = F.col("ip_community") == F.col("ad_community")
    traffic = (
        _join_node_attribute(edges, communities, "community")
        .groupBy(F.col("ip_community").alias("community"))
        .agg(
            F.sum("click_count").alias("clicks"),
            F.sum(F.when(is_intra_community, F.col("click_count"))).alias(
                "inside_clicks"
            ),
            F.count_if(is_intra_community).alias("inside_edges"),
        )
    )
    return (
        communities.groupBy("community")
        .agg(
            F.count_if(F.col("node_type") == IP).alias("ips"),
            F.count_if(F.col("node_type") == AD).alias("ads"),
        )
        .join(traffic, "community", "left")
        .join(_community_fraud_rates(communities, performance), "community", "left")
        .select(
            "community",
            "ips",
            "ads",
            F.zeroifnull("clicks").alias("clicks"),
            share("inside_clicks", "clicks").alias("inside_click_share"),
            share("inside_edges", F.col("ips").cast("double") * F.col("ads")).alias(
                "density"
            ),
            "community_fraud_rate",
        )
    )


def addresses_to_review(
    communities: DataFrame, summary: DataFrame, min_fraud_rate: float = 0.5
) -> DataFrame:
    """Return the IPs in communities with a fraud rate of at least ``min_fraud_rate``, with their community metrics."""
    ips = communities.filter(F.col("node_type") == IP).select(
        F.col("node").alias("ip_address"), "community"
    )
    return join_lookup(
        ips,
        summary.filter(F.col("community_fraud_rate") >= min_fraud_rate),
        ["community"],
        "inner",
    )
