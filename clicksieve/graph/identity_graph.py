"""The graph of who is behind the clicks: addresses, emails, devices, campaigns and apps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.graph.communities import find_communities
from clicksieve.graph.components import connected_components
from clicksieve.operators.identities import with_normalized_email
from clicksieve.operators.joins import join_lookup

NODE_COLUMNS = {
    "ip": "ip",
    "email": "email",
    "device": "device_fingerprint",
    "campaign": "ad_id",
    "app": "app",
}
# Every edge has an email or a device at exactly one end, which makes the graph bipartite.
EDGE_TYPES = (
    ("email", "ip"),
    ("device", "ip"),
    ("email", "campaign"),
    ("device", "app"),
)
IDENTIFIER_TYPES = ("email", "device")


def _node_struct(node_type: str) -> Column:
    return F.struct(
        F.lit(node_type).alias("node_type"),
        F.col(NODE_COLUMNS[node_type]).cast("string").alias("node"),
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """The distinct typed edges that the rows of the enriched log give, each of weight 1."""
    edges = (
        F.struct(
            _node_struct(source).alias("source"), _node_struct(target).alias("target")
        )
        for source, target in EDGE_TYPES
    )
    return (
        with_normalized_email(log)
        .select(F.inline(F.array(*edges)))
        .filter(all_not_null("source.node", "target.node"))
        .distinct()
        .withColumn("weight", F.lit(1))
    )


def identity_communities(log: DataFrame, seed: int = 42) -> DataFrame:
    """Communities in the identity graph."""
    return find_communities(identity_edges(log), IDENTIFIER_TYPES, seed)


def address_identifiers(log: DataFrame) -> DataFrame:
    """The distinct emails and device fingerprints of each ``ip``, as ``node_type`` and ``node``."""
    identifiers = F.inline(
        F.array(*(_node_struct(node_type) for node_type in IDENTIFIER_TYPES))
    )
    return (
        with_normalized_email(log)
        .select("ip", identifiers)
        .filter(all_not_null("ip", "node"))
        .distinct()
    )


def identity_rings(log: DataFrame) -> DataFrame:
    """The addresses that shared emails or devices tie to others, over any number of hops.

    Each address is linked only to the smallest address that shares an identifier with it. That connects the same
    addresses as linking all pairs would, with one link per use however common the identifier is.
    """
    identifiers = address_identifiers(log)
    anchors = identifiers.groupBy("node_type", "node").agg(F.min("ip").alias("target"))
    links = join_lookup(
        identifiers, anchors, ["node_type", "node"], "inner"
    ).withColumnRenamed("ip", "source")
    return connected_components(links).toDF("ip", "ring_id", "ring_size")


def summarize_rings(log: DataFrame, rings: DataFrame, examples: int = 5) -> DataFrame:
    """Per ring: its size, clicks, accounts and ads, and its alphabetically first emails."""
    clicks = join_lookup(with_normalized_email(log), rings, ["ip"], "inner")
    totals = clicks.groupBy("ring_id").agg(
        F.max("ring_size").alias("ring_size"),
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("ad_id").alias("ad_count"),
    )
    # The rank filter also runs before the shuffle, so a huge ring sends a few emails per task.
    first_emails = (
        clicks.filter(all_not_null("email"))
        .select("ring_id", "email")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("ring_id").orderBy("email"))
        )
        .filter(F.col("rank") <= examples)
        .groupBy("ring_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("email")), ",").alias(
                "example_emails"
            )
        )
    )
    return totals.join(first_emails, "ring_id", "left").withColumn(
        "example_emails", fill_null("example_emails", "")
    )
