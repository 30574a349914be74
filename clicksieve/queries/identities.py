"""Queries on the accounts, emails and devices in the enriched log."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.graph import identity_graph
from clicksieve.ml.ring_detection import classify_ring_addresses
from clicksieve.operators import identities
from clicksieve.sources.tables import read_table

_LOG_SQL = """
SELECT * REPLACE (nullif(lower(trim(email, ' ')), '') AS email, nullif(upper(trim(country, ' ')), '') AS country)
FROM enriched_log
"""


def identity_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs and device fingerprints shared by many accounts, and emails used on multiple devices."""
    return identities.find_identity_hubs(read_table(spark, data_dir, "enriched_log"))


IDENTITY_HUBS_SQL = f"""
WITH log AS ({_LOG_SQL})
SELECT * FROM (
    SELECT 'ip' AS hub_type, ip::VARCHAR AS hub, count(DISTINCT user_id) AS linked_count, count(*) AS click_count
    FROM log GROUP BY ALL
    UNION ALL SELECT 'device', device_fingerprint, count(DISTINCT user_id), count(*) FROM log GROUP BY ALL
    UNION ALL SELECT 'email', email, count(DISTINCT device_fingerprint), count(*) FROM log GROUP BY ALL
)
WHERE hub IS NOT NULL AND linked_count >= if(hub_type = 'email', 2, 20)
"""


def multi_country_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails with clicks from different countries within ten minutes."""
    return identities.find_multi_country_emails(
        read_table(spark, data_dir, "enriched_log")
    )


MULTI_COUNTRY_EMAILS_SQL = f"""
WITH log AS ({_LOG_SQL})
SELECT email, count(*) AS conflict_clicks, count(DISTINCT country) AS countries, min(click_time) AS first_conflict
FROM log click
WHERE EXISTS (
    FROM log other WHERE other.email = click.email AND other.country <> click.country
     AND abs(epoch_us(other.click_time) - epoch_us(click.click_time)) <= 600000000
)
GROUP BY ALL
"""


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mailboxes with multiple email variants that differ only by plus tags, dots or underscores."""
    return identities.find_email_variant_groups(
        read_table(spark, data_dir, "enriched_log")
    )


EMAIL_VARIANTS_SQL = f"""
SELECT name || '@' || parts[2] AS mailbox, count(DISTINCT email) AS variant_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT ip) AS ip_count, count(*) AS click_count
FROM (
    SELECT *, string_split(email, '@') AS parts, regexp_replace(split_part(parts[1], '+', 1), '[._]', '', 'g') AS name
    FROM ({_LOG_SQL})
)
WHERE len(parts) = 2 AND parts[2] <> '' AND name <> ''
GROUP BY ALL HAVING variant_count >= 2
"""


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into rings: connected components linked by shared devices or emails."""
    return identity_graph.identity_rings(read_table(spark, data_dir, "enriched_log"))


# Label propagation: IP and identifier nodes send the minimum IP seen so far to their neighbours until convergence.
IDENTITY_RINGS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT * FROM (
        SELECT ip, unnest(['email ' || email, 'device ' || device_fingerprint]) AS identifier FROM ({_LOG_SQL})
    ) WHERE ip IS NOT NULL AND identifier IS NOT NULL
), links AS (
    SELECT ip::VARCHAR AS sender, identifier AS receiver FROM uses UNION ALL SELECT identifier, ip::VARCHAR FROM uses
), smallest(node, ring_id) USING KEY (node) AS (
    SELECT DISTINCT ip::VARCHAR, ip FROM uses
    UNION ALL (
        SELECT receiver, min(news.ring_id)
        FROM smallest news JOIN links ON sender = news.node LEFT JOIN recurring.smallest known ON known.node = receiver
        WHERE known.ring_id IS NULL OR news.ring_id < known.ring_id
        GROUP BY receiver
    )
)
SELECT ip, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size
FROM (SELECT DISTINCT ip FROM uses) JOIN smallest ON node = ip::VARCHAR
QUALIFY ring_size >= 2
"""


def ring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ring's size, clicks, accounts, ads and example emails for review."""
    enriched_log = read_table(spark, data_dir, "enriched_log")
    return identity_graph.summarize_rings(
        enriched_log, identity_graph.identity_rings(enriched_log)
    )


RING_SUMMARY_SQL = f"""
SELECT ring_id, ring_size, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT ad_id) AS ad_count,
       ifnull(array_to_string(list_sort(list_distinct(list(email)))[:5], ','), '') AS example_emails
FROM ({_LOG_SQL}) JOIN ({IDENTITY_RINGS_SQL}) USING (ip)
GROUP BY ALL
"""


def identity_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the graph of IPs, emails, devices, campaigns and apps."""
    communities = identity_graph.identity_communities(
        read_table(spark, data_dir, "enriched_log")
    )
    return communities.select("node_type", "node", "community")


def ring_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each IP's probability of belonging to a fraud ring from its traffic and graph features."""
    return classify_ring_addresses(read_table(spark, data_dir, "enriched_log"))
