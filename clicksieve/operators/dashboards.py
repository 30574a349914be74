"""Dashboard queries for IP address risk.

These are written in SQL because they are published as catalog views. ``{features}``, ``{snapshots}``, ``{clicks}``
and ``{ads}`` are placeholders for tables in a view and for DataFrames in ``run_dashboard_query``. IP and ad joins use
null-safe equality (``<=>``) for the reason given in ``joins.join_lookup``; the right-side join keys are never null.
"""

from pyspark.sql import DataFrame

DAILY_FRAUD_SUMMARY = """
SELECT {today} AS snapshot_date,
       count(*) AS total_ips,
       count_if(fraud_suspected) AS suspected_ips,
       CAST(try_divide(100.0 * count_if(fraud_suspected), count(*)) AS DECIMAL(18, 2)) AS suspected_ips_pct,
       avg(fraud_risk_score) AS avg_risk_score
FROM {features}
"""

HIGH_RISK_IPS = """
SELECT ip_address, total_clicks, total_conversions, click_to_conv_ratio, avg_time_between_clicks_sec,
       unique_devices_per_ip, avg_email_risk_score, fraud_risk_score, fraud_suspected
FROM {features}
WHERE fraud_suspected
ORDER BY fraud_risk_score DESC, total_clicks DESC, ip_address
"""

HIGH_RISK_DEVICE_DISTRIBUTION = """
WITH devices AS (SELECT ip_address, device_type, count(*) AS clicks_from_device FROM {clicks} GROUP BY ALL),
suspects AS (SELECT ip_address AS suspect FROM {features} WHERE fraud_suspected)
SELECT *
FROM devices LEFT SEMI JOIN suspects ON ip_address <=> suspect
ORDER BY clicks_from_device DESC, ip_address, device_type
"""

FRAUD_TREND = """
SELECT snapshot_date, avg(fraud_risk_score) AS avg_risk_score, count_if(fraud_suspected) AS suspected_ips
FROM {snapshots}
GROUP BY ALL
ORDER BY ALL
"""

# suspected_ips counts clicks from suspected IPs, so suspected_pct can exceed 100.
CAMPAIGN_FRAUD_IMPACT = """
WITH ad_traffic AS (
    SELECT ad_id AS clicked_ad, ip_address AS visitor, count(*) AS clicks
    FROM {clicks}
    GROUP BY ALL
),
campaign_traffic AS (
    SELECT campaign_name, visitor, sum(clicks) AS clicks
    FROM ad_traffic JOIN {ads} ON clicked_ad <=> ad_id
    GROUP BY ALL
),
impact AS (
    SELECT campaign_name,
           count(*) AS unique_ips,
           sum(if(fraud_suspected, clicks, 0)) AS suspected_ips,
           count_if(fraud_suspected) AS distinct_suspected_ips
    FROM campaign_traffic JOIN {features} ON visitor <=> ip_address
    GROUP BY ALL
)
SELECT campaign_name, unique_ips, suspected_ips,
       CAST(100.0 * suspected_ips / unique_ips AS DECIMAL(18, 2)) AS suspected_pct,
       distinct_suspected_ips
FROM impact
ORDER BY suspected_pct DESC, campaign_name
"""

DASHBOARD_VIEWS = {
    "daily_fraud_summary": DAILY_FRAUD_SUMMARY,
    "high_risk_ips": HIGH_RISK_IPS,
    "high_risk_device_distribution": HIGH_RISK_DEVICE_DISTRIBUTION,
    "fraud_trend": FRAUD_TREND,
    "campaign_fraud_impact": CAMPAIGN_FRAUD_IMPACT,
}


def run_dashboard_query(query: str, **tables: DataFrame) -> DataFrame:
    """Run a dashboard query on DataFrames without writing tables or publishing views."""
    return next(iter(tables.values())).sparkSession.sql(query, **tables)
