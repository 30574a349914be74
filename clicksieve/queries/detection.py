"""Queries that apply the fraud rules and report on the findings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import rules
from clicksieve.plans.detection import report_suspicious_traffic, save_findings
from clicksieve.queries.defaults import NOW, NOW_SQL
from clicksieve.sources.tables import read_table, read_tables
from clicksieve.sources.warehouse import Warehouse

_WEIGHTED_CLICKS_SQL = "click_count * coalesce(reports, 1) AS total_clicks_ip"


def _read_rule_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_clicks", "ad_performance")


def _build_findings_sql(
    select_list: str,
    suspect_ip: str = "999.999.999.999",
    reason: str = "Invalid IP",
    reason_col: str = "reason_invalid_ip",
) -> str:
    return f"""
    WITH counted AS (
        SELECT DISTINCT ad_id, ip_address, device_type,
               count(*) OVER (PARTITION BY ad_id, ip_address, device_type) AS click_count,
               count(ip_address) OVER (PARTITION BY ip_address) AS of_address,
               count(ad_id || ip_address) FILTER (click_time >= {NOW_SQL} - INTERVAL 1 MINUTE)
                   OVER (PARTITION BY ad_id, ip_address) AS of_last_minute
        FROM raw_clicks
    ), reported AS (
        SELECT ad_id, count(*) AS reports, bool_or(coalesce(ctr > 0.5, false))::INTEGER AS suspicious_ctr
        FROM ad_performance GROUP BY ALL
    )
    SELECT ad_id, ip_address, {select_list}, suspicious_ctr,
           if(of_address > 10, 'High IP usage', NULL) AS reason_ip,
           if(of_last_minute > 5, 'Burst clicks', NULL) AS reason_burst,
           if(device_type IS NULL, 'Missing device info', NULL) AS reason_missing_device,
           if(ip_address = '{suspect_ip}', '{reason}', NULL) AS {reason_col}
    FROM counted LEFT JOIN reported USING (ad_id)
    WHERE suspicious_ctr = 1 OR concat(reason_ip, reason_burst, reason_missing_device, {reason_col}) <> ''
    """


def detect_fraud(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Flag (ad, IP, device) groups using five explainable rules and save the findings as CSV."""
    return save_findings(
        Warehouse.fresh(spark), *_read_rule_inputs(spark, data_dir), now
    )


FINDINGS_SQL = _build_findings_sql(_WEIGHTED_CLICKS_SQL)


def detect_fraud_true_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the findings with their device type, counting each click once."""
    return rules.detect_fraud_true_counts(*_read_rule_inputs(spark, data_dir), now)


TRUE_COUNT_FINDINGS_SQL = _build_findings_sql("device_type, click_count")


def fraud_preview(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the top 20 findings by click volume, using the broadcast address as the suspect IP."""
    return rules.fraud_preview(*_read_rule_inputs(spark, data_dir), now)


FRAUD_PREVIEW_SQL = f"""
{_build_findings_sql(_WEIGHTED_CLICKS_SQL, "255.255.255.255", "Edge IP", "reason_edge_ip")}
ORDER BY total_clicks_ip DESC, ad_id, ip_address, suspicious_ctr, reason_ip, reason_burst, reason_missing_device
LIMIT 20
"""


def top_suspicious_ips(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the top 15 IPs by flagged click volume."""
    return rules.top_suspicious_ips(
        rules.detect_fraud(*_read_rule_inputs(spark, data_dir), now)
    )


TOP_SUSPICIOUS_IPS_SQL = f"""
SELECT ip_address, sum(total_clicks_ip)::BIGINT AS total_clicks_ip FROM ({FINDINGS_SQL})
WHERE ip_address IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""


def top_suspicious_ads(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the top 10 ads by flagged click volume."""
    return rules.top_suspicious_ads(
        rules.detect_fraud(*_read_rule_inputs(spark, data_dir), now)
    )


TOP_SUSPICIOUS_ADS_SQL = f"""
SELECT ad_id, sum(total_clicks_ip)::BIGINT AS total_clicks_ip FROM ({FINDINGS_SQL})
WHERE ad_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def suspicious_clicks(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all timestamped clicks from IPs flagged by the rules."""
    clicks, performance = _read_rule_inputs(spark, data_dir)
    return rules.suspicious_clicks(clicks, rules.detect_fraud(clicks, performance, now))


SUSPICIOUS_CLICKS_SQL = f"""
SELECT ad_id, ip_address, device_type, click_time
FROM raw_clicks SEMI JOIN ({FINDINGS_SQL}) USING (ip_address)
WHERE click_time IS NOT NULL
"""


def suspicious_traffic_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Save the findings, export the traffic report, and return hourly counts of suspicious clicks."""
    warehouse = Warehouse.fresh(spark)
    clicks, performance = _read_rule_inputs(spark, data_dir)
    save_findings(warehouse, clicks, performance, now)
    return report_suspicious_traffic(warehouse, clicks)


SUSPICIOUS_HOURS_SQL = f"""
WITH clicked AS (SELECT date_trunc('hour', click_time::TIMESTAMP) AS hour FROM ({SUSPICIOUS_CLICKS_SQL})),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS click_hour FROM clicked)
SELECT click_hour, count(hour) AS sus_clicks_per_hour FROM hours LEFT JOIN clicked ON hour = click_hour GROUP BY ALL
"""


def ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time clicks per IP, the metric used by the high IP usage rule."""
    return rules.ip_activity(read_table(spark, data_dir, "raw_clicks"))


IP_ACTIVITY_SQL = (
    "SELECT ip_address, count(click_id) AS total_clicks FROM raw_clicks GROUP BY ALL"
)
