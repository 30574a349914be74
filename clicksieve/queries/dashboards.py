"""Queries for the fraud dashboards."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.times import as_utc
from clicksieve.operators import dashboards
from clicksieve.operators.cleaning import standardize_names
from clicksieve.operators.ip_features import RiskRules, ip_features, with_bigint_totals
from clicksieve.plans import layout
from clicksieve.plans.features import snapshot_ip_features
from clicksieve.plans.publishing import dashboard_name, publish_dashboards
from clicksieve.queries.cleaning import (
    STANDARD_ADS_SQL,
    VALID_CLICKS_SQL,
    standardize_ads,
    valid_clicks,
)
from clicksieve.queries.defaults import NOW, NOW_SQL, DEFAULT_RISK
from clicksieve.queries.features import (
    IP_FEATURES_SQL,
    load_clean_risk_inputs,
    rounded_ratio_sql,
)
from clicksieve.sources.tables import read_table
from clicksieve.sources.warehouse import Warehouse

TREND_DAYS = 7


def _compute_ip_features(
    spark: SparkSession, data_dir: str, risk: RiskRules
) -> DataFrame:
    return ip_features(*load_clean_risk_inputs(spark, data_dir), risk)


def publish_bi_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    risk: RiskRules = DEFAULT_RISK,
) -> DataFrame:
    """Write the dashboard source tables, publish the five views, and return the daily summary view."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace_all(
        {
            layout.VALID_ADS: standardize_ads(spark, data_dir),
            layout.VALID_CLICKS: valid_clicks(spark, data_dir),
            layout.IP_FEATURES: _compute_ip_features(spark, data_dir, risk),
        }
    )
    publish_dashboards(warehouse, as_utc(now).date())
    return spark.table(dashboard_name(warehouse, "daily_fraud_summary"))


DAILY_SUMMARY_SQL = f"""
SELECT {NOW_SQL}::DATE AS snapshot_date, count(*) AS total_ips, count(*) FILTER (fraud_suspected) AS suspected_ips,
       {rounded_ratio_sql("100 * suspected_ips", "total_ips", 18, 2)} AS suspected_ips_pct,
       avg(fraud_risk_score) AS avg_risk_score
FROM ({IP_FEATURES_SQL})
"""


def high_risk_ips(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Return suspected IPs and their scoring features, ordered by descending risk."""
    return with_bigint_totals(
        dashboards.run_dashboard_query(
            dashboards.HIGH_RISK_IPS,
            features=_compute_ip_features(spark, data_dir, risk),
        )
    )


HIGH_RISK_IPS_SQL = (
    f"SELECT * NOT LIKE 'flag%' FROM ({IP_FEATURES_SQL}) WHERE fraud_suspected"
)


def high_risk_device_distribution(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Count valid clicks per device type for each suspected IP."""
    return dashboards.run_dashboard_query(
        dashboards.HIGH_RISK_DEVICE_DISTRIBUTION,
        features=_compute_ip_features(spark, data_dir, risk),
        clicks=valid_clicks(spark, data_dir),
    )


HIGH_RISK_DEVICES_SQL = f"""
SELECT ip_address, device_type, count(*) AS clicks_from_device
FROM ({VALID_CLICKS_SQL}) JOIN ({HIGH_RISK_IPS_SQL}) USING (ip_address) GROUP BY ALL
"""


def campaign_fraud_impact(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Measure how much of each campaign's traffic comes from suspected IPs."""
    return dashboards.run_dashboard_query(
        dashboards.CAMPAIGN_FRAUD_IMPACT,
        features=_compute_ip_features(spark, data_dir, risk),
        clicks=valid_clicks(spark, data_dir),
        ads=standardize_names(read_table(spark, data_dir, "ads")),
    )


CAMPAIGN_IMPACT_SQL = f"""
SELECT campaign_name, count(DISTINCT ip_address) AS unique_ips, count(*) FILTER (fraud_suspected) AS suspected_ips,
       {rounded_ratio_sql("100 * suspected_ips", "unique_ips", 18, 2)} AS suspected_pct,
       count(DISTINCT ip_address) FILTER (fraud_suspected) AS distinct_suspected_ips
FROM ({VALID_CLICKS_SQL}) JOIN ({STANDARD_ADS_SQL}) USING (ad_id) JOIN ({IP_FEATURES_SQL}) USING (ip_address)
GROUP BY campaign_name
"""


def fraud_trend(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    risk: RiskRules = DEFAULT_RISK,
) -> DataFrame:
    """Write daily IP feature snapshots for the last seven days and return the risk trend."""
    dates = [
        as_utc(now).date() - timedelta(days=days_ago) for days_ago in range(TREND_DAYS)
    ]
    snapshots = snapshot_ip_features(
        Warehouse.fresh(spark), *load_clean_risk_inputs(spark, data_dir), dates, risk
    )
    return dashboards.run_dashboard_query(dashboards.FRAUD_TREND, snapshots=snapshots)


FRAUD_TREND_SQL = " UNION ALL ".join(
    f"""(
    WITH raw_clicks AS (FROM raw_clicks WHERE click_time < {snapshot_date}),
         ad_performance AS (FROM ad_performance WHERE date < {snapshot_date}),
         ad_connections AS (FROM ad_connections WHERE connection_datetime < {snapshot_date})
    SELECT {snapshot_date} AS snapshot_date, avg(fraud_risk_score) AS avg_risk_score,
           count(*) FILTER (fraud_suspected) AS suspected_ips
    FROM ({IP_FEATURES_SQL}) HAVING count(*) > 0
    )"""
    for snapshot_date in (
        f"({NOW_SQL}::DATE - {days_ago})" for days_ago in range(TREND_DAYS)
    )
)
