"""Campaign and traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import reports
from clicksieve.operators.cleaning import standardize_names
from clicksieve.queries.cleaning import (
    STANDARD_ADS_SQL,
    VALID_CLICKS_SQL,
    VALID_PERFORMANCE_SQL,
    valid_clicks,
    valid_performance,
)
from clicksieve.queries.features import rounded_ratio_sql
from clicksieve.sources.tables import read_table

_PER_CAMPAIGN_SQL = f"FROM ({VALID_PERFORMANCE_SQL}) JOIN ({STANDARD_ADS_SQL}) USING (ad_id) GROUP BY ALL"


def _load_campaign_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return standardize_names(read_table(spark, data_dir, "ads")), valid_performance(
        spark, data_dir
    )


def campaign_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate per campaign and day."""
    return reports.campaign_daily_ctr(*_load_campaign_inputs(spark, data_dir))


CAMPAIGN_DAILY_CTR_SQL = f"""
SELECT campaign_name, date, sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       {rounded_ratio_sql("sum(clicks)", "sum(impressions)", 18, 4)} AS ctr
{_PER_CAMPAIGN_SQL}
"""


def campaign_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of daily performance rows flagged as fraud per campaign."""
    return reports.campaign_fraud_rate(*_load_campaign_inputs(spark, data_dir))


CAMPAIGN_FRAUD_RATE_SQL = f"""
SELECT campaign_name, {rounded_ratio_sql("100 * count(*) FILTER (fraud)", "count(*)", 18, 2)} AS fraud_rate_pct
{_PER_CAMPAIGN_SQL}
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, conversions and conversion rate (as a percentage) per campaign."""
    return reports.conversion_funnel(*_load_campaign_inputs(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
SELECT campaign_name, sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions,
       {rounded_ratio_sql("100 * sum(conversions)", "sum(clicks)", 18, 2)} AS conversion_rate_pct
{_PER_CAMPAIGN_SQL}
"""


def campaign_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bounce rate per campaign, as a percentage."""
    return reports.campaign_bounce_rate(*_load_campaign_inputs(spark, data_dir))


CAMPAIGN_BOUNCE_RATE_SQL = f"""
SELECT campaign_name, {rounded_ratio_sql("100 * sum(bounce_rate)", "count(bounce_rate)", 18, 2)} AS avg_bounce_rate_pct
{_PER_CAMPAIGN_SQL}
"""


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by valid clicks, with the number of distinct ads each clicked."""
    return reports.top_ips(valid_clicks(spark, data_dir))


TOP_IPS_SQL = f"""
SELECT ip_address, sum(clicks)::BIGINT AS total_clicks, count(ad_id) AS ads_clicked
FROM (SELECT ip_address, ad_id, count(*) AS clicks FROM ({VALID_CLICKS_SQL}) GROUP BY ALL)
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid clicks per device type, ignoring case and surrounding whitespace."""
    return reports.device_distribution(valid_clicks(spark, data_dir))


DEVICE_DISTRIBUTION_SQL = f"""
SELECT device_type AS device_type_clean, count(*) AS clicks FROM ({VALID_CLICKS_SQL}) GROUP BY ALL
"""


def rapid_multi_ad_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that connected to more than three ads and whose entire history spans under ten minutes."""
    return reports.rapid_multi_ad_ips(read_table(spark, data_dir, "ad_connections"))


RAPID_IPS_SQL = """
SELECT ip_address, list_unique(ads)::BIGINT AS ads_clicked, list_min(times) AS first_seen, list_max(times) AS last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 60e6 AS minutes_span
FROM (SELECT ip_address, list(ad_id) AS ads, list(connection_datetime) AS times FROM ad_connections GROUP BY ALL)
WHERE ads_clicked > 3 AND minutes_span < 10
"""
