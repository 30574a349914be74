"""Queries that build fraud features per day, ad and IP address."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import ip_features
from clicksieve.operators.cleaning import clean_clicks, clean_connections
from clicksieve.operators.ip_features import RiskRules
from clicksieve.plans import features
from clicksieve.queries import cleaning
from clicksieve.queries.defaults import NOW, NOW_SQL, DEFAULT_RISK, TEMPORARY_DOMAINS
from clicksieve.queries.timelines import TRAILING_COUNTS_SQL
from clicksieve.sources.tables import read_tables
from clicksieve.sources.warehouse import Warehouse

_IS_RISKY_SQL = (
    r"regexp_matches(coalesce(email, ''), '(burnbox|tossmail|dropinbox)\.example')"
)


def load_clean_risk_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the inputs for IP features: cleaned clicks, ad performance and cleaned connections."""
    clicks, performance, connections = read_tables(
        spark, data_dir, "raw_clicks", "ad_performance", "ad_connections"
    )
    return clean_clicks(clicks), performance, clean_connections(connections)


def build_fraud_signals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build and write daily signals per ad and IP: volume, bursts, night click rate and recent performance."""
    clicks, performance = read_tables(spark, data_dir, "raw_clicks", "ad_performance")
    return features.update_fraud_signals(
        Warehouse.fresh(spark), clicks, performance, now
    )


def rounded_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Return SQL for a ratio rounded half away from zero, using integers because DuckDB divides decimals as doubles."""
    dividend = f"(({numerator}) * 10000::BIGINT)::HUGEINT * {10**scale}"
    divisor = f"nullif({denominator}, 0)::HUGEINT * 10000"
    unscaled_value = (
        f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({unscaled_value})::BIGINT * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def build_signals_sql(now: str) -> str:
    """Return SQL for the daily signals as of the timestamp expression ``now``."""
    return f"""
    WITH clicks AS (
        SELECT *, click_time::DATE AS as_of_date FROM raw_clicks JOIN ({TRAILING_COUNTS_SQL}) USING (click_id)
        WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL
    ), days AS (
        SELECT as_of_date, ad_id, ip_address, count(*) AS clicks_day,
               len(list_distinct(list(device_type))) AS uniq_devices_day,
               len(list_distinct(list(referrer_url))) AS uniq_referrers_day,
               max(cnt_5min) AS burst_max_5min,
               count(*) FILTER (hour(click_time) < 6) AS at_night,
               max(click_time) >= {now} - INTERVAL 24 HOUR AS is_recent
        FROM clicks GROUP BY ALL
    ), week AS (
        SELECT ad_id, {rounded_ratio_sql("sum(ctr)", "count(ctr)", 6, 4)} AS mean_ctr,
               {rounded_ratio_sql("sum(conversion_rate)", "count(conversion_rate)", 6, 4)} AS mean_conversion,
               2 * sum(ctr) > count(ctr) AS is_high
        FROM ad_performance WHERE date >= ({now})::DATE - 7 GROUP BY ALL
    )
    SELECT days.* EXCLUDE (at_night, is_recent),
           greatest(1, count(*) FILTER (is_recent) OVER (PARTITION BY as_of_date, ip_address)) AS uniq_ads_ip_24h,
           ifnull(mean_ctr, 0)::DECIMAL(6, 4) AS ctr_7d,
           ifnull(mean_conversion, 0)::DECIMAL(6, 4) AS conv_rate_7d,
           {rounded_ratio_sql("at_night", "clicks_day", 6, 4)} AS night_click_rate,
           ip_address = '255.255.255.255' AS invalid_ip_flag,
           uniq_devices_day = 0 AS missing_device_flag,
           is_high IS TRUE AS suspicious_ctr_flag
    FROM days LEFT JOIN week USING (ad_id)
    """


FRAUD_SIGNALS_SQL = build_signals_sql(NOW_SQL)


def build_ad_features(
    spark: SparkSession,
    data_dir: str,
    temporary_domains: Sequence[str] = TEMPORARY_DOMAINS,
) -> DataFrame:
    """Build, write and export per-ad features: reach, time between clicks, repeat IPs and disposable emails."""
    return features.store_ad_features(
        Warehouse.fresh(spark),
        cleaning.standardize_ads(spark, data_dir),
        cleaning.valid_clicks(spark, data_dir),
        cleaning.valid_connections(spark, data_dir),
        temporary_domains,
    )


AD_FEATURES_SQL = f"""
WITH clicks AS (
    SELECT *, count(*) OVER (PARTITION BY ad_id, ip_address) AS of_pair,
           (epoch_us(click_time) - epoch_us(lag(click_time) OVER (PARTITION BY ad_id ORDER BY click_time))) / 1e6 AS gap
    FROM ({cleaning.VALID_CLICKS_SQL}) WHERE ad_id IS NOT NULL
), sign_ins AS (
    SELECT ad_id, avg(ifnull(split_part(email, '@', 2) IN {TEMPORARY_DOMAINS}, false)::INTEGER) AS temporary_share,
           max(ads_of_address) FILTER (ip_address IS NOT NULL) AS most_ads
    FROM (SELECT *, count(DISTINCT ad_id) OVER (PARTITION BY ip_address) AS ads_of_address
          FROM ({cleaning.VALID_CONNECTIONS_SQL}))
    GROUP BY ALL
)
SELECT ad_id, count(*) AS total_clicks, count(DISTINCT ip_address) AS unique_ips, advertiser, category,
       count(*) / count(DISTINCT ip_address) AS clicks_per_unique_ip,
       ifnull(avg(gap), 0) AS avg_time_between_clicks,
       ifnull(median(gap), 0) AS median_time_between_clicks,
       count(DISTINCT ip_address) FILTER (of_pair > 10) / count(DISTINCT ip_address) AS ratio_suspicious_ips,
       ifnull(max(temporary_share), 0) AS ratio_temp_emails,
       ifnull(max(most_ads), 0) AS max_ads_per_ip,
       avg((device_type IS NULL)::INTEGER) AS ratio_invalid_devices,
       avg((ip_address = '255.255.255.255')::INTEGER) AS ratio_broadcast_ips
FROM clicks LEFT JOIN sign_ins USING (ad_id) LEFT JOIN ({cleaning.STANDARD_ADS_SQL}) USING (ad_id)
GROUP BY ALL
"""


def build_ip_features(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Build and write the features, four risk flags and risk score for each IP."""
    features_df = features.store_ip_features(
        Warehouse.fresh(spark), *load_clean_risk_inputs(spark, data_dir), risk
    )
    return ip_features.with_bigint_totals(features_df)


def _build_risk_score_sql(metrics_sql: str) -> str:
    return f"""
    SELECT ip_address, total_clicks, total_conversions,
           if(total_conversions > 0, total_clicks / total_conversions, 'Infinity'::DOUBLE) AS click_to_conv_ratio,
           avg_time_between_clicks_sec, unique_devices_per_ip, avg_email_risk_score,
           click_to_conv_ratio > 50 AS flag_high_click_to_conv_ratio,
           (avg_time_between_clicks_sec < 5) IS TRUE AS flag_short_avg_time_between_clicks,
           unique_devices_per_ip > 5 AS flag_many_devices_per_ip,
           avg_email_risk_score > 0.5 AS flag_high_email_risk,
           flag_high_click_to_conv_ratio::INTEGER + flag_short_avg_time_between_clicks::INTEGER
               + flag_many_devices_per_ip::INTEGER + flag_high_email_risk::INTEGER AS fraud_risk_score,
           fraud_risk_score >= 2 AS fraud_suspected
    FROM ({metrics_sql})
    """


_MEAN_GAP_SQL = "(epoch_us(max(click_time)) - epoch_us(min(click_time))) / 1e6 / nullif({rows} - 1, 0)"

# Clicks and performance join at row level. Connections are pre-aggregated per ad, as only their risk flag matters.
IP_FEATURES_SQL = _build_risk_score_sql(f"""
    SELECT ip_address, sum(copies * ifnull(clicks, 0))::BIGINT AS total_clicks,
           sum(copies * ifnull(conversions, 0))::BIGINT AS total_conversions,
           {_MEAN_GAP_SQL.format(rows="sum(copies)")} AS avg_time_between_clicks_sec,
           count(DISTINCT device_type) AS unique_devices_per_ip,
           sum(copies * is_risky::INTEGER) / sum(copies) AS avg_email_risk_score
    FROM ({cleaning.CLEAN_CLICKS_SQL})
    JOIN ad_performance USING (ad_id)
    JOIN (SELECT ad_id, {_IS_RISKY_SQL} AS is_risky, count(*) AS copies
          FROM ({cleaning.CLEAN_CONNECTIONS_SQL}) GROUP BY ALL) USING (ad_id)
    WHERE ip_address IS NOT NULL
    GROUP BY ALL
""")


def ip_features_own_traffic(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Score each IP from its own clicks and connections, avoiding join fan-out that overweights high-traffic ads."""
    return ip_features.compute_own_traffic_features(
        *load_clean_risk_inputs(spark, data_dir), risk
    )


_OWN_TRAFFIC_SQL = f"""
    WITH clicked AS ({cleaning.CLEAN_CLICKS_SQL}),
    reported AS (
        SELECT ip_address, sum(clicks) AS reported_clicks, sum(conversions) AS reported_conversions
        FROM (SELECT DISTINCT ip_address, ad_id FROM clicked) JOIN ad_performance USING (ad_id) GROUP BY ALL
    ), emails AS (
        SELECT ip_address, avg({_IS_RISKY_SQL}::INTEGER) AS risk FROM ({cleaning.CLEAN_CONNECTIONS_SQL}) GROUP BY ALL
    )
    SELECT ip_address, ifnull(max(reported_clicks), 0)::BIGINT AS total_clicks,
           ifnull(max(reported_conversions), 0)::BIGINT AS total_conversions,
           {_MEAN_GAP_SQL.format(rows="count(*)")} AS avg_time_between_clicks_sec,
           count(DISTINCT device_type) AS unique_devices_per_ip, ifnull(max(risk), 0) AS avg_email_risk_score
    FROM clicked LEFT JOIN reported USING (ip_address) LEFT JOIN emails USING (ip_address)
    WHERE ip_address IS NOT NULL
    GROUP BY ALL
"""
OWN_TRAFFIC_FEATURES_SQL = (
    f"SELECT * NOT LIKE 'flag%' FROM ({_build_risk_score_sql(_OWN_TRAFFIC_SQL)})"
)


def subnet_reputation(
    spark: SparkSession, data_dir: str, risk: RiskRules = DEFAULT_RISK
) -> DataFrame:
    """Aggregate risk scores by /24 subnet, scoring each IP on its own traffic."""
    return ip_features.compute_subnet_reputation(
        ip_features_own_traffic(spark, data_dir, risk)
    )


SUBNET_REPUTATION_SQL = f"""
SELECT array_to_string(try_cast(string_split(ip_address, '.') AS INTEGER[])[:3], '.') || '.0/24' AS subnet,
       count(*) AS total_ips, count(*) FILTER (fraud_suspected) AS suspected_ips,
       avg(fraud_risk_score) AS avg_risk_score, max(fraud_risk_score) AS max_risk_score
FROM ({OWN_TRAFFIC_FEATURES_SQL})
WHERE {cleaning.IS_VALID_IP_SQL}
GROUP BY ALL
"""
