"""Queries for click validation, geolocation and attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import traffic
from clicksieve.operators.cleaning import clean_clicks, clean_connections
from clicksieve.operators.downloads import summarize_publisher_downloads
from clicksieve.operators.ip_features import RiskRules
from clicksieve.plans import traffic as traffic_jobs
from clicksieve.plans.cleaning import RawTables
from clicksieve.queries import cleaning
from clicksieve.queries.defaults import NOW, NOW_SQL, DEFAULT_RISK
from clicksieve.queries.features import IP_FEATURES_SQL
from clicksieve.sources.tables import read_table, read_tables
from clicksieve.sources.warehouse import Warehouse


def filter_invalid_clicks(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    risk: RiskRules = DEFAULT_RISK,
) -> DataFrame:
    """Write valid and invalid clicks separately, and count them by verdict per advertiser and day."""
    return traffic_jobs.filter_invalid_clicks(
        Warehouse.fresh(spark), RawTables.from_folder(spark, data_dir), now, risk
    )


TRAFFIC_SUMMARY_SQL = f"""
WITH screened AS (
    SELECT *, CASE WHEN (click_time BETWEEN {NOW_SQL} - INTERVAL 10 YEAR AND {NOW_SQL} + INTERVAL 1 DAY) IS NOT TRUE
                   THEN 'bad_time'
                   WHEN ({cleaning.IS_VALID_IP_SQL}) IS NOT TRUE OR ip_address = '255.255.255.255' THEN 'bad_address'
                   WHEN regexp_matches(user_agent, 'bot|spider|crawler|curl|wget', 'i') THEN 'robot' END AS flaw
    FROM raw_clicks
), judged AS (
    SELECT ad_id, click_time::DATE AS click_date,
           coalesce(flaw, CASE WHEN row_number() OVER same_second > 1 THEN 'duplicate'
                               WHEN fraud_suspected THEN 'suspected' ELSE 'valid' END) AS verdict
    FROM screened LEFT JOIN ({IP_FEATURES_SQL}) USING (ip_address)
    WINDOW same_second AS (
        PARTITION BY flaw, ad_id, ip_address, date_trunc('second', click_time) ORDER BY click_time, click_id)
)
SELECT advertiser, click_date, count(*) AS total_clicks,
       {", ".join(f"count(*) FILTER (verdict = '{verdict}') AS {verdict}_clicks" for verdict in traffic.VERDICTS)}
FROM judged LEFT JOIN ({cleaning.STANDARD_ADS_SQL}) USING (ad_id) GROUP BY ALL
"""


def attribute_sign_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply last-click attribution to each sign-in, reporting the reason if it cannot be attributed."""
    connections, clicks = read_tables(spark, data_dir, "ad_connections", "raw_clicks")
    return traffic.attribute_sign_ins(
        clean_connections(connections), clean_clicks(clicks)
    )


ATTRIBUTED_SIGN_INS_SQL = f"""
SELECT DISTINCT ON (conn_id) conn_id,
       CASE WHEN sign_in.ad_id IS NULL OR sign_in.ip_address IS NULL OR connection_datetime IS NULL THEN 'incomplete'
            WHEN click_id IS NULL THEN 'no_click' ELSE 'attributed' END AS status,
       click_id, (epoch_us(connection_datetime) - epoch_us(click_time)) / 1e6 AS delay_sec
FROM ({cleaning.CLEAN_CONNECTIONS_SQL}) sign_in LEFT JOIN ({cleaning.CLEAN_CLICKS_SQL}) click
     ON sign_in.ad_id = click.ad_id AND sign_in.ip_address = click.ip_address AND click_time <= connection_datetime
ORDER BY click_time DESC, click_id
"""


def geo_enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each click's most likely country using a stored IP and subnet lookup built from the account log."""
    clicks, enriched_log = read_tables(spark, data_dir, "raw_clicks", "enriched_log")
    return traffic_jobs.locate_clicks(Warehouse.fresh(spark), clicks, enriched_log)


GEOLOCATED_CLICKS_SQL = f"""
WITH known AS (
    SELECT DISTINCT ON (size, network) size, network, country,
           seen / sum(seen) OVER (PARTITION BY size, network) AS country_share
    FROM (SELECT size, ip // size AS network, upper(trim(country, ' ')) AS country, count(*) AS seen
          FROM enriched_log, (VALUES (1), (256)) sizes(size)
          WHERE trim(country, ' ') <> '' AND ip BETWEEN 0 AND 4294967295 GROUP BY 1, 2, 3)
    ORDER BY seen DESC, country
), numbered AS (
    SELECT click_id, list_reduce(string_split(if({cleaning.IS_VALID_IP_SQL}, ip_address, NULL), '.')::BIGINT[],
                                 lambda high, octet: high * 256 + octet) AS number
    FROM raw_clicks
)
SELECT click_id,
       CASE WHEN number IS NULL THEN 'invalid' WHEN own.size = 1 THEN 'address'
            WHEN wider.size = 256 THEN 'block' ELSE 'unknown' END AS match_level,
       coalesce(own.country, wider.country) AS country,
       coalesce(own.country_share, wider.country_share) AS country_share
FROM numbered LEFT JOIN known own ON own.size = 1 AND own.network = number
LEFT JOIN known wider ON wider.size = 256 AND wider.network = number // 256
"""


def publisher_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's downloads, expected downloads for its app mix and median click-to-download delay."""
    return summarize_publisher_downloads(read_table(spark, data_dir, "enriched_log"))


PUBLISHER_DOWNLOADS_SQL = """
SELECT channel, count(*) AS clicks, count(DISTINCT ip) AS unique_ips, sum(is_attributed)::BIGINT AS downloads,
       avg(is_attributed) AS download_rate, sum(app_rate) AS expected_downloads,
       median(delay) FILTER (is_attributed = 1 AND delay >= 0) AS median_delay_sec
FROM (SELECT *, avg(is_attributed) OVER (PARTITION BY app) AS app_rate,
             (epoch_us(attributed_time) - epoch_us(click_time)) / 1e6 AS delay
      FROM enriched_log WHERE is_attributed IN (0, 1))
GROUP BY ALL
"""
