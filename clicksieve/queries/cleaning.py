"""Queries that clean, validate and stage the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators import cleaning, staging
from clicksieve.operators.categories import normalize_categories_fuzzy
from clicksieve.operators.numbers import coerce_numbers, find_numeric_string_columns
from clicksieve.plans import cleaning as cleaning_jobs
from clicksieve.plans import layout
from clicksieve.plans.cleaning import RawTables
from clicksieve.queries.defaults import NOW, NOW_SQL
from clicksieve.schemas import LOG_FIELDS_SCHEMA
from clicksieve.sources.click_log import HEADER, parse_lines
from clicksieve.sources.tables import read_table
from clicksieve.sources.warehouse import Warehouse


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def _capitalize_sql(expr: str, word_chars: str = r"\pL\pN") -> str:
    tokens = f"regexp_extract_all({expr}, '[{word_chars}]+|[^{word_chars}]+')"
    return f"if({expr} = '', '', array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN {tokens}], ''))"


_CLEAN_IP_SQL = f"nullif({strip_whitespace_sql('ip_address')}, '999.999.999.999')"
_CLEAN_EMAIL_SQL = r"""nullif(regexp_extract(
    regexp_replace(replace(replace(lower(email), '(at)', '@'), '[at]', '@'), '[^a-z0-9@._-]', '', 'g'),
    '^[a-z0-9._-]+@[a-z0-9.-]+\.[a-z]{2,}$'), '')"""
_DOTTED_QUAD_SQL = r"regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')"


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cleaned tables and return the cleaned clicks."""
    warehouse = Warehouse.fresh(spark)
    cleaning_jobs.build_clean_layer(warehouse, RawTables.from_folder(spark, data_dir))
    return warehouse.read(layout.CLEAN_CLICKS)


CLEAN_CLICKS_SQL = rf"""
SELECT click_id, ad_id, {_CLEAN_IP_SQL} AS ip_address,
       CASE WHEN device ILIKE '%mobile%' THEN 'Mobile'
            WHEN device ILIKE '%desk%' THEN 'Desktop'
            WHEN device <> '' THEN {_capitalize_sql("device", r"\pL")} END AS device_type,
       click_time, referrer_url, user_agent, NULL::VARCHAR AS email
FROM (SELECT *, {strip_whitespace_sql("device_type")} AS device FROM raw_clicks)
WHERE click_time IS NOT NULL
"""


def clean_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections with normalized IPs and repaired emails, as used by features and models."""
    return cleaning.clean_connections(read_table(spark, data_dir, "ad_connections"))


CLEAN_CONNECTIONS_SQL = f"""
SELECT * REPLACE ({_CLEAN_IP_SQL} AS ip_address, {_CLEAN_EMAIL_SQL} AS email) FROM ad_connections
"""


def clean_connection_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection with its original and repaired email, flagging emails that cannot be repaired."""
    return cleaning.audit_emails(read_table(spark, data_dir, "ad_connections"))


AUDITED_EMAILS_SQL = f"""
SELECT *, {_CLEAN_EMAIL_SQL} AS email_clean, email_clean IS NULL AS invalid_email_flag FROM ad_connections
"""


def invalid_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audited connections and export counts of invalid, repaired and unchanged emails."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace(
        layout.STAGED_CONNECTIONS, clean_connection_emails(spark, data_dir)
    )
    return cleaning_jobs.report_emails(warehouse)


EMAIL_COUNTS_SQL = f"""
SELECT count(*) AS total_connections, count(*) - count(email_clean) AS invalid_emails,
       count(*) - count(email) AS missing_emails, count(*) FILTER (email <> email_clean) AS repaired_emails,
       count(*) FILTER (email = email_clean) AS unchanged_emails
FROM ({AUDITED_EMAILS_SQL})
"""


def standardize_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads with standardized advertiser, campaign and category names."""
    return cleaning.standardize_ads(read_table(spark, data_dir, "ads"))


STANDARD_ADS_SQL = f"""
SELECT DISTINCT ad_id,
       {_capitalize_sql("trim(advertiser, ' ')")} AS advertiser,
       {_capitalize_sql("trim(campaign_name, ' ')")} AS campaign_name,
       {_capitalize_sql("trim(category, ' ')")} AS category,
       created_at
FROM ads
WHERE ad_id IS NOT NULL
"""


def valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks used in reports: those with a timestamp and a dotted-quad IP address."""
    return cleaning.filter_valid_clicks(read_table(spark, data_dir, "raw_clicks"))


VALID_CLICKS_SQL = f"""
SELECT ad_id, nullif(trim(lower(device_type), ' '), '') AS device_type, ip_address, click_time, referrer_url, user_agent
FROM raw_clicks
WHERE click_time IS NOT NULL AND {_DOTTED_QUAD_SQL}
"""


def valid_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance rows used in reports: those with non-null, non-negative impressions and clicks."""
    return cleaning.filter_valid_performance(
        read_table(spark, data_dir, "ad_performance")
    )


VALID_PERFORMANCE_SQL = "SELECT * EXCLUDE (perf_id) FROM ad_performance WHERE impressions >= 0 AND clicks >= 0"


def valid_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections with valid emails lowercased and malformed ones set to null rather than repaired."""
    return cleaning.validate_connection_emails(
        read_table(spark, data_dir, "ad_connections")
    )


VALID_CONNECTIONS_SQL = r"""
SELECT ad_id, ip_address, connection_datetime,
       if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), lower(email), NULL) AS email
FROM ad_connections
"""


def stage_clicks(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return timestamped clicks with a validated IP, a referrer domain and five data-quality flags."""
    return staging.stage_clicks(read_table(spark, data_dir, "raw_clicks"), now)


IS_VALID_IP_SQL = f"""
CASE WHEN {_DOTTED_QUAD_SQL} THEN list_max(try_cast(string_split(ip_address, '.') AS INTEGER[])) <= 255
     WHEN ip_address IS NOT NULL THEN false END
"""
STAGED_CLICKS_SQL = rf"""
SELECT ad_id,
       if({IS_VALID_IP_SQL}, ip_address, NULL) AS ip_inet,
       nullif(trim(lower(device_type), ' '), '') AS device_type_norm,
       click_time AS click_ts,
       click_time > {NOW_SQL} + INTERVAL 1 DAY AS future_time_flag,
       click_time < {NOW_SQL} - INTERVAL 10 YEAR AS ancient_time_flag,
       lower(regexp_extract(coalesce(referrer_url, ''), '^(?:https?://)?(?:www\.)?([^/:?#]+)', 1)) AS ref_domain,
       regexp_matches(user_agent, 'bot|spider|crawler|curl|wget', 'i') AS bot_ua_flag,
       referrer_url,
       user_agent,
       device_type_norm IS NULL AS missing_device_flag,
       NOT {IS_VALID_IP_SQL} AS invalid_ip_flag
FROM raw_clicks
WHERE click_time IS NOT NULL
"""


def dedup_clicks(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Deduplicate staged clicks to one row per ad, IP and second."""
    return staging.dedup_clicks(stage_clicks(spark, data_dir, now))


DEDUPLICATED_CLICKS_SQL = f"""
SELECT DISTINCT ON (ad_id, ip_inet, date_trunc('second', click_ts)) *, 1 AS rn
FROM ({STAGED_CLICKS_SQL})
ORDER BY click_ts, ref_domain, referrer_url, user_agent, device_type_norm, invalid_ip_flag
"""


def build_staging_layer(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write and export the four staging tables, and return one row of data-quality counts."""
    return cleaning_jobs.build_staging_layer(
        Warehouse.fresh(spark), RawTables.from_folder(spark, data_dir), now
    )


QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (invalid_ip_flag) AS invalid_ip,
       count(*) FILTER (missing_device_flag) AS missing_device,
       count(*) FILTER (future_time_flag) AS future_time,
       count(*) FILTER (ancient_time_flag) AS ancient_time,
       count(*) FILTER (bot_ua_flag) AS bot_ua,
       count(*) AS n_clean,
       count(DISTINCT (ad_id, ip_inet, date_trunc('second', click_ts))) AS n_dedup,
       n_clean - n_dedup AS removed_duplicates
FROM ({STAGED_CLICKS_SQL})
"""


def fuzzy_ad_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's original category and its fuzzy-matched canonical category."""
    return normalize_categories_fuzzy(
        read_table(spark, data_dir, "ads").select("ad_id", "category")
    )


def coerce_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived log click times in any of the collectors' formats, dropping lines that fail to parse."""
    lines = parse_lines(read_table(spark, data_dir, "click_log"))
    return cleaning.coerce_timestamps(
        lines.select("file_name", "line_no", "written.click_time"), "click_time"
    )


LOG_TIMES_SQL = """
SELECT file_name, line_no, click_time
FROM (
    SELECT file_name, line_no, trim(fields[6], ' ') AS written,
           try_strptime(written, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']) AS click_time
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM click_log)
    WHERE len(fields) = 8
)
WHERE written IN (strftime(click_time, '%Y-%m-%d %H:%M:%S'), strftime(click_time, '%Y-%m-%dT%H:%M:%S'),
                  strftime(click_time, '%d/%m/%Y %H:%M:%S'))
"""


def coerce_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of each complete archived log line and list the fields that fail to parse."""
    lines = read_table(spark, data_dir, "click_log").withColumn(
        "fields", F.split("line_text", ",")
    )
    complete_lines = lines.filter(
        (F.size("fields") == len(LOG_FIELDS_SCHEMA)) & (F.col("line_text") != HEADER)
    )
    records = complete_lines.withColumns(
        {name: F.get("fields", i) for i, name in enumerate(LOG_FIELDS_SCHEMA.names)}
    )
    numeric_types = find_numeric_string_columns(records, LOG_FIELDS_SCHEMA)
    return coerce_numbers(
        records.select("file_name", "line_no", *numeric_types), numeric_types
    )


LOG_NUMBERS_SQL = rf"""
SELECT file_name, line_no, numbers[1] AS ip, numbers[2] AS app, numbers[3] AS device, numbers[4] AS os,
       numbers[5] AS channel, numbers[8] AS is_attributed,
       coalesce(array_to_string([string_split('{HEADER}', ',')[place] FOR place IN [1, 2, 3, 4, 5, 8]
                                 IF numbers[place] IS NULL AND trim(fields[place], ' ') <> ''], ','), '') AS bad_fields
FROM (SELECT *, string_split(line_text, ',') AS fields,
             [try_cast(regexp_extract(field, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) FOR field IN fields] AS numbers
      FROM click_log)
WHERE len(fields) = 8 AND line_text <> '{HEADER}'
"""


def strip_tracking_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tracking parameters from each click's referrer URL and count how many were removed."""
    clicks = cleaning.with_clean_referrer(read_table(spark, data_dir, "raw_clicks"))
    return clicks.select("click_id", "referrer_clean", "tags_removed")


UNTAGGED_REFERRERS_SQL = r"""
WITH cut AS (
    SELECT click_id, regexp_extract(referrer_url, '(?s)^([^?#]*)(\?[^#]*)?(.*)', ['page', 'query', 'fragment']) AS url
    FROM raw_clicks
), sifted AS (
    SELECT click_id, url, if(url.query <> '', string_split(url.query[2:], '&'), []) AS pieces,
           [piece FOR piece IN pieces IF NOT starts_with(lower(piece), 'utm_')] AS kept
    FROM cut
)
SELECT click_id,
       url.page || if(len(kept) > 0, '?' || array_to_string(kept, '&'), '') || url.fragment AS referrer_clean,
       (len(pieces) - len(kept))::INTEGER AS tags_removed
FROM sifted
"""
