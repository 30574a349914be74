"""Data inspection queries: profiling, audits, sampling and approximate aggregates."""

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators import ingest, quality, sketches
from clicksieve.operators.cleaning import audit_rates, is_valid_click
from clicksieve.operators.joins import union_rows
from clicksieve.operators.ordering import get_latest_rows
from clicksieve.operators.sampling import sample_rows
from clicksieve.plans import layout
from clicksieve.plans.features import store_reach_sketches
from clicksieve.plans.loading import bootstrap_raw_layer
from clicksieve.queries.cleaning import valid_clicks
from clicksieve.queries.defaults import NOW, NOW_SQL
from clicksieve.queries.features import rounded_ratio_sql
from clicksieve.schemas import RAW_TABLE_SCHEMAS
from clicksieve.sources.click_log import HEADER, parse_lines
from clicksieve.sources.exports import export_csv, read_csv
from clicksieve.sources.stored_queries import run_query_file
from clicksieve.sources.tables import (
    read_table_if_exists,
    read_validated_raw_tables,
    read_table,
)
from clicksieve.sources.warehouse import Warehouse

EXPECTED_TABLES = (*RAW_TABLE_SCHEMAS, "archived_clicks")
COUNTED_COLUMNS = (
    ("ads", "category"),
    ("ad_performance", "fraud"),
    ("raw_clicks", "device_type"),
)


def bootstrap_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw layer twice and report the rows added per table, to show that the load is idempotent."""
    warehouse = Warehouse.fresh(spark)
    raw_tables = read_validated_raw_tables(spark, data_dir)
    first_run = bootstrap_raw_layer(warehouse, raw_tables)
    second_run = bootstrap_raw_layer(warehouse, raw_tables)
    return union_rows(
        warehouse.read(f"raw.{table}").agg(
            F.lit(table).alias("table_name"),
            F.lit(first_run[table]).cast("long").alias("rows_added_first"),
            F.lit(second_run[table]).cast("long").alias("rows_added_second"),
            F.count("*").alias("row_count"),
        )
        for table in RAW_TABLE_SCHEMAS
    )


LOADED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_added_first, 0::BIGINT AS rows_added_second,
               count(*) AS row_count FROM {table}"""
    for table in RAW_TABLE_SCHEMAS
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each expected table, with nulls for missing tables."""
    return quality.profile_tables(
        spark,
        {
            table: read_table_if_exists(spark, data_dir, table)
            for table in EXPECTED_TABLES
        },
    )


TABLE_PROFILE_SQL = """
SELECT 'ads' AS table_name, count(*) AS row_count, min(created_at) AS first_time, max(created_at) AS last_time FROM ads
UNION ALL SELECT 'raw_clicks', count(*), min(click_time), max(click_time) FROM raw_clicks
UNION ALL SELECT 'ad_performance', count(*), min(date), max(date) FROM ad_performance
UNION ALL SELECT 'ad_connections', count(*), min(connection_datetime), max(connection_datetime) FROM ad_connections
UNION ALL SELECT 'archived_clicks', NULL, NULL, NULL
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category, fraud label and device type, including nulls."""
    return union_rows(
        quality.value_counts(read_table(spark, data_dir, table), column).select(
            F.lit(f"{table}.{column}").alias("column_name"), "*"
        )
        for table, column in COUNTED_COLUMNS
    )


VALUE_COUNTS_SQL = """
SELECT 'ads.category' AS column_name, category AS value, count(*) AS row_count FROM ads GROUP BY ALL
UNION ALL SELECT 'ad_performance.fraud', fraud::VARCHAR, count(*) FROM ad_performance GROUP BY ALL
UNION ALL SELECT 'raw_clicks.device_type', device_type, count(*) FROM raw_clicks GROUP BY ALL
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and orphaned ad references in each raw table."""
    return quality.count_constraint_violations(
        {table: read_table(spark, data_dir, table) for table in RAW_TABLE_SCHEMAS}
    )


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) - count(id) AS null_keys, count(id) - count(DISTINCT id) AS repeated_keys,
           count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_ads
    FROM (SELECT {schema.names[0]} AS id, if(ad_id IN (SELECT ad_id FROM ads), NULL, ad_id) AS orphan FROM {table})
    """ for table, schema in RAW_TABLE_SCHEMAS.items())


def performance_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance rows whose reported rates differ from the rates computed from their counts."""
    return audit_rates(read_table(spark, data_dir, "ad_performance"))


RATE_AUDIT_SQL = f"""
SELECT perf_id,
       ifnull({rounded_ratio_sql("clicks", "impressions", 18, 4)}, 0) AS ctr_computed,
       ifnull({rounded_ratio_sql("conversions", "clicks", 18, 4)}, 0) AS conversion_rate_computed,
       ctr IS DISTINCT FROM ctr_computed AS ctr_differs,
       conversion_rate IS DISTINCT FROM conversion_rate_computed AS conversion_rate_differs
FROM ad_performance
WHERE impressions >= 0 AND clicks >= 0 AND conversions >= 0 AND (ctr_differs OR conversion_rate_differs)
"""


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines and clicks with no valid timestamp per archived log file, to detect a broken collector."""
    return ingest.summarize_log_file_quality(
        parse_lines(read_table(spark, data_dir, "click_log"))
    )


LOG_FILE_QUALITY_SQL = f"""
WITH judged AS (
    SELECT file_name, string_split(line_text, ',') AS fields,
           len(fields) = 8 AND regexp_full_match(fields[1], '-?[0-9]{{1,18}}') AS is_usable,
           try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') AS parsed,
           if(is_usable AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = fields[6], parsed, NULL) AS click_time
    FROM click_log WHERE line_text NOT IN ('', '{HEADER}')
)
SELECT file_name, count(*) AS lines, count(*) FILTER (NOT is_usable) AS rejected_lines,
       lines - rejected_lines - count(click_time) AS untimed_clicks,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM judged GROUP BY file_name
"""


def latest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent clicks as a data freshness check."""
    clicks = read_table(spark, data_dir, "raw_clicks").select(
        "click_id", "ad_id", "click_time"
    )
    return get_latest_rows(clicks, "click_time", "click_id")


LATEST_CLICKS_SQL = """
SELECT click_id, ad_id, click_time FROM raw_clicks WHERE click_time IS NOT NULL
ORDER BY click_time DESC, click_id LIMIT 5
"""


def sample_clicks(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample containing an exact fraction of the clicks."""
    return sample_rows(
        read_table(spark, data_dir, "raw_clicks"),
        ["click_id"],
        share=fraction,
        seed=seed,
    )


def run_stored_query(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the stored last-minute clicks query with ``now`` as a bind parameter, and export the result as CSV."""
    query_file = resources.files(__package__) / "last_minute_clicks.sql"
    result = run_query_file(
        spark,
        query_file,
        {"now": now},
        {"clicks": read_table(spark, data_dir, "raw_clicks")},
    )
    path = export_csv(
        result, Warehouse.fresh(spark).path(layout.EXPORTS, "last_minute_clicks")
    )
    return read_csv(spark, path, result.schema)


LAST_MINUTE_CLICKS_SQL = f"""
SELECT ad_id, ip_address, count(*) FILTER (click_time + INTERVAL 1 MINUTE >= {NOW_SQL}) AS clicks_in_minute
FROM raw_clicks
GROUP BY ALL
HAVING clicks_in_minute > 0
"""


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per ad and day, then estimate each ad's distinct IP count from the stored sketches."""
    return sketches.estimate_ad_reach(
        store_reach_sketches(Warehouse.fresh(spark), valid_clicks(spark, data_dir))
    )


def approx_median_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and approximate median time between valid clicks for each ad."""
    return sketches.estimate_median_click_gaps(
        read_table(spark, data_dir, "raw_clicks").filter(is_valid_click())
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs with at least 0.1% of all clicks, without counting every IP."""
    return sketches.find_heavy_hitter_ips(read_table(spark, data_dir, "raw_clicks"))
