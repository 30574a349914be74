"""Time-series queries over clicks and daily ad metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators import ad_days, windows
from clicksieve.sources.tables import read_table

_PERFORMANCE_METRICS_SQL = (
    "impressions, clicks AS perf_clicks, conversions, ctr, conversion_rate, bounce_rate"
)


def trailing_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timestamped click, count clicks with the same ad and IP in the trailing five-minute window."""
    clicks_with_counts = windows.with_trailing_count(
        read_table(spark, data_dir, "raw_clicks")
    )
    return clicks_with_counts.select(
        "click_id", F.col("trailing_clicks").alias("cnt_5min")
    )


TRAILING_COUNTS_SQL = """
SELECT click.click_id, count(*) AS cnt_5min
FROM raw_clicks click JOIN raw_clicks other
  ON other.ad_id IS NOT DISTINCT FROM click.ad_id AND other.ip_address IS NOT DISTINCT FROM click.ip_address
 AND epoch_us(click.click_time) - epoch_us(other.click_time) BETWEEN 0 AND 300000000
GROUP BY ALL
"""


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timestamped click, compute the seconds since the previous click, both per ad and per IP."""
    gap_keys = {"ad_gap_sec": "ad_id", "ip_gap_sec": "ip_address"}
    return windows.with_click_gaps(
        read_table(spark, data_dir, "raw_clicks"), gap_keys
    ).select("click_id", *gap_keys)


CLICK_GAPS_SQL = """
SELECT click_id,
       if(ad_id IS NULL, NULL, micros - lag(micros) OVER (PARTITION BY ad_id ORDER BY micros, click_id)) / 1e6
           AS ad_gap_sec,
       if(ip_address IS NULL, NULL, micros - lag(micros) OVER (PARTITION BY ip_address ORDER BY micros, click_id)) / 1e6
           AS ip_gap_sec
FROM (SELECT *, epoch_us(click_time) AS micros FROM raw_clicks WHERE click_time IS NOT NULL)
"""


def daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged clicks per ad and day."""
    return ad_days.daily_clicks(read_table(spark, data_dir, "raw_clicks"))


DAILY_CLICKS_SQL = """
SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(click_time) AS clicks_day
FROM raw_clicks WHERE click_time IS NOT NULL GROUP BY ALL
"""


def join_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ad's daily click counts to the performance reported for the same date."""
    return ad_days.join_same_day(
        daily_clicks(spark, data_dir), read_table(spark, data_dir, "ad_performance")
    )


SAME_DAY_SQL = f"""
SELECT logged.*, perf_id, {_PERFORMANCE_METRICS_SQL}
FROM ({DAILY_CLICKS_SQL}) logged LEFT JOIN ad_performance report ON report.ad_id = logged.ad_id AND date = as_of_date
"""


def join_nearest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ad's daily click counts to its performance row with the nearest date."""
    return ad_days.join_nearest_day(
        daily_clicks(spark, data_dir), read_table(spark, data_dir, "ad_performance")
    )


NEAREST_DAY_SQL = f"""
SELECT DISTINCT ON (ad_id, as_of_date) ad_id, as_of_date, clicks_day, perf_id, date AS perf_date, {_PERFORMANCE_METRICS_SQL}, fraud
FROM ({DAILY_CLICKS_SQL}) LEFT JOIN ad_performance USING (ad_id)
ORDER BY abs(date - as_of_date), date, perf_id
"""
