"""Streaming counts over one-minute and one-hour tumbling windows, updated when late clicks arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve.functions.columns import all_not_null
from clicksieve.functions.times import HOUR, MINUTE, floor_time, utc_date
from clicksieve.operators.rules import STANDARD_RULES
from clicksieve.operators.staging import build_content_checks
from clicksieve.plans import layout
from clicksieve.sources.upsert import upsert
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.runner import start_stream


def start_burst_alerts(
    warehouse: Warehouse,
    clicks: DataFrame,
    interval: str | None = None,
    max_clicks: int = STANDARD_RULES.max_burst_clicks,
) -> StreamingQuery:
    """Upsert one alert per ad, IP and one-minute tumbling window with more than ``max_clicks`` clicks."""
    bursts = (
        clicks.filter(all_not_null("ad_id", "ip_address", "click_time"))
        .groupBy(
            "ad_id",
            "ip_address",
            floor_time(F.col("click_time"), MINUTE).alias("minute_start"),
        )
        .agg(F.count("*").alias("clicks_in_minute"))
        .filter(F.col("clicks_in_minute") > max_clicks)
    )
    keys = ["ad_id", "ip_address", "minute_start"]
    day = utc_date(F.col("minute_start"))
    return _start_upsert_stream(
        warehouse, layout.BURST_ALERTS, bursts, keys, day, interval
    )


def start_quality_monitor(
    warehouse: Warehouse, clicks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly counts of clicks, invalid IPs, missing devices and bot user agents."""
    hourly_counts = (
        clicks.filter(all_not_null("click_time"))
        .groupBy(floor_time(F.col("click_time"), HOUR).alias("click_hour"))
        .agg(
            F.count("*").alias("total"),
            *(
                F.count_if(check).alias(name)
                for name, check in build_content_checks().items()
            )
        )
    )
    year = F.year(utc_date(F.col("click_hour")))
    return _start_upsert_stream(
        warehouse, layout.HOURLY_QUALITY, hourly_counts, ["click_hour"], year, interval
    )


def _start_upsert_stream(
    warehouse: Warehouse,
    table: str,
    counts: DataFrame,
    keys: Sequence[str],
    partition: Column,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, label: str) -> None:
        upsert(warehouse, table, batch_df, keys, partition, label)

    warehouse.create_table(table, counts.schema)
    return start_stream(warehouse, table, counts, write_batch, interval)
