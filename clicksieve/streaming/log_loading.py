"""Exactly-once streaming ingestion of CSV click logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.ingest import (
    REJECTED_LINE_SCHEMA,
    extract_clicks_and_rejects,
    logged_clicks,
)
from clicksieve.plans import layout
from clicksieve.plans.loading import load_click_log
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.runner import start_stream


def start_log_loader(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the IP, device and timestamp of valid lines to the live clicks table, and quarantine invalid lines."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        clicks, rejected_lines = extract_clicks_and_rejects(batch_df)
        warehouse.append(layout.LIVE_REJECTED_LINES, rejected_lines, label)
        warehouse.append(layout.LIVE_CLICKS, clicks, label)

    warehouse.create_table(layout.LIVE_CLICKS, logged_clicks(lines).schema)
    return start_stream(warehouse, layout.LIVE_CLICKS, lines, write_batch, interval)


def start_raw_click_loader(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the raw clicks table with click and ad ids, and quarantine invalid lines."""
    warehouse.create_table(layout.REJECTED_LINES, REJECTED_LINE_SCHEMA)
    return start_stream(
        warehouse,
        layout.RAW_CLICKS,
        lines,
        partial(load_click_log, warehouse),
        interval,
    )
