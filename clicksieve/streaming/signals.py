"""Incremental updates to the daily fraud signals as clicks arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.signals import (
    IP_DAY_KEY,
    fraud_signals,
    with_midnight_overlap,
    signal_clicks,
)
from clicksieve.plans import layout
from clicksieve.plans.features import store_signals
from clicksieve.session import session_settings
from clicksieve.sources.scratch import materialize
from clicksieve.sources.upsert import get_partition_values
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.runner import start_stream

# Unlike the default INT96, this type supports predicate pushdown, so counting recent ads can skip older clicks.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def start_signal_updates(
    warehouse: Warehouse,
    clicks: DataFrame,
    performance: DataFrame,
    now: datetime,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the signals affected by each micro-batch, correcting earlier days when clicks arrive late.

    Exact distinct counts and sliding-window bursts cannot be updated from running totals, so clicks are stored in a
    table partitioned by day and the batch computation is rerun for only the affected days and IPs.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with session_settings(batch_df.sparkSession, _PARQUET_TIMESTAMP_SETTINGS):
            warehouse.append(
                layout.SIGNAL_CLICKS,
                batch_df,
                label,
                partition=F.col("as_of_date"),
                count=False,
            )
        if not warehouse.exists(layout.FRAUD_SIGNALS):
            # The first batch, often a large backlog, affects every stored key, so skip filtering by affected keys.
            backlog = warehouse.read(layout.SIGNAL_CLICKS)
            store_signals(
                warehouse,
                fraud_signals(backlog, performance, now, clicks_are_stored=True),
                label,
            )
            return
        affected_keys = materialize(
            with_midnight_overlap(batch_df).select(*IP_DAY_KEY).distinct()
        )
        days_to_read = affected_keys.select(
            F.explode(F.array("as_of_date", F.date_sub("as_of_date", 1))).alias("day")
        )
        history = warehouse.read(
            layout.SIGNAL_CLICKS, get_partition_values(days_to_read, F.col("day"))
        )
        store_signals(
            warehouse, fraud_signals(history, performance, now, affected_keys), label
        )

    return start_stream(
        warehouse, layout.FRAUD_SIGNALS, signal_clicks(clicks), write_batch, interval
    )
