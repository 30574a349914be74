"""Streaming deduplication."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve.functions.addresses import validate_ipv4
from clicksieve.functions.columns import all_not_null
from clicksieve.functions.times import SECOND, floor_time
from clicksieve.plans import layout
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.runner import start_stream


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with its minimum ``id_column`` in that batch.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation combines them before
    the shuffle. In a stream ``current_timestamp`` is the batch timestamp, which is checkpointed and stable on replay.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(id_column).alias(id_column),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def start_click_deduplication(
    warehouse: Warehouse, clicks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append one click per ad, validated IP and second to the unique clicks table. Null keys compare as equal."""
    dedup_keys = {
        "ad_id": F.col("ad_id"),
        "ip_inet": validate_ipv4(F.col("ip_address")),
        "click_second": floor_time(F.col("click_time"), SECOND),
    }
    unique_clicks = deduplicate_stream(
        clicks.filter(all_not_null("click_time")).withColumns(dedup_keys),
        list(dedup_keys),
        "click_id",
    )
    warehouse.create_table(layout.UNIQUE_CLICKS, unique_clicks.schema)
    write_batch = partial(warehouse.append, layout.UNIQUE_CLICKS)
    return start_stream(
        warehouse, layout.UNIQUE_CLICKS, unique_clicks, write_batch, interval
    )
