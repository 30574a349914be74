"""Streaming IP watchlists based on each IP's full history."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from clicksieve.functions.columns import all_not_null
from clicksieve.functions.identifiers import salt
from clicksieve.functions.times import utc_date
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.reports import connection_span, is_rapid
from clicksieve.operators.rules import STANDARD_RULES
from clicksieve.plans import layout
from clicksieve.sources.scratch import materialize
from clicksieve.sources.upsert import get_partition_values, upsert
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.runner import start_stream

NUM_IP_BUCKETS = 16
NUM_STATE_SHARDS = 4096

_TOTALS_SCHEMA = "total_clicks long, latest long, earliest array<long>"
_HIGH_VOLUME_IP_SCHEMA = "ip_address string, total_clicks long, times array<long>"
_SHARD_STATE_SCHEMA = pa.schema(
    {
        "ip_address": pa.string(),
        "total_clicks": pa.int64(),
        "times": pa.list_(pa.int64()),
    }
)


def _detect_high_volume_ips(
    clicks: DataFrame, max_clicks: int, shards: int
) -> DataFrame:
    """Emit updated IPs with over ``max_clicks`` clicks, with their earliest and latest timestamps in microseconds.

    Clicks are pre-aggregated map-side, so a hot IP sends only one row per Arrow batch to the state store.
    Spark calls Python once per state key, so each key holds a whole shard of IPs as one Arrow table.
    """
    num_earliest = max_clicks + 1
    columns = ["ip_address", "total_clicks", "latest", "earliest"]

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .sort_by("instant")
                .group_by("ip_address", use_threads=False)
            )
            stats = grouped.aggregate(
                [([], "count_all"), ("instant", "max"), ("instant", "list")]
            )
            totals = [
                stats[name] for name in ("ip_address", "count_all", "instant_max")
            ]
            yield from pa.table(
                [*totals, pc.list_slice(stats["instant_list"], 0, num_earliest)],
                columns,
            ).to_batches()

    def merge_totals(totals: pa.Table) -> pa.Table:
        encoded_ips = totals["ip_address"].combine_chunks().dictionary_encode()
        time_lists = totals["times"].combine_chunks()
        ip_indices = encoded_ips.indices.to_numpy()
        counts = np.zeros(len(encoded_ips.dictionary), np.int64)
        np.add.at(counts, ip_indices, totals["total_clicks"].to_numpy())
        time_ip_indices = ip_indices[time_lists.value_parent_indices().to_numpy()]
        times = time_lists.flatten().to_numpy()
        sizes = np.bincount(time_ip_indices, minlength=len(counts))
        ranks = np.arange(len(times)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        times = times[np.lexsort((times, time_ip_indices))][
            (ranks < num_earliest) | (ranks == np.repeat(sizes - 1, sizes))
        ]
        offsets = np.append(0, np.cumsum(np.minimum(sizes, num_earliest + 1)))
        return pa.table(
            [encoded_ips.dictionary, counts, pa.ListArray.from_arrays(offsets, times)],
            schema=_SHARD_STATE_SCHEMA,
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        totals = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else _SHARD_STATE_SCHEMA.empty_table()
        )
        num_updated = 0
        for pdf in pdfs:
            # Merging preserves the order in which IPs first appear, so the updated ones stay at the front.
            new_totals = pa.table(
                [
                    pa.array(pdf[field.name].to_numpy(), field.type)
                    for field in _SHARD_STATE_SCHEMA
                ],
                schema=_SHARD_STATE_SCHEMA,
            )
            totals = pa.concat_tables([new_totals, totals])
            num_updated = len(
                totals["ip_address"][: len(new_totals) + num_updated].unique()
            )
            totals = merge_totals(totals)
        state_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(state_buffer, _SHARD_STATE_SCHEMA) as writer:
            writer.write_table(totals)
        state.update((state_buffer.getvalue().to_pybytes(),))
        high_volume_indices = np.flatnonzero(
            totals["total_clicks"].to_numpy()[:num_updated] > max_clicks
        )
        if len(high_volume_indices):
            yield totals.take(high_volume_indices).to_pandas(use_threads=False)

    earliest = F.array_compact("earliest")
    times = F.when(
        F.size(earliest) == num_earliest, F.array_append(earliest, F.col("latest"))
    ).otherwise(earliest)
    shard = F.pmod(F.xxhash64("ip_address"), F.lit(shards))
    return (
        clicks.where(all_not_null("ip_address"))
        .select("ip_address", F.unix_micros("click_time").alias("instant"))
        .mapInArrow(preaggregate, f"ip_address string, {_TOTALS_SCHEMA}")
        .select(
            "ip_address", "total_clicks", times.alias("times"), shard.alias("shard")
        )
        .groupBy("shard")
        .applyInPandasWithState(
            update_state, _HIGH_VOLUME_IP_SCHEMA, "totals binary", "update", "NoTimeout"
        )
    )


def start_ip_watchlist(
    warehouse: Warehouse,
    clicks: DataFrame,
    interval: str | None = None,
    max_clicks: int = STANDARD_RULES.max_ip_clicks,
    buckets: int = NUM_IP_BUCKETS,
    shards: int = NUM_STATE_SHARDS,
) -> StreamingQuery:
    """Maintain a watchlist of IPs with over ``max_clicks`` clicks and the event time each crossed that threshold.

    A late click can move that time earlier, so each IP's state holds its earliest timestamps as well as its total.
    A batch rewrites only the table ``buckets`` in which a listed IP changed and the state ``shards`` that receive
    a click. Target at most 100,000 IPs per shard, and never change ``buckets`` or ``shards`` after the first run.
    """
    bucket = F.pmod(F.xxhash64("ip_address"), F.lit(buckets))
    time_indices = {"first_seen": 1, "last_seen": -1, "crossed_at": max_clicks + 1}
    time_columns = (
        F.timestamp_micros(F.try_element_at("times", F.lit(index))).alias(name)
        for name, index in time_indices.items()
    )
    watchlist = _detect_high_volume_ips(clicks, max_clicks, shards).select(
        "ip_address", "total_clicks", *time_columns
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        upsert(warehouse, layout.IP_WATCHLIST, batch_df, ["ip_address"], bucket, label)

    return start_stream(
        warehouse, layout.IP_WATCHLIST, watchlist, write_batch, interval
    )


def start_rapid_ip_alerts(
    warehouse: Warehouse, connections: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Alert on IPs that connect to several ads within minutes, and retract alerts that later rows invalidate.

    Streaming does not support exact distinct counts, so each IP's ads are deduplicated and then counted. The first
    deduplication is salted to spread a hot (IP, ad) pair across many tasks. Alerts are partitioned by the IP's
    first-seen date, and a batch overwrites only the partitions in which it inserts, updates or deletes an alert.
    """
    distinct_ip_ads = (
        connections.select("ip_address", "ad_id", salt("conn_id").alias("salt"))
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    ip_stats = (
        connections.select("ip_address", "connection_datetime")
        .unionByName(distinct_ip_ads, allowMissingColumns=True)
        .groupBy("ip_address")
        .agg(F.count("ad_id").alias("ads_clicked"), *connection_span())
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table = layout.RAPID_IP_ALERTS
        day = utc_date(F.col("first_seen"))
        updates = materialize(batch_df)
        updated_ips = updates.select("ip_address")
        new_alerts = updates.where(is_rapid())
        stale_alerts = join_lookup(
            warehouse.read(table),
            updated_ips,
            ["ip_address"],
            "left_semi",
            match_nulls=True,
        )
        days = get_partition_values(stale_alerts.unionByName(new_alerts), day)
        unchanged_alerts = join_lookup(
            warehouse.read(table, days),
            updated_ips,
            ["ip_address"],
            "left_anti",
            match_nulls=True,
        )
        warehouse.replace_partitions(
            table, unchanged_alerts.unionByName(new_alerts), day, days, label
        )

    warehouse.create_table(layout.RAPID_IP_ALERTS, ip_stats.schema)
    return start_stream(
        warehouse, layout.RAPID_IP_ALERTS, ip_stats, write_batch, interval
    )
