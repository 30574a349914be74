"""Run streaming queries with exactly-once writes to the warehouse."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicksieve.plans import layout
from clicksieve.session import session_settings
from clicksieve.sources import files
from clicksieve.sources.scratch import scratch_scope
from clicksieve.sources.warehouse import Warehouse

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointChanged(RuntimeError):
    """The checkpoint of the stream that wrote a table is lost, so it is unknown which input was already processed."""


def start_stream(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and an idempotency label.

    ``table`` must be the last table that ``write_batch`` writes. On restart Spark replays the unfinished batch with the
    same rows and label, and the warehouse skips writes that were already committed. With a trigger ``interval`` such
    as "1 minute" the query runs until stopped. Without one it processes the available data and terminates.

    The label includes the query id. A new checkpoint starts a new query that would reprocess old input, so the query
    fails with ``CheckpointChanged`` if the table holds another query's batches.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    checkpoint = warehouse.path(layout.CHECKPOINTS, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label_prefix = (
            "stream "
            + json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"]
        )
        label = f"{label_prefix} batch {batch_id}"
        last_label = warehouse.last_label(table) or ""
        if last_label.startswith("stream ") and not last_label.startswith(label_prefix):
            raise CheckpointChanged(
                f"{table} holds {last_label}; restore {checkpoint} or use another warehouse"
            )
        if label == last_label:
            # The batch is already committed, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(batch_df, label)

    with session_settings(
        spark,
        {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_SETTINGS.items()
        },
    ):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", warehouse.path(layout.CHECKPOINTS, table))
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
