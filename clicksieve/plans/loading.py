"""Jobs that ingest data into the raw layer."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.concurrency import map_concurrently, run_concurrently
from clicksieve.operators import ingest
from clicksieve.plans import layout
from clicksieve.schemas import RAW_TABLE_SCHEMAS, enforce_schema
from clicksieve.sources.exports import export_csv, read_csv
from clicksieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def bootstrap_raw_layer(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Create the layers and the four raw tables, and load any that are empty. Return the added row count per table.

    All input schemas are validated before anything is written. The job is idempotent.
    """
    validated = {
        name: enforce_schema(inputs[name], schema, name)
        for name, schema in RAW_TABLE_SCHEMAS.items()
    }
    for layer in layout.LAYERS:
        warehouse.create_layer(layer)

    def load_table(name: str) -> int:
        table = f"raw.{name}"
        is_new = not warehouse.exists(table)
        warehouse.create_table(table, RAW_TABLE_SCHEMAS[name])
        # Record the max id while counting the clicks, so the first log load does not need to scan them.
        id_column = "click_id" if table == layout.RAW_CLICKS else None
        is_empty = is_new or warehouse.read(table).isEmpty()
        added_count = (
            warehouse.append(table, validated[name], id_column=id_column)
            if is_empty
            else 0
        )
        log.info("added %d rows to %s", added_count, table)
        return added_count

    return dict(
        zip(validated, map_concurrently(warehouse.spark, validated, load_table))
    )


def load_click_log(
    warehouse: Warehouse, lines: DataFrame, label: str | None = None
) -> int:
    """Append the valid lines of a parsed log to the raw clicks and quarantine the rest. Return the added row count.

    A load with a ``label`` is idempotent, so it can be retried after a failure. The lines are parsed once,
    and subsequent loads do not scan the stored clicks.
    """
    warehouse.require(layout.RAW_CLICKS, layout.RAW_ADS)
    valid, rejected = ingest.extract_clicks_and_rejects(lines)

    def build_raw_clicks() -> DataFrame:
        first_id = warehouse.last_id(layout.RAW_CLICKS, "click_id") + 1
        return ingest.to_raw_clicks(valid, warehouse.read(layout.RAW_ADS), first_id)

    clicks, quarantined_count = run_concurrently(
        warehouse.spark,
        build_raw_clicks,
        lambda: warehouse.append(layout.REJECTED_LINES, rejected, label),
    )
    # Write the clicks last, because streaming jobs treat their label as the commit marker for the whole batch.
    added_count = warehouse.append(
        layout.RAW_CLICKS, clicks, label, id_column="click_id"
    )
    log.info("added %d clicks and quarantined %d lines", added_count, quarantined_count)
    return added_count


def enrich_click_log(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Export a parsed log as CSV with user ids and fingerprints, and quarantine invalid lines. Return the export."""
    valid, rejected = ingest.split_valid_and_rejected_lines(
        lines, ingest.REQUIRED_ENRICH_COLUMNS
    )
    enriched = ingest.enrich_lines(valid)
    path, _ = run_concurrently(
        warehouse.spark,
        lambda: export_csv(
            enriched, warehouse.path(layout.EXPORTS, "enriched_click_log")
        ),
        lambda: warehouse.replace(layout.UNENRICHED_LINES, rejected),
    )
    return read_csv(warehouse.spark, path, enriched.schema)
