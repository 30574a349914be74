"""Transform parsed click log lines into rows for the raw click table or the enriched log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.addresses import int_to_ipv4
from clicksieve.functions.identifiers import derive_user_id, device_fingerprint
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordering import add_row_index
from clicksieve.schemas import (
    LOG_FIELDS_SCHEMA,
    RAW_CLICKS_SCHEMA,
    STRING,
    build_schema,
)
from clicksieve.sources.scratch import materialize

# Fields that must parse successfully for a line to be loaded or enriched, respectively.
REQUIRED_LOAD_COLUMNS = ("ip",)
REQUIRED_ENRICH_COLUMNS = ("ip", "app", "device", "os", "channel")

REJECTED_LINE_SCHEMA = build_schema(file_name=STRING, line_text=STRING, reason=STRING)


def _rejection_reason(required_columns: Sequence[str]) -> Column:
    reason = F.when(
        F.col("field_count") != len(LOG_FIELDS_SCHEMA), "wrong number of fields"
    )
    for name in required_columns:
        reason = reason.when(F.col("fields")[name].isNull(), f"unreadable {name}")
    return reason


def split_valid_and_rejected_lines(
    lines: DataFrame, required_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid and rejected rows. Rejected rows keep their raw text and get a ``reason``."""
    reason = _rejection_reason(required_columns)
    rejected = lines.filter(reason.isNotNull()).select(
        "file_name", "line_text", reason.alias("reason")
    )
    return lines.filter(reason.isNull()), rejected


def summarize_log_file_quality(lines: DataFrame) -> DataFrame:
    """Summarize each file's total lines, rejected lines, valid clicks without a timestamp, and click time range."""
    is_valid = _rejection_reason(REQUIRED_LOAD_COLUMNS).isNull()
    validated = lines.select(
        "file_name", is_valid.alias("is_usable"), "fields.click_time"
    )
    valid_click_time = F.when(F.col("is_usable"), F.col("click_time"))
    return validated.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("is_usable")).alias("rejected_lines"),
        F.count_if(F.col("is_usable") & valid_click_time.isNull()).alias(
            "untimed_clicks"
        ),
        F.min(valid_click_time).alias("first_click"),
        F.max(valid_click_time).alias("last_click"),
    )


def logged_clicks(lines: DataFrame) -> DataFrame:
    """Extract the IP address, device type and click time from valid lines."""
    return lines.select(
        int_to_ipv4(F.col("fields.ip")).alias("ip_address"),
        F.col("written.device").alias("device_type"),
        "fields.click_time",
    )


def extract_clicks_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``logged_clicks`` and the rejected lines. Both read one materialized result to avoid parsing twice."""
    reason = _rejection_reason(REQUIRED_LOAD_COLUMNS).alias("reason")
    reject = F.when(
        reason.isNotNull(), F.struct("file_name", "line_text", reason)
    ).alias("reject")
    click_columns = F.struct("fields.ip", "fields.click_time").alias(
        "fields"
    ), F.struct("written.device").alias("written")
    validated = materialize(lines.select(reject, *click_columns))
    is_valid = F.col("reject.reason").isNull()
    return logged_clicks(validated.filter(is_valid)), validated.filter(
        ~is_valid
    ).select("reject.*")


def to_raw_clicks(clicks: DataFrame, ads: DataFrame, first_id: int) -> DataFrame:
    """Conform logged clicks to the raw click table schema.

    IDs start at ``first_id`` and are unique but not consecutive, which avoids a global sort. The log has no ad ID, so
    clicks are distributed evenly across the known ads by hashing the click ID. If ``ads`` is empty, ``ad_id`` is null.
    """
    indexed_ads, ad_count = add_row_index(ads.select("ad_id"), ["ad_id"], "slot")
    clicks_with_id = clicks.withColumn(
        "click_id", F.monotonically_increasing_id() + first_id
    )
    clicks_with_slot = clicks_with_id.withColumn(
        "slot", F.pmod(F.xxhash64("click_id"), F.lit(max(ad_count, 1)))
    )
    null_string = F.lit(None).cast("string")
    return (
        join_lookup(clicks_with_slot, indexed_ads, ["slot"])
        .withColumns({"referrer_url": null_string, "user_agent": null_string})
        .select(*RAW_CLICKS_SCHEMA.names)
    )


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Flatten the parsed fields of valid lines and add a deterministic user ID and a device fingerprint."""
    ip, app, device, os, channel = (F.col(name) for name in REQUIRED_ENRICH_COLUMNS)
    return lines.select("fields.*").withColumns(
        {
            "user_id": derive_user_id(ip, device, os),
            "device_fingerprint": device_fingerprint(device, os, app, channel),
        }
    )
