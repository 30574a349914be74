"""Detect multi-accounting and shared identities in the enriched log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicksieve.functions.columns import any_of, all_not_null
from clicksieve.functions.emails import mailbox_of
from clicksieve.functions.text import lower_trimmed, null_if_empty
from clicksieve.functions.times import MICROSECOND, micros, period_number
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.windows import with_instant, with_overlapping_slices

IMPOSSIBLE_TRAVEL_WINDOW = timedelta(minutes=10)


@dataclass(frozen=True)
class HubRule:
    """A value of ``column`` is a hub if it occurs with at least ``min_links`` distinct values of ``linked_column``."""

    hub_type: str
    column: str
    linked_column: str
    min_links: int


HUB_RULES = (
    HubRule("ip", "ip", "user_id", 20),
    HubRule("device", "device_fingerprint", "user_id", 20),
    HubRule("email", "email", "device_fingerprint", 2),
)


def with_normalized_email(log: DataFrame) -> DataFrame:
    """Trim and lowercase emails, replacing empty strings with null."""
    return log.withColumn("email", lower_trimmed(F.col("email")))


def find_identity_hubs(
    log: DataFrame, rules: Sequence[HubRule] = HUB_RULES
) -> DataFrame:
    """Find IPs and devices shared by many accounts, and emails used on multiple devices, in a single scan."""
    links = (
        F.struct(
            F.lit(rule.hub_type).alias("hub_type"),
            F.col(rule.column).cast("string").alias("hub"),
            F.col(rule.linked_column).cast("string").alias("linked"),
        )
        for rule in rules
    )
    is_hub = any_of(
        (F.col("hub_type") == rule.hub_type) & (F.col("linked_count") >= rule.min_links)
        for rule in rules
    )
    return (
        with_normalized_email(log)
        .select(F.inline(F.array(*links)))
        .filter(all_not_null("hub"))
        .groupBy("hub_type", "hub")
        .agg(
            F.count_distinct("linked").alias("linked_count"),
            F.count("*").alias("click_count"),
        )
        .filter(is_hub)
    )


def find_multi_country_emails(
    log: DataFrame, max_gap: timedelta = IMPOSSIBLE_TRAVEL_WINDOW
) -> DataFrame:
    """Find emails with clicks from two countries within ``max_gap`` (impossible travel) and summarize those clicks.

    To avoid a self-join or a window over raw clicks, clicks are pre-aggregated into *visits*, one per email, country and
    time bucket of length ``max_gap``. Only visits close in time to another country's are joined back to their clicks.
    """
    click_micros = F.col("instant")
    normalized_log = with_normalized_email(log).withColumn(
        "country", F.upper(null_if_empty(F.trim("country")))
    )
    clicks = with_instant(
        normalized_log.filter(all_not_null("email", "country"))
    ).select(
        "email",
        "country",
        click_micros,
        period_number(click_micros, max(max_gap, MICROSECOND)).alias("period"),
    )
    visit_keys = ["email", "country", "period"]
    visits = clicks.groupBy(*visit_keys).agg(
        F.min(click_micros).alias("first"), F.max(click_micros).alias("last")
    )

    def has_conflict(start: Column, end: Column) -> Column:
        return F.col("shares_period") | (
            F.least(start - F.col("before"), F.col("after") - end) <= micros(max_gap)
        )

    candidate_visits = _with_other_countries(visits, max_gap).filter(
        has_conflict(F.col("first"), F.col("last"))
    )
    return (
        join_lookup(clicks, candidate_visits, visit_keys, "inner")
        .filter(has_conflict(click_micros, click_micros))
        .groupBy("email")
        .agg(
            F.count("*").alias("conflict_clicks"),
            F.count_distinct("country").alias("countries"),
            F.timestamp_micros(F.min(click_micros)).alias("first_conflict"),
        )
    )


def _with_other_countries(visits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Flag visits that share a time bucket, and add the nearest other-country click times as ``before`` and ``after``.

    In time order, the nearest visit from another country is the row just before the most recent country change.
    """
    slice_window = Window.partitionBy("email", "slice")

    def get_other_country_time(time_column: str, window: WindowSpec) -> Column:
        boundary_time = F.when(
            F.lag("country").over(window) != F.col("country"),
            F.lag(time_column).over(window),
        )
        return F.last(boundary_time, ignorenulls=True).over(window)

    conflict_columns = {
        "shares_period": F.count("*").over(
            slice_window.orderBy("period").rangeBetween(0, 0)
        )
        > 1,
        "before": get_other_country_time(
            "last", slice_window.orderBy("period", "last", "country")
        ),
        "after": get_other_country_time(
            "first", slice_window.orderBy(F.desc("first"), "country")
        ),
    }
    sliced_visits = with_overlapping_slices(
        visits.withColumn("instant", F.col("first")), back=max_gap, ahead=max_gap
    )
    return (
        sliced_visits.withColumns(conflict_columns)
        .filter("is_own")
        .select(*visits.columns, *conflict_columns)
    )


def find_email_variant_groups(log: DataFrame) -> DataFrame:
    """Find mailboxes with multiple email aliases that differ by plus tags, dots or underscores."""
    return (
        with_normalized_email(log)
        .withColumn("mailbox", mailbox_of(F.col("email")))
        .groupBy("mailbox")
        .agg(
            F.count_distinct(F.when(all_not_null("mailbox"), F.col("email"))).alias(
                "variant_count"
            ),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("ip").alias("ip_count"),
            F.count("*").alias("click_count"),
        )
        .filter(F.col("variant_count") > 1)
    )
