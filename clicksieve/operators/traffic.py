"""Click classification, geolocation and sign-in attribution."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.addresses import BROADCAST_IP, ipv4_to_int, validate_ipv4
from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.text import null_if_empty
from clicksieve.functions.times import (
    SECOND,
    floor_time,
    is_too_old,
    is_future,
    micros,
    period_number,
    utc_date,
)
from clicksieve.functions.web import is_bot_user_agent
from clicksieve.operators.joins import attach_ad_attributes, join_lookup
from clicksieve.operators.windows import BURST_KEY, GAP_SLICE_SIZES

VALID = "valid"
VERDICTS = ("bad_time", "bad_address", "robot", "duplicate", "suspected", VALID)

# Number of low-order IP address bits ignored at each match level of the country lookup.
_LEVEL_SHIFTS = {"address": 0, "block": 8}


def classify_clicks(
    clicks: DataFrame, ip_features: DataFrame, now: datetime
) -> DataFrame:
    """Add a ``verdict`` column with the first of ``VERDICTS`` that applies to each raw click.

    Among clicks with a valid timestamp, IP address and user agent, all but the first per ad, IP address and second are
    marked as duplicates. Only the groups that contain duplicates are joined back.
    """
    click_time = F.col("click_time")
    ip = fill_null(validate_ipv4(F.col("ip_address")), BROADCAST_IP)
    error = (
        F.when(
            click_time.isNull()
            | is_future(click_time, now)
            | is_too_old(click_time, now),
            "bad_time",
        )
        .when(ip == BROADCAST_IP, "bad_address")
        .when(is_bot_user_agent(F.col("user_agent")), "robot")
    )
    checked = clicks.withColumns(
        {"_flaw": error, "_second": floor_time(click_time, SECOND)}
    )
    keys = [*BURST_KEY, "_second"]
    duplicate_groups = (
        checked.filter(F.col("_flaw").isNull())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(click_time, "click_id"))["click_id"].alias("_first"),
            F.count("*").alias("_clicks"),
        )
        .filter(F.col("_clicks") > 1)
    )
    suspect_ips = ip_features.filter("fraud_suspected").select(
        "ip_address", "fraud_suspected"
    )
    verdict = F.when(F.col("click_id") != F.col("_first"), "duplicate").when(
        F.col("fraud_suspected"), "suspected"
    )
    joined = join_lookup(
        join_lookup(checked, duplicate_groups, keys, match_nulls=True),
        suspect_ips,
        ["ip_address"],
    )
    return joined.select(
        *clicks.columns, F.coalesce("_flaw", verdict, F.lit(VALID)).alias("verdict")
    )


def traffic_statement(classified_clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """Count clicks per advertiser and UTC day, in total and by verdict."""
    click_date = utc_date(F.col("click_time")).alias("click_date")
    counts = attach_ad_attributes(
        classified_clicks.groupBy("ad_id", click_date, "verdict").count(),
        ads,
        ["advertiser"],
    )
    by_verdict = {
        verdict: F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0)
        for verdict in VERDICTS
    }
    totals = (
        F.sum(column).alias(f"{name}_clicks")
        for name, column in {"total": "count", **by_verdict}.items()
    )
    return counts.groupBy("advertiser", "click_date").agg(*totals)


def attribute_sign_ins(connections: DataFrame, clicks: DataFrame) -> DataFrame:
    """Attribute each connection to the latest click at or before it with the same ad and IP address (an as-of join).

    Ties go to the lowest ``click_id``. Clicks and connections are unioned into one timeline, which is partitioned into
    short time slices to bound the size of each sort.
    """
    instant = F.col("instant")
    join_keys = [*BURST_KEY, "instant"]
    sign_ins = connections.withColumn("instant", F.unix_micros("connection_datetime"))
    click_events = clicks.select(
        *BURST_KEY, F.unix_micros("click_time").alias("instant"), "click_id"
    )
    click = F.when(
        all_not_null("click_id"),
        F.struct(instant, F.bitwise_not("click_id").alias("inverse_id")),
    )
    timeline = (
        click_events.unionByName(
            sign_ins.select(*join_keys, "conn_id"), allowMissingColumns=True
        )
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            F.min("click_id").alias("click_id"),
            (F.count("conn_id") > 0).alias("is_asked"),
        )
        .withColumn("click", click)
    )
    matches = _with_previous_click(timeline, GAP_SLICE_SIZES).select(
        *join_keys, F.coalesce("click", "before").alias("last")
    )
    status = (
        F.when(~all_not_null(*join_keys), "incomplete")
        .when(all_not_null("last"), "attributed")
        .otherwise("no_click")
    )
    return join_lookup(sign_ins, matches, join_keys).select(
        "conn_id",
        status.alias("status"),
        F.bitwise_not("last.inverse_id").alias("click_id"),
        ((instant - F.col("last.instant")) / 1e6).alias("delay_sec"),
    )


def _with_previous_click(
    timeline: DataFrame, slice_sizes: Sequence[timedelta]
) -> DataFrame:
    """Return the rows flagged ``is_asked``, with the previous ``click`` for their ad and IP address as ``before``.

    A window function searches within each row's time slice. The latest click before that slice is found by recursing
    on a coarser timeline with one row per slice.
    """

    def get_previous_click(*partition_cols: str) -> Column:
        window = Window.partitionBy(*BURST_KEY, *partition_cols).orderBy("instant")
        return F.max("click").over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not slice_sizes:
        return timeline.withColumn("before", get_previous_click()).filter("is_asked")
    sliced = timeline.withColumn(
        "slice",
        period_number(F.col("instant"), slice_sizes[0]) * micros(slice_sizes[0]),
    )
    coarse_timeline = sliced.groupBy(*BURST_KEY, F.col("slice").alias("instant")).agg(
        F.max("click").alias("click"), F.bool_or("is_asked").alias("is_asked")
    )
    before_slice = _with_previous_click(coarse_timeline, slice_sizes[1:]).select(
        *BURST_KEY, "instant", "before"
    )
    within_slice = sliced.withColumn("nearby", get_previous_click("slice")).filter(
        "is_asked"
    )
    joined = join_lookup(
        within_slice,
        before_slice.withColumnRenamed("instant", "slice"),
        [*BURST_KEY, "slice"],
    )
    return joined.select(
        *timeline.columns, F.coalesce("nearby", "before").alias("before")
    )


def country_lookup(account_log: DataFrame) -> DataFrame:
    """Return the most frequent ``country`` and its share for each IP address and /24 block in the account log."""
    ip_country_counts = (
        account_log.withColumn("country", F.upper(null_if_empty(F.trim("country"))))
        .filter(all_not_null("country") & F.col("ip").between(0, 2**32 - 1))
        .groupBy("ip", "country")
        .count()
    )
    networks = (
        F.struct(
            F.lit(level).alias("match_level"),
            F.shiftright("ip", shift).alias("network"),
        )
        for level, shift in _LEVEL_SHIFTS.items()
    )
    top_country = F.min(F.struct(-F.col("count"), "country"))["country"]
    return (
        ip_country_counts.select(F.inline(F.array(*networks)), "country", "count")
        .groupBy("match_level", "network", "country")
        .agg(F.sum("count").alias("count"))
        .groupBy("match_level", "network")
        .agg(
            top_country.alias("country"),
            (F.max("count") / F.sum("count")).alias("country_share"),
        )
    )


def geolocate_clicks(clicks: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up each click's country in a ``country_lookup`` table by IP address, falling back to its /24 block."""
    located = clicks.select(
        "click_id", ipv4_to_int(F.col("ip_address")).alias("number")
    )
    match_struct = F.struct("match_level", "country", "country_share")
    for level, shift in _LEVEL_SHIFTS.items():
        lookup = countries.filter(F.col("match_level") == level).select(
            "network", match_struct.alias(level)
        )
        located = join_lookup(
            located.withColumn("network", F.shiftright("number", shift)),
            lookup,
            ["network"],
        )
    best_match = F.coalesce(*_LEVEL_SHIFTS)
    fallback = F.when(all_not_null("number"), "unknown").otherwise("invalid")
    country_cols = (
        best_match[name].alias(name) for name in ("country", "country_share")
    )
    return located.select(
        "click_id",
        F.coalesce(best_match["match_level"], fallback).alias("match_level"),
        *country_cols,
    )
