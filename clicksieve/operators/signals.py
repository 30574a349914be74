"""Daily fraud signals per ad and IP address."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clicksieve.functions.addresses import BROADCAST_IP
from clicksieve.functions.columns import as_indicator, fill_null, all_not_null
from clicksieve.functions.rates import decimal_ratio
from clicksieve.functions.times import as_utc, utc_date, utc_hour
from clicksieve.operators.floods import HOT_KEY_CLICK_THRESHOLD, find_floods
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.windows import (
    BURST_WINDOW,
    sum_trailing_clicks,
    count_clicks_per_instant,
    compute_trailing_counts,
    with_instant,
)
from clicksieve.session import estimate_num_partitions
from clicksieve.sources.scratch import materialize

IP_DAY_KEY = ("as_of_date", "ip_address")
SIGNAL_KEY = ("as_of_date", "ad_id", "ip_address")
SIGNAL_COLUMNS = (
    "clicks_day",
    "uniq_devices_day",
    "uniq_referrers_day",
    "burst_max_5min",
    "uniq_ads_ip_24h",
    "ctr_7d",
    "conv_rate_7d",
    "night_click_rate",
    "invalid_ip_flag",
    "missing_device_flag",
    "suspicious_ctr_flag",
)
SIGNAL_RATE_TYPE = DecimalType(6, 4)

NIGHT_ENDS_AT_HOUR = 6
CLICK_LOOKBACK = timedelta(hours=24)
PERFORMANCE_LOOKBACK = timedelta(days=7)
MAX_MEAN_CTR = Decimal("0.5")

# Each join task buffers its clicks twice: once sorted for the join and once for the window functions.
_JOINED_CLICKS_PER_TASK = 100_000


def signal_clicks(clicks: DataFrame) -> DataFrame:
    """Filter to clicks with a non-null signal key, and select their date and the signal input columns."""
    return clicks.filter(all_not_null("click_time", "ad_id", "ip_address")).select(
        utc_date(F.col("click_time")).alias("as_of_date"),
        "ad_id",
        "ip_address",
        "click_time",
        "device_type",
        "referrer_url",
    )


def with_midnight_overlap(clicks: DataFrame) -> DataFrame:
    """Duplicate ``signal_clicks`` rows just before midnight into the next day, so its burst windows include them."""
    window_end_date = utc_date(F.col("click_time") + F.lit(BURST_WINDOW))
    return clicks.withColumn(
        "as_of_date",
        F.explode(F.array_distinct(F.array("as_of_date", window_end_date))),
    )


def compute_daily_click_signals(
    clicks: DataFrame,
    ip_days: DataFrame | None = None,
    flood_clicks: int = HOT_KEY_CLICK_THRESHOLD,
    address_figures: DataFrame | None = None,
) -> DataFrame:
    """Compute the click count, distinct devices and referrers, night click rate and largest burst per signal key.

    Regular (date, IP) keys need one shuffle. Hot keys use several to mitigate skew, with identical results. They are
    detected by counting clicks per hash bucket, which shuffles very little data.

    ``ip_days`` and ``address_figures`` each have one row per date and IP. ``ip_days`` restricts which keys are
    computed. ``address_figures`` contributes its non-key columns, which are null for unmatched keys.
    """
    rows = with_midnight_overlap(signal_clicks(clicks))
    skew_stats = find_floods(rows, IP_DAY_KEY, flood_clicks)
    regular_df = with_instant(rows.filter(~skew_stats.is_flooded))
    hot_key_df = rows.filter(skew_stats.is_flooded)
    metric_cols = (
        [] if address_figures is None else address_figures.drop(*IP_DAY_KEY).columns
    )
    if metric_cols:
        regular_df = regular_df.unionByName(
            address_figures.filter(~skew_stats.is_flooded), allowMissingColumns=True
        )
    if ip_days is not None:
        # Unlike ``join_lookup`` or a semi join on the union, a plain join shares its shuffle with downstream windows.
        # The clicks inherit the partitioning of ``ip_days``, unless it is small enough to be broadcast.
        num_partitions = estimate_num_partitions(
            clicks.sparkSession, skew_stats.clicks, _JOINED_CLICKS_PER_TASK
        )
        regular_df = regular_df.join(
            ip_days.select(*IP_DAY_KEY).repartition(num_partitions, *IP_DAY_KEY),
            list(IP_DAY_KEY),
        )
        hot_key_df = join_lookup(
            hot_key_df, ip_days.filter(skew_stats.is_flooded), IP_DAY_KEY, "left_semi"
        )
    totals = _aggregate_regular_keys(regular_df, metric_cols)
    if skew_stats.has_floods:
        hot_key_totals = _aggregate_hot_keys(hot_key_df)
        if metric_cols:
            hot_key_totals = join_lookup(hot_key_totals, address_figures, IP_DAY_KEY)
        totals = totals.unionByName(hot_key_totals)
    night_rate = decimal_ratio(
        F.col("night_clicks"), F.col("clicks_day"), SIGNAL_RATE_TYPE
    )
    return totals.withColumn("night_click_rate", night_rate).drop("night_clicks")


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.filter(utc_date(F.timestamp_micros("instant")) == F.col("as_of_date"))


def _count_night_clicks() -> Column:
    return F.sum(
        F.col("clicks")
        * as_indicator(utc_hour(F.timestamp_micros("instant")) < NIGHT_ENDS_AT_HOUR)
    )


def _aggregate_regular_keys(rows: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Aggregate non-skewed clicks per signal key using window functions.

    The row holding an IP's ``metric_cols`` has a null ``ad_id``, so it sorts first and its values are propagated to
    the click rows.
    """
    ip_window = (
        Window.partitionBy(*IP_DAY_KEY)
        .orderBy("ad_id", "instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    time_window = Window.partitionBy(*IP_DAY_KEY, "ad_id").orderBy("instant")
    day_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    enriched_df = rows.withColumns(
        {"clicks": F.lit(1)}
        | {name: F.first(name).over(ip_window) for name in metric_cols}
    )
    return (
        _drop_overlap_rows(
            enriched_df.withColumn(
                "trailing_clicks", sum_trailing_clicks(BURST_WINDOW, time_window)
            )
        )
        .select(
            *SIGNAL_KEY,
            *metric_cols,
            F.sum("clicks").over(day_window).alias("clicks_day"),
            F.size(F.collect_set("device_type").over(day_window))
            .cast("long")
            .alias("uniq_devices_day"),
            F.size(F.collect_set("referrer_url").over(day_window))
            .cast("long")
            .alias("uniq_referrers_day"),
            F.max("trailing_clicks").over(day_window).alias("burst_max_5min"),
            _count_night_clicks().over(day_window).alias("night_clicks"),
            F.lag("instant").over(time_window).alias("previous"),
        )
        .filter(F.col("previous").isNull())
        .drop("previous")
    )


def _aggregate_hot_keys(clicks: DataFrame) -> DataFrame:
    click_counts = count_clicks_per_instant(
        clicks, [*SIGNAL_KEY, "device_type", "referrer_url"]
    )
    return (
        _drop_overlap_rows(compute_trailing_counts(click_counts, SIGNAL_KEY))
        .groupBy(*SIGNAL_KEY)
        .agg(
            F.sum("clicks").alias("clicks_day"),
            F.count_distinct("device_type").alias("uniq_devices_day"),
            F.count_distinct("referrer_url").alias("uniq_referrers_day"),
            F.max("trailing_clicks").alias("burst_max_5min"),
            _count_night_clicks().alias("night_clicks"),
        )
    )


def count_recent_ads_per_ip(clicks: DataFrame, now: datetime) -> DataFrame:
    """Count distinct ads per date and IP, for clicks no earlier than 24 hours before ``now``."""
    recent_df = signal_clicks(clicks).filter(
        F.col("click_time") >= F.lit(as_utc(now) - CLICK_LOOKBACK)
    )
    return recent_df.groupBy("as_of_date", "ip_address").agg(
        F.count_distinct("ad_id").alias("uniq_ads_ip_24h")
    )


def summarize_recent_performance(performance: DataFrame, now: datetime) -> DataFrame:
    """Compute each ad's mean CTR and conversion rate, for reports dated no earlier than seven days before ``now``."""

    def mean(rate_col: str) -> Column:
        # ``avg`` would round to eight decimal places first, and double rounding can change the last digit.
        return decimal_ratio(F.sum(rate_col), F.count(rate_col), SIGNAL_RATE_TYPE)

    recent_df = performance.filter(
        F.col("date") >= as_utc(now).date() - PERFORMANCE_LOOKBACK
    )
    return recent_df.groupBy("ad_id").agg(
        mean("ctr").alias("ctr_7d"),
        mean("conversion_rate").alias("conv_rate_7d"),
        (F.sum("ctr") > F.count("ctr") * F.lit(MAX_MEAN_CTR)).alias(
            "suspicious_ctr_flag"
        ),
    )


def fraud_signals(
    clicks: DataFrame,
    performance: DataFrame,
    now: datetime,
    ip_days: DataFrame | None = None,
    clicks_are_stored: bool = False,
) -> DataFrame:
    """Compute one row of fraud signals per date, ad and IP. Clicks missing any of these keys are dropped.

    If given, ``ip_days`` holds the distinct (``as_of_date``, ``ip_address``) pairs to restrict the computation to.
    Set ``clicks_are_stored`` to skip materialization when ``clicks`` is already stored ``signal_clicks`` output.
    """
    # Materializing the clicks avoids rescanning the source, but is not worth it when only a subset is needed.
    if ip_days is None and not clicks_are_stored:
        clicks = materialize(signal_clicks(clicks))
    daily_signals = compute_daily_click_signals(
        clicks, ip_days, address_figures=count_recent_ads_per_ip(clicks, now)
    )
    signals = join_lookup(
        daily_signals, summarize_recent_performance(performance, now), ["ad_id"]
    )
    return signals.withColumns(
        {
            "uniq_ads_ip_24h": fill_null("uniq_ads_ip_24h", 1),
            "ctr_7d": fill_null("ctr_7d", 0).cast(SIGNAL_RATE_TYPE),
            "conv_rate_7d": fill_null("conv_rate_7d", 0).cast(SIGNAL_RATE_TYPE),
            "invalid_ip_flag": F.col("ip_address") == BROADCAST_IP,
            "missing_device_flag": F.col("uniq_devices_day") == 0,
            "suspicious_ctr_flag": fill_null("suspicious_ctr_flag", False),
        }
    ).select(*SIGNAL_KEY, *SIGNAL_COLUMNS)
