"""Fraud features per ad, computed from validated clicks and connections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.addresses import BROADCAST_IP
from clicksieve.functions.columns import as_indicator, fill_null, all_not_null
from clicksieve.functions.emails import TEMPORARY_DOMAINS, is_temporary_email
from clicksieve.functions.rates import share
from clicksieve.functions.times import SECOND, micros
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.staging import build_content_checks
from clicksieve.operators.windows import compute_gap_frequencies

MAX_CLICKS_PER_IP = 10


def ad_click_stats(
    clicks: DataFrame, max_clicks_per_ip: int = MAX_CLICKS_PER_IP
) -> DataFrame:
    """Compute per-ad click and IP counts, and the ratios of suspicious IPs, missing devices and broadcast IP clicks.

    All metrics derive from one aggregation by ad and IP, so the clicks are shuffled only once.
    """
    ad_ip_counts = (
        clicks.filter(all_not_null("ad_id"))
        .groupBy("ad_id", "ip_address")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(build_content_checks()["missing_device"]).alias(
                "without_device"
            ),
        )
    )
    has_ip = all_not_null("ip_address")
    total_clicks = fill_null(F.sum(F.when(has_ip, F.col("clicks"))), 0)
    unique_ips = F.count("ip_address")
    suspicious_ips = F.count_if(has_ip & (F.col("clicks") > max_clicks_per_ip))
    broadcast_ip_clicks = F.sum(
        F.when(F.col("ip_address") == BROADCAST_IP, F.col("clicks"))
    )
    return ad_ip_counts.groupBy("ad_id").agg(
        total_clicks.alias("total_clicks"),
        unique_ips.alias("unique_ips"),
        share(total_clicks, unique_ips).alias("clicks_per_unique_ip"),
        share(suspicious_ips, unique_ips).alias("ratio_suspicious_ips"),
        share(F.sum("without_device"), F.sum("clicks")).alias("ratio_invalid_devices"),
        share(broadcast_ip_clicks, F.sum("clicks")).alias("ratio_broadcast_ips"),
    )


def ad_click_gaps(clicks: DataFrame) -> DataFrame:
    """Compute the exact mean and median seconds between consecutive clicks, for ads with at least two clicks.

    The median uses each ad's distinct gaps weighted by frequency; their cardinality is bounded by the time range.
    """
    mean = F.sum(F.col("gap_micros") * F.col("gaps")) / F.sum("gaps")
    median = F.percentile("gap_micros", 0.5, F.col("gaps"))
    return (
        compute_gap_frequencies(clicks, "ad_id")
        .groupBy("ad_id")
        .agg(
            (mean / micros(SECOND)).alias("avg_time_between_clicks"),
            (median / micros(SECOND)).alias("median_time_between_clicks"),
        )
    )


def max_ads_per_ip(connections: DataFrame) -> DataFrame:
    """For each ad, compute the maximum number of distinct ads that any of its IPs connected to."""
    ad_ip_pairs = (
        connections.filter(all_not_null("ad_id", "ip_address"))
        .select("ad_id", "ip_address")
        .distinct()
    )
    ads_per_ip = ad_ip_pairs.groupBy("ip_address").agg(F.count("*").alias("ads"))
    return (
        join_lookup(ad_ip_pairs, ads_per_ip, ["ip_address"], "inner")
        .groupBy("ad_id")
        .agg(F.max("ads").alias("max_ads_per_ip"))
    )


def temp_email_ratio(
    connections: DataFrame, domains: Sequence[str] = TEMPORARY_DOMAINS
) -> DataFrame:
    """For each ad, compute the fraction of all its connections that used a disposable email."""
    is_temporary = as_indicator(is_temporary_email(F.col("email"), domains))
    return (
        connections.filter(all_not_null("ad_id"))
        .groupBy("ad_id")
        .agg(F.avg(is_temporary).alias("ratio_temp_emails"))
    )


def ad_features(
    ads: DataFrame,
    clicks: DataFrame,
    connections: DataFrame,
    temporary_domains: Sequence[str] = TEMPORARY_DOMAINS,
) -> DataFrame:
    """Build one feature row per clicked ad. Missing numeric features default to 0.

    Each feature set has one row per ad and is already partitioned by ``ad_id``, so the joins are cheap.
    """
    return (
        ad_click_stats(clicks)
        .join(ad_click_gaps(clicks), "ad_id", "left")
        .join(temp_email_ratio(connections, temporary_domains), "ad_id", "left")
        .join(max_ads_per_ip(connections), "ad_id", "left")
        .join(ads, "ad_id", "left")
        .select(
            "ad_id",
            "total_clicks",
            "unique_ips",
            "advertiser",
            "category",
            "clicks_per_unique_ip",
            "avg_time_between_clicks",
            "median_time_between_clicks",
            "ratio_suspicious_ips",
            "ratio_temp_emails",
            "max_ads_per_ip",
            "ratio_invalid_devices",
            "ratio_broadcast_ips",
        )
        .fillna(0)
    )
