"""Click staging: add data quality flags to timestamped clicks, then deduplicate them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.addresses import is_valid_ipv4, validate_ipv4
from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.text import lower_trimmed
from clicksieve.functions.times import SECOND, floor_time, is_too_old, is_future
from clicksieve.functions.web import is_bot_user_agent, referrer_domain
from clicksieve.operators.floods import find_floods
from clicksieve.session import estimate_num_partitions

QUALITY_ISSUES = (
    "invalid_ip",
    "missing_device",
    "future_time",
    "ancient_time",
    "bot_ua",
)
CLICKS_PER_TASK = 400_000

_DEDUP_KEY = ("ad_id", "ip_inet", "_second")
# The columns after the first two are only tiebreakers that make deduplication deterministic.
_DEDUP_ORDER = (
    "click_ts",
    "ref_domain",
    "referrer_url",
    "user_agent",
    "device_type_norm",
    "invalid_ip_flag",
)
_NUM_BUCKETS = 1 << 15


def build_content_checks() -> dict[str, Column]:
    """Build the data quality checks for raw clicks that do not depend on the current time."""
    return {
        "invalid_ip": ~is_valid_ipv4(F.col("ip_address")),
        "missing_device": fill_null(F.trim("device_type"), "") == "",
        "bot_ua": is_bot_user_agent(F.col("user_agent")),
    }


def stage_clicks(clicks: DataFrame, now: datetime) -> DataFrame:
    """Drop clicks with a null timestamp, and derive a validated IP, a referrer domain and five data quality flags."""
    click_time = F.col("click_time")
    checks = build_content_checks()
    return clicks.filter(all_not_null("click_time")).select(
        "ad_id",
        validate_ipv4(F.col("ip_address")).alias("ip_inet"),
        lower_trimmed(F.col("device_type")).alias("device_type_norm"),
        click_time.alias("click_ts"),
        is_future(click_time, now).alias("future_time_flag"),
        is_too_old(click_time, now).alias("ancient_time_flag"),
        referrer_domain(F.col("referrer_url")).alias("ref_domain"),
        checks["bot_ua"].alias("bot_ua_flag"),
        "referrer_url",
        "user_agent",
        checks["missing_device"].alias("missing_device_flag"),
        checks["invalid_ip"].alias("invalid_ip_flag"),
    )


def dedup_clicks(
    staged_df: DataFrame, clicks_per_task: int = CLICKS_PER_TASK
) -> DataFrame:
    """Deduplicate staged clicks, keeping the earliest per ad, IP and second. Null keys compare equal.

    Regular keys are shuffled once, into enough partitions that no task sorts much more than ``clicks_per_task`` rows.
    Hot keys are first rebalanced into partitions of the advisory size. Spark also applies the rank filter within those
    partitions, so each one sends only one row per key to the final shuffle.
    """
    clicks = staged_df.withColumn("_second", floor_time(F.col("click_ts"), SECOND))
    skew_stats = find_floods(clicks, _DEDUP_KEY)
    num_partitions = estimate_num_partitions(
        staged_df.sparkSession, skew_stats.clicks, clicks_per_task
    )
    deduped_df = _keep_first_per_key(
        clicks.filter(~skew_stats.is_flooded).repartition(num_partitions, *_DEDUP_KEY)
    )
    if skew_stats.has_floods:
        hot_key_df = clicks.filter(skew_stats.is_flooded).withColumn(
            "_lot", F.hash(*_DEDUP_KEY) % _NUM_BUCKETS
        )
        deduped_df = deduped_df.unionByName(
            _keep_first_per_key(hot_key_df.hint("rebalance", "_lot").drop("_lot"))
        )
    return deduped_df.drop("_second")


def _keep_first_per_key(clicks: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy(*_DEDUP_KEY).orderBy(
        *map(F.asc_nulls_last, _DEDUP_ORDER)
    )
    return clicks.withColumn("rn", F.row_number().over(dedup_window)).filter(
        F.col("rn") == 1
    )


def compute_quality_kpis(staged_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return a single row with staged click counts per data quality issue and the number of duplicates removed."""
    is_staged = F.col("is_staged")
    flags_df = staged_df.select(
        F.lit(True).alias("is_staged"), *(f"{issue}_flag" for issue in QUALITY_ISSUES)
    )
    unioned_df = flags_df.unionByName(
        deduped_df.select(F.lit(False).alias("is_staged")), allowMissingColumns=True
    )
    return unioned_df.agg(
        F.count_if(is_staged).alias("total"),
        *(F.count_if(f"{issue}_flag").alias(issue) for issue in QUALITY_ISSUES),
        F.count_if(is_staged).alias("n_clean"),
        F.count_if(~is_staged).alias("n_dedup"),
    ).withColumn("removed_duplicates", F.col("n_clean") - F.col("n_dedup"))


def compute_email_kpis(audited_connections: DataFrame) -> DataFrame:
    """Return a single row with counts of audited connections whose email is invalid, missing, repaired or unchanged."""
    return audited_connections.agg(
        F.count("*").alias("total_connections"),
        F.count_if("invalid_email_flag").alias("invalid_emails"),
        F.count_if(F.col("email").isNull()).alias("missing_emails"),
        F.count_if(F.col("email_clean") != F.col("email")).alias("repaired_emails"),
        F.count_if(F.col("email_clean") == F.col("email")).alias("unchanged_emails"),
    )
