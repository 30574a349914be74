"""Per-IP risk features and risk scores, computed from cleaned clicks and connections."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.addresses import subnet_of
from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.emails import RISKY_DOMAINS, is_risky_email
from clicksieve.functions.times import elapsed, utc_date
from clicksieve.operators.joins import join_lookup

IP_FEATURES = (
    "total_clicks",
    "total_conversions",
    "click_to_conv_ratio",
    "avg_time_between_clicks_sec",
    "unique_devices_per_ip",
    "avg_email_risk_score",
)
RISK_OUTPUT_COLUMNS = ("fraud_risk_score", "fraud_suspected")


@dataclass(frozen=True)
class RiskRules:
    """Feature thresholds, the minimum flag count for suspected fraud, and the risky email domains."""

    max_clicks_per_conversion: float = 50
    min_seconds_between_clicks: float = 5
    max_devices: int = 5
    max_email_risk: float = 0.5
    flags_to_suspect: int = 2
    risky_domains: Sequence[str] = RISKY_DOMAINS


DEFAULT_RISK_RULES = RiskRules()


def with_risk_score(
    features: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Add four risk flags, their sum as the risk score, and ``fraud_suspected``. Null features are not flagged."""
    checks = {
        "flag_high_click_to_conv_ratio": F.col("click_to_conv_ratio")
        > rules.max_clicks_per_conversion,
        "flag_short_avg_time_between_clicks": F.col("avg_time_between_clicks_sec")
        < rules.min_seconds_between_clicks,
        "flag_many_devices_per_ip": F.col("unique_devices_per_ip") > rules.max_devices,
        "flag_high_email_risk": F.col("avg_email_risk_score") > rules.max_email_risk,
    }
    return (
        features.withColumns(
            {flag: fill_null(condition, False) for flag, condition in checks.items()}
        )
        .withColumn("fraud_risk_score", sum(F.col(flag).cast("int") for flag in checks))
        .withColumn(
            "fraud_suspected", F.col("fraud_risk_score") >= rules.flags_to_suspect
        )
    )


def _clicks_per_conversion() -> Column:
    conversions = F.col("total_conversions").cast("double")
    return F.when(conversions > 0, F.try_divide("total_clicks", conversions)).otherwise(
        math.inf
    )


def _aggregate_clicks(clicks: DataFrame, *group_cols: Column) -> DataFrame:
    return (
        clicks.filter(all_not_null("ip_address", "ad_id"))
        .groupBy("ip_address", "ad_id", "device_type", *group_cols)
        .agg(
            F.count("*").alias("clicks"),
            F.min("click_time").alias("first"),
            F.max("click_time").alias("last"),
        )
    )


def _aggregate_performance(performance: DataFrame, *group_cols: str) -> DataFrame:
    return performance.groupBy("ad_id", *group_cols).agg(
        F.count("*").alias("reports"),
        fill_null(F.sum("clicks"), 0).alias("reported_clicks"),
        fill_null(F.sum("conversions"), 0).alias("reported_conversions"),
    )


def _compute_ad_totals(
    performance: DataFrame,
    connections: DataFrame,
    risky_domains: Sequence[str],
    *group_cols: str,
) -> DataFrame:
    """Aggregate performance reports and connections for each ad that has both."""
    connection_totals = connections.groupBy("ad_id", *group_cols).agg(
        F.count("*").alias("connections"),
        F.count_if(is_risky_email(F.col("email"), risky_domains)).alias(
            "risky_connections"
        ),
    )
    return _aggregate_performance(performance, *group_cols).join(
        connection_totals, ["ad_id", *group_cols]
    )


def build_click_context(
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    risky_domains: Sequence[str] = RISKY_DOMAINS,
) -> DataFrame:
    """Pre-aggregate clicks, performance reports and connections, then join them on ``ad_id``.

    Joining the raw tables is cubic in the row count of a popular ad. Instead, this returns one row per IP, ad and
    device, with the ad's report and connection totals. Each row represents ``clicks * reports * connections`` rows
    of the raw join.
    """
    return join_lookup(
        _aggregate_clicks(clicks),
        _compute_ad_totals(performance, connections, risky_domains),
        ["ad_id"],
        "inner",
    )


def _score_context(context: DataFrame, rules: RiskRules, *group_cols: str) -> DataFrame:
    # These products exceed 2**63 for high-traffic ads, so use decimals for totals and doubles for ratio-only terms.
    connection_weight = F.col("clicks").cast("double") * F.col("reports")
    joined_count = F.sum(connection_weight * F.col("connections"))
    report_weight = F.col("clicks").cast("decimal(38,0)") * F.col("connections")
    features = context.groupBy(*group_cols, "ip_address").agg(
        F.sum(report_weight * F.col("reported_clicks")).alias("total_clicks"),
        F.sum(report_weight * F.col("reported_conversions")).alias("total_conversions"),
        F.try_divide(elapsed(F.min("first"), F.max("last")), joined_count - 1).alias(
            "avg_time_between_clicks_sec"
        ),
        F.count_distinct("device_type").alias("unique_devices_per_ip"),
        (F.sum(connection_weight * F.col("risky_connections")) / joined_count).alias(
            "avg_email_risk_score"
        ),
    )
    features = features.withColumn("click_to_conv_ratio", _clicks_per_conversion())
    return with_risk_score(
        features.select(*group_cols, "ip_address", *IP_FEATURES), rules
    )


def ip_features(
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Score each IP over the many-to-many join of its clicks with reports and connections on ``ad_id``.

    The join fan-out gives high-traffic ads more weight and lowers the mean time between clicks. Totals can easily
    overflow 64 bits, so they are returned as exact decimals.
    """
    return _score_context(
        build_click_context(clicks, performance, connections, rules.risky_domains),
        rules,
    )


def with_bigint_totals(features: DataFrame) -> DataFrame:
    """Cast the totals to ``bigint`` for consumers that require it, raising an error on overflow."""

    def cast_or_raise(name: str) -> Column:
        message = F.format_string(
            f"{name} of %s exceeds bigint; read the stored decimal totals", "ip_address"
        )
        return F.coalesce(F.col(name).try_cast("long"), F.raise_error(message))

    return features.withColumns(
        {name: cast_or_raise(name) for name in ("total_clicks", "total_conversions")}
    )


def compute_own_traffic_features(
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Score each IP from its own clicks and connections, counting each report for the ads it clicked once."""
    valid_df = clicks.filter(all_not_null("ip_address", "click_time"))
    mean_gap = F.try_divide(
        elapsed(F.min("click_time"), F.max("click_time")), F.count("*") - 1
    )
    click_stats = valid_df.groupBy("ip_address").agg(
        mean_gap.alias("avg_time_between_clicks_sec"),
        F.count_distinct("device_type").alias("unique_devices_per_ip"),
    )
    performance_totals = (
        join_lookup(
            valid_df.select("ip_address", "ad_id").distinct(),
            _aggregate_performance(performance),
            ["ad_id"],
            "inner",
        )
        .groupBy("ip_address")
        .agg(
            F.sum("reported_clicks").alias("total_clicks"),
            F.sum("reported_conversions").alias("total_conversions"),
        )
    )
    is_risky = is_risky_email(F.col("email"), rules.risky_domains)
    email_risk = connections.groupBy("ip_address").agg(
        F.avg(is_risky.cast("int")).alias("avg_email_risk_score")
    )
    features = (
        click_stats.join(performance_totals, "ip_address", "left")
        .join(email_risk, "ip_address", "left")
        .fillna(0, ["total_clicks", "total_conversions", "avg_email_risk_score"])
        .withColumn("click_to_conv_ratio", _clicks_per_conversion())
    )
    return with_risk_score(features, rules).select(
        "ip_address", *IP_FEATURES, *RISK_OUTPUT_COLUMNS
    )


def compute_ip_feature_snapshots(
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    dates: Sequence[date],
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Compute point-in-time features as of the start of each ``snapshot_date``, scanning each table once.

    Clicks are aggregated and joined once to an array of their ad's per-snapshot totals. The array is exploded only
    after repartitioning by IP, which avoids shuffling one row per snapshot.
    """
    snapshot_dates = F.lit(sorted(set(dates))).cast("array<date>")

    def explode_to_snapshots(df: DataFrame, event_date: Column) -> DataFrame:
        return df.withColumn("snapshot_date", F.explode(snapshot_dates)).filter(
            event_date < F.col("snapshot_date")
        )

    totals = _compute_ad_totals(
        explode_to_snapshots(performance, F.col("date")),
        explode_to_snapshots(connections, utc_date(F.col("connection_datetime"))),
        rules.risky_domains,
        "snapshot_date",
    )
    ad_history = totals.groupBy("ad_id").agg(
        F.collect_list(F.struct(*totals.drop("ad_id").columns)).alias("history")
    )
    # Dates before the first snapshot contribute to every snapshot, so collapse them into a single date.
    click_date = F.greatest(
        utc_date(F.col("click_time")), F.date_sub(F.array_min(snapshot_dates), 1)
    )
    click_stats = _aggregate_clicks(
        clicks.filter(all_not_null("click_time")), click_date.alias("day")
    )
    partitioned_df = join_lookup(
        click_stats, ad_history, ["ad_id"], "inner"
    ).repartition("ip_address")
    context = partitioned_df.select(*click_stats.columns, F.inline("history"))
    return _score_context(
        context.filter(F.col("day") < F.col("snapshot_date")), rules, "snapshot_date"
    )


def compute_subnet_reputation(features: DataFrame) -> DataFrame:
    """Aggregate risk per subnet, so that bots rotating IPs within a subnet remain detectable."""
    return (
        features.withColumn("subnet", subnet_of(F.col("ip_address")))
        .filter(all_not_null("subnet"))
        .groupBy("subnet")
        .agg(
            F.count("*").alias("total_ips"),
            F.count_if("fraud_suspected").alias("suspected_ips"),
            F.avg("fraud_risk_score").alias("avg_risk_score"),
            F.max("fraud_risk_score").alias("max_risk_score"),
        )
    )
