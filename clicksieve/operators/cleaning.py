"""Lenient and strict row-level cleaning of the raw tables.

``clean_*`` repairs values and keeps as many rows as possible, for features and models. ``filter_valid_*``,
``validate_connection_emails`` and ``standardize_ads`` keep only well-formed data without repairing it, for reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.addresses import clean_ip, is_dotted_quad
from clicksieve.functions.columns import all_of, fill_null, all_not_null
from clicksieve.functions.emails import clean_email, validate_email
from clicksieve.functions.rates import decimal_ratio
from clicksieve.functions.text import capitalize_words, clean_device_type, lower_trimmed
from clicksieve.functions.times import TIME_FORMATS, parse_time
from clicksieve.functions.web import count_tracking_tags, remove_tracking_tags

AD_NAME_COLUMNS = ("advertiser", "campaign_name", "category")


def coerce_timestamps(
    df: DataFrame, column: str, formats: Sequence[str] = tuple(TIME_FORMATS)
) -> DataFrame:
    """Parse a string column as UTC timestamps and drop rows where it is null or unparseable."""
    if dict(df.dtypes)[column] == "string":
        df = df.withColumn(column, parse_time(F.trim(column), formats))
    return df.filter(all_not_null(column))


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Return timestamped clicks with normalized IPs and device types. ``email`` is null because clicks have none."""
    return coerce_timestamps(clicks, "click_time").withColumns(
        {
            "ip_address": clean_ip(F.col("ip_address")),
            "device_type": clean_device_type(F.col("device_type")),
            "email": F.lit(None).cast("string"),
        }
    )


def clean_connections(connections: DataFrame) -> DataFrame:
    """Clean each connection's IP address and email without dropping rows."""
    return connections.withColumns(
        {
            "ip_address": clean_ip(F.col("ip_address")),
            "email": clean_email(F.col("email")),
        }
    )


def audit_emails(connections: DataFrame) -> DataFrame:
    """Add the cleaned email alongside the original and flag emails that cannot be repaired."""
    cleaned = connections.withColumn("email_clean", clean_email(F.col("email")))
    return cleaned.withColumn("invalid_email_flag", F.col("email_clean").isNull())


def standardize_names(ads: DataFrame) -> DataFrame:
    """Trim and title-case the advertiser, campaign and category names."""
    return ads.withColumns(
        {name: capitalize_words(F.trim(name)) for name in AD_NAME_COLUMNS}
    )


def standardize_ads(ads: DataFrame) -> DataFrame:
    """Drop ads with a null ID, standardize names and deduplicate."""
    return standardize_names(ads.filter(all_not_null("ad_id"))).distinct()


def is_valid_click() -> Column:
    """Return a predicate for clicks with a timestamp and a dotted-quad IP address."""
    return all_not_null("click_time") & is_dotted_quad(F.col("ip_address"))


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep valid clicks, dropping the click ID and lowercasing the device type."""
    return clicks.filter(is_valid_click()).select(
        "ad_id",
        lower_trimmed(F.col("device_type")).alias("device_type"),
        "ip_address",
        "click_time",
        "referrer_url",
        "user_agent",
    )


def filter_valid_performance(performance: DataFrame) -> DataFrame:
    """Keep reports whose impressions and clicks are non-null and non-negative."""
    return performance.filter(_all_non_negative("impressions", "clicks")).drop(
        "perf_id"
    )


def validate_connection_emails(connections: DataFrame) -> DataFrame:
    """Lowercase well-formed emails and set malformed ones to null, without dropping rows."""
    return connections.withColumn("email", validate_email(F.col("email"))).drop(
        "conn_id"
    )


def with_clean_referrer(clicks: DataFrame) -> DataFrame:
    """Add a canonical referrer URL without tracking parameters, and the number of parameters removed."""
    url = F.col("referrer_url")
    return clicks.withColumns(
        {
            "referrer_clean": remove_tracking_tags(url),
            "tags_removed": count_tracking_tags(url),
        }
    )


def with_computed_rates(performance: DataFrame) -> DataFrame:
    """Add click-through and conversion rates computed from the counts, using 0 when the denominator is zero."""
    return performance.withColumns(
        {
            "ctr_computed": fill_null(
                decimal_ratio(F.col("clicks"), F.col("impressions")), 0
            ),
            "conversion_rate_computed": fill_null(
                decimal_ratio(F.col("conversions"), F.col("clicks")), 0
            ),
        }
    )


def audit_rates(performance: DataFrame) -> DataFrame:
    """Return reports with valid counts whose reported rates are null or differ from the computed rates."""
    valid_reports = performance.filter(
        _all_non_negative("impressions", "clicks", "conversions")
    )
    return (
        with_computed_rates(valid_reports)
        .select(
            "perf_id",
            "ctr_computed",
            "conversion_rate_computed",
            (~F.equal_null("ctr", "ctr_computed")).alias("ctr_differs"),
            (~F.equal_null("conversion_rate", "conversion_rate_computed")).alias(
                "conversion_rate_differs"
            ),
        )
        .filter(F.col("ctr_differs") | F.col("conversion_rate_differs"))
    )


def _all_non_negative(*columns: str) -> Column:
    return all_of(F.col(name) >= 0 for name in columns)
