"""Daily click counts per ad, joined to ad performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import all_not_null
from clicksieve.functions.times import utc_date
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize

AD_DAY = ("as_of_date", "ad_id")
REPORTED_FIGURES = (
    "impressions",
    "perf_clicks",
    "conversions",
    "ctr",
    "conversion_rate",
    "bounce_rate",
)


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count timestamped clicks per ad and UTC date as ``clicks_day``, including groups with a null ``ad_id``."""
    return (
        clicks.filter(all_not_null("click_time"))
        .groupBy("ad_id", utc_date(F.col("click_time")).alias("as_of_date"))
        .agg(F.count("*").alias("clicks_day"))
    )


def _prepare_reports(performance: DataFrame) -> DataFrame:
    return performance.filter(all_not_null("ad_id")).withColumnsRenamed(
        {"date": "as_of_date", "clicks": "perf_clicks"}
    )


def join_same_day(ad_days: DataFrame, performance: DataFrame) -> DataFrame:
    """Left join ad-days to same-day reports, giving one row per match, or one with null metrics if unmatched.

    Spark cannot split a hot key on the right side of a left join, and an ad-day can have any number of reports.
    To handle that skew, inner join the reports to the ad-days and then union the unmatched ad-days.
    """
    ad_days = materialize(ad_days)
    reports = (
        _prepare_reports(performance)
        .filter(all_not_null("as_of_date"))
        .select(*AD_DAY, "perf_id", *REPORTED_FIGURES)
    )
    matched = join_lookup(reports, ad_days, AD_DAY, "inner")
    unmatched = ad_days.join(
        reports.select(*AD_DAY).distinct(), list(AD_DAY), "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *ad_days.columns, "perf_id", *REPORTED_FIGURES
    )


def join_nearest_day(ad_days: DataFrame, performance: DataFrame) -> DataFrame:
    """As-of join each ad-day to the ad's nearest report by date, in either direction and with no distance limit.

    Ties go to the earlier date, then the lower ``perf_id``; undated reports are only a fallback. To avoid a
    many-to-many join, both inputs are unioned into one timeline per ad and the reports are forward-filled and
    backward-filled. Reports are deduplicated by date, so a timeline has at most two rows per calendar day.
    """
    report = F.struct(
        "perf_id", F.col("as_of_date").alias("perf_date"), *REPORTED_FIGURES, "fraud"
    )
    reports = (
        _prepare_reports(performance)
        .groupBy(*AD_DAY)
        .agg(F.min_by(report, "perf_id").alias("report"))
    )
    timeline = ad_days.unionByName(reports, allowMissingColumns=True)

    as_of_date = F.col("as_of_date")
    is_ad_day = F.col("report").isNull()
    fill_window = Window.partitionBy("ad_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_report = F.last("report", ignorenulls=True)
    days_since_previous = F.datediff(as_of_date, "earlier.perf_date")
    days_until_next = F.datediff("later.perf_date", as_of_date)
    is_next_closer = all_not_null("later") & (
        days_since_previous.isNull() | (days_until_next < days_since_previous)
    )
    return (
        timeline.withColumns(
            {
                "earlier": last_report.over(
                    fill_window.orderBy(as_of_date.asc_nulls_first(), is_ad_day)
                ),
                "later": last_report.over(
                    fill_window.orderBy(as_of_date.desc_nulls_last(), is_ad_day)
                ),
            }
        )
        .filter(is_ad_day)
        .withColumn(
            "nearest",
            F.when(is_next_closer, F.col("later")).otherwise(F.col("earlier")),
        )
        .select(*ad_days.columns, "nearest.*")
    )
