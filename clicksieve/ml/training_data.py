"""Training data preparation: features, labels and train/validation splits."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import as_indicator, fill_null, all_not_null
from clicksieve.functions.text import UNKNOWN_CATEGORY, normalize_category
from clicksieve.functions.times import as_utc
from clicksieve.operators.ad_days import (
    AD_DAY,
    REPORTED_FIGURES,
    daily_clicks,
    join_nearest_day,
)
from clicksieve.operators.joins import attach_ad_attributes, join_lookup
from clicksieve.operators.ordering import exact_quantile
from clicksieve.operators.sampling import TRAIN

NUMERIC_FEATURES = ("clicks_day", *REPORTED_FIGURES)
CATEGORY_FEATURE = "category_norm"
FEATURES = (*NUMERIC_FEATURES, CATEGORY_FEATURE)

VALIDATION = "validation"
VALIDATION_SPAN = timedelta(days=7)

# Proxy label settings: the minimum clicks to flag a day with zero conversions, the clicks discounted per
# conversion, and the quantile of excess clicks at or above which a day is labelled as fraud.
BUSY_DAY_CLICKS = 50
CLICKS_PER_CONVERSION = 10
SUSPECT_QUANTILE = 0.98


def heuristic_label() -> Column:
    """Return 1 for a high-volume ad-day with zero conversions. Null conversions are not treated as zero."""
    return as_indicator(
        (F.col("clicks_day") >= BUSY_DAY_CLICKS) & (F.col("conversions") == 0)
    )


def with_quantile_label(
    ad_days: DataFrame, quantile: float = SUSPECT_QUANTILE
) -> DataFrame:
    """Add ``score`` (clicks not explained by conversions) and ``quantile_label``, which flags the highest scores."""
    expected_clicks = CLICKS_PER_CONVERSION * fill_null("conversions", 0).cast("long")
    scored = ad_days.withColumn(
        "score", F.col("clicks_day").cast("long") - expected_clicks
    )
    threshold = exact_quantile(scored, "score", quantile)
    return scored.withColumn(
        "quantile_label", as_indicator(F.col("score") >= F.lit(threshold))
    )


def labelled_ad_days(clicks: DataFrame, performance: DataFrame) -> DataFrame:
    """Return each ad-day's numeric features and label, using the nearest report. Missing metrics default to 0.

    Falls back to the heuristic label if ``performance`` has no ``fraud`` column.
    """
    has_labels = "fraud" in performance.columns
    reports = (
        performance if has_labels else performance.withColumn("fraud", F.lit(False))
    )
    return join_nearest_day(daily_clicks(clicks), reports).select(
        *AD_DAY,
        *(
            fill_null(F.col(name).cast("double"), 0.0).alias(name)
            for name in NUMERIC_FEATURES
        ),
        (as_indicator(F.col("fraud")) if has_labels else heuristic_label()).alias(
            "label"
        ),
    )


def training_table(
    clicks: DataFrame, performance: DataFrame, ads: DataFrame
) -> DataFrame:
    """Build the training table: one labelled row per ad-day with eight features, including the ad category."""
    categories = ads.withColumn(CATEGORY_FEATURE, normalize_category(F.col("category")))
    return attach_ad_attributes(
        labelled_ad_days(clicks, performance), categories, [CATEGORY_FEATURE]
    ).select(
        *AD_DAY,
        *NUMERIC_FEATURES,
        fill_null(CATEGORY_FEATURE, UNKNOWN_CATEGORY).alias(CATEGORY_FEATURE),
        "label",
    )


def require_rows(train_df: DataFrame) -> int:
    """Return the training row count, raising ``ValueError`` if it is zero."""
    row_count = train_df.count()
    if not row_count:
        raise ValueError("there are no rows to train on")
    return row_count


def ensure_two_classes(train_df: DataFrame) -> DataFrame:
    """If only one class is present, mark rows flagged by the quantile label as fraud, since training needs two."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        return train_df
    relabelled = with_quantile_label(train_df).withColumn(
        "label", F.greatest("label", "quantile_label")
    )
    return relabelled.select(*train_df.columns)


def validation_start(now: datetime) -> date:
    """Return the first date of the validation period held out by the time-based split."""
    return as_utc(now).date() - VALIDATION_SPAN


def split_by_time(df: DataFrame, now: datetime) -> DataFrame:
    """Add ``split``: "validation" starting seven days before ``now``, and "train" for earlier dates."""
    return df.withColumn(
        "split",
        F.when(F.col("as_of_date") >= validation_start(now), VALIDATION).otherwise(
            TRAIN
        ),
    )


def label_signals(signals: DataFrame, performance: DataFrame) -> DataFrame:
    """Label daily signals with 1 if any report for the ad-day is flagged as fraud. Unlabelled ad-days are dropped."""
    labels = (
        performance.filter(all_not_null("fraud"))
        .groupBy(F.col("date").alias("as_of_date"), "ad_id")
        .agg(F.max(F.col("fraud").cast("int")).alias("label"))
    )
    return join_lookup(signals, labels, AD_DAY, "inner")
