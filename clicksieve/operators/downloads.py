"""Publisher download metrics and training data for app download prediction, built from the account log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.times import elapsed
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordering import exact_medians

CATEGORICAL_COLUMNS = ("app", "device", "os", "channel")
_TRAFFIC_SOURCE_COLUMNS = ("ip", "device_fingerprint")
TRAFFIC_FEATURES = tuple(
    f"{source}_{metric}"
    for source in _TRAFFIC_SOURCE_COLUMNS
    for metric in ("clicks", "accounts")
)


def summarize_publisher_downloads(log: DataFrame) -> DataFrame:
    """Compute each channel's actual downloads, expected downloads for its app mix, and median click-to-download time.

    Click flooding shows up as far fewer downloads than expected, with long delays.
    """
    labelled_clicks = log.filter(F.col("is_attributed").isin(0, 1))
    count_exprs = F.count("*").alias("clicks"), F.sum("is_attributed").alias(
        "downloads"
    )
    totals = labelled_clicks.groupBy("channel").agg(
        count_exprs[0], F.count_distinct("ip").alias("unique_ips"), count_exprs[1]
    )
    app_rates = labelled_clicks.groupBy("app").agg(
        F.avg("is_attributed").alias("app_rate")
    )
    expected = (
        join_lookup(
            labelled_clicks.groupBy("channel", "app").count(),
            app_rates,
            ["app"],
            match_nulls=True,
        )
        .groupBy("channel")
        .agg(F.sum(F.col("count") * F.col("app_rate")).alias("expected_downloads"))
    )
    delays = labelled_clicks.filter(F.col("is_attributed") == 1).withColumn(
        "delay", elapsed("click_time", "attributed_time")
    )
    medians = exact_medians(
        delays.filter(F.col("delay") >= 0), "channel", "delay"
    ).toDF("channel", "median_delay_sec")
    channel_stats = totals.withColumn(
        "download_rate", F.col("downloads") / F.col("clicks")
    )
    return join_lookup(
        join_lookup(channel_stats, expected, ["channel"], match_nulls=True),
        medians,
        ["channel"],
        match_nulls=True,
    )


def build_download_training_data(log: DataFrame) -> DataFrame:
    """Return timestamped clicks with a known outcome as ``label``, plus log-scaled IP and device ``TRAFFIC_FEATURES``."""
    labelled_clicks = log.filter(
        all_not_null("click_time") & F.col("is_attributed").isin(0, 1)
    )
    examples = labelled_clicks.select(
        *_TRAFFIC_SOURCE_COLUMNS,
        *CATEGORICAL_COLUMNS,
        "click_time",
        F.col("is_attributed").alias("label"),
    )
    for source in _TRAFFIC_SOURCE_COLUMNS:
        count_exprs = F.count("*").alias(f"{source}_clicks"), F.count_distinct(
            "user_id"
        ).alias(f"{source}_accounts")
        examples = join_lookup(
            examples, labelled_clicks.groupBy(source).agg(*count_exprs), [source]
        )
    return examples.withColumns(
        {name: F.log1p(fill_null(name, 1)) for name in TRAFFIC_FEATURES}
    )
