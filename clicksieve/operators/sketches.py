"""Approximate aggregations using fixed-size sketches, for when an exact result is not worth the shuffle."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.times import SECOND, micros, utc_date
from clicksieve.operators.windows import count_clicks_per_instant, with_gap

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Low-cardinality sketches are much smaller.
REACH_PRECISION = 14

_SKETCH_ENTRIES_PER_STEP = 10
_MERGE_TASKS = 256
_COUNTERS_PER_HEAVY_HITTER = 20


def build_daily_reach_sketches(
    clicks: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Compute the exact click count and a HyperLogLog sketch of IP addresses per ad and date."""
    return (
        clicks.filter(all_not_null("ad_id", "click_time"))
        .groupBy("ad_id", utc_date(F.col("click_time")).alias("as_of_date"))
        .agg(
            F.count("*").alias("clicks"),
            F.hll_sketch_agg("ip_address", precision).alias("addresses"),
        )
    )


def estimate_ad_reach(
    sketches: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Merge the daily sketches into each ad's click count and estimated distinct IPs over an inclusive date range."""
    if start_date:
        sketches = sketches.filter(F.col("as_of_date") >= start_date)
    if end_date:
        sketches = sketches.filter(F.col("as_of_date") <= end_date)
    return sketches.groupBy("ad_id").agg(
        F.sum("clicks").alias("total_clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias(
            "unique_ips_estimate"
        ),
    )


def estimate_median_click_gaps(
    clicks: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Compute the count, exact mean and approximate median of inter-click gaps for ads with at least two clicks.

    The median is accurate to within ``rank_error``. Only gaps between distinct timestamps are sketched. Tied clicks add
    a known number of zero gaps, which determines the sketch quantile that corresponds to the overall median.
    """
    num_steps = math.ceil(1 / rank_error)
    quantiles = [step / num_steps for step in range(math.ceil(num_steps / 2) + 1)]
    gap_stats = (
        with_gap(
            count_clicks_per_instant(clicks.filter(all_not_null("ad_id")), ["ad_id"]),
            "ad_id",
        )
        .groupBy("ad_id")
        .agg(
            (F.sum("clicks") - 1).alias("gap_count"),
            F.count("gap_micros").alias("sketched"),
            fill_null(F.sum("gap_micros"), 0).alias("lifetime"),
            F.percentile_approx(
                "gap_micros", quantiles, _SKETCH_ENTRIES_PER_STEP * num_steps
            ).alias("quantiles"),
        )
    )
    median_rank_in_sketch = F.col("sketched") - F.col("gap_count") / 2
    step = F.round(num_steps * median_rank_in_sketch / F.col("sketched")).cast("int")
    median = F.when(median_rank_in_sketch > 0, F.col("quantiles")[step]).otherwise(0)
    return gap_stats.filter(F.col("gap_count") > 0).select(
        "ad_id",
        "gap_count",
        (F.col("lifetime") / F.col("gap_count") / micros(SECOND)).alias("mean_gap_sec"),
        (median / micros(SECOND)).alias("median_gap_sec"),
    )


def find_heavy_hitter_ips(clicks: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Return every IP with at least ``min_fraction`` of the clicks, and none with less than half that fraction.

    A single pass builds a frequent-items sketch per task, so raw IPs are never shuffled. The sketches are merged in two
    stages, and have enough counters to keep the error in ``clicks_estimate`` under a quarter of ``min_fraction``.
    """
    top_k = math.ceil(2 / min_fraction)
    num_counters = F.lit(math.ceil(_COUNTERS_PER_HEAVY_HITTER / min_fraction))
    ips = clicks.filter(all_not_null("ip_address")).withColumn(
        "merge_task", F.spark_partition_id() % _MERGE_TASKS
    )
    agg_exprs = [
        F.call_function(
            "approx_top_k_accumulate", F.col("ip_address"), num_counters
        ).alias("sketch"),
        F.count("*").alias("clicks"),
    ]
    # Spark cannot combine zero sketches, so always include an empty one.
    partial_sketches = (
        ips.groupBy("merge_task")
        .agg(*agg_exprs)
        .drop("merge_task")
        .union(ips.limit(0).agg(*agg_exprs))
    )
    merged_df = partial_sketches.agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("clicks").alias("clicks"),
    )
    return (
        merged_df.select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
            "clicks",
        )
        .filter(
            all_not_null("item")
            & (F.col("count") >= F.col("clicks") * (0.75 * min_fraction))
        )
        .select(
            F.col("item").alias("ip_address"), F.col("count").alias("clicks_estimate")
        )
    )
