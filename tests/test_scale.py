"""Tests for cluster scalability: minimal scans, no single-task bottlenecks, skew handling and safe task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clicksieve.operators import windows
from clicksieve.operators.ordering import add_row_index
from clicksieve.queries import detection, features, reports, timelines
from clicksieve.session import session_settings
from clicksieve.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.plan_checks import UNSCALABLE_PLAN_PATTERN, plan_of, plan_that_ran

NUM_ROWS = 300_000


def get_max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    partition_ids_df = materialize(df.withColumn("task", F.spark_partition_id()))
    return partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]


@pytest.fixture
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed_clicks(spark):
    """Return clicks where a third are duplicates of one click and a third come from one IP/ad pair throughout the day."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS click_id",
        "string(if(id % 3 < 2, id % 3, id % 1000)) AS ad_id",
        "string(if(id % 3 < 2, id % 3, id % 5000)) AS ip_address",
        "'Mobile' AS device_type",
        "timestamp_seconds(if(id % 3 = 0, 0, id / 4)) AS click_time",
    )


def test_detects_unscalable_plans(spark):
    df = spark.range(100, numPartitions=4)
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(df.selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(df.join(df.toDF("other"), F.col("id") < F.col("other")))
    )


@pytest.mark.parametrize(
    "query",
    [
        detection.detect_fraud_true_counts,
        features.ip_features_own_traffic,
        reports.top_ips,
        timelines.click_gaps,
    ],
)
def test_unused_text_columns_are_pruned(spark, small_dir, query):
    assert not re.search("referrer_url|user_agent", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query", [detection.detect_fraud, features.build_fraud_signals]
)
def test_raw_clicks_are_fully_scanned_once(spark, small_dir, watch_writes, query):
    plans = watch_writes(plan_that_ran)
    query(spark, small_dir)
    scans = re.findall("FileScan .*raw_clicks.*", "".join(plans))
    assert (
        len([scan for scan in scans if "GreaterThanOrEqual(click_time," not in scan])
        == 1
    )


def test_trailing_counts_avoid_skew_from_hot_key_and_duplicates(
    skewed_clicks, nothing_is_small
):
    instant_counts_df = windows.count_clicks_per_instant(
        skewed_clicks, windows.BURST_KEY
    )
    assert (
        get_max_partition_rows(
            windows.compute_trailing_counts(instant_counts_df, windows.BURST_KEY)
        )
        < NUM_ROWS / 10
    )
    counts_df = windows.with_trailing_count(skewed_clicks)
    assert get_max_partition_rows(counts_df) < NUM_ROWS / 10
    assert_rows_equal(
        counts_df.filter("click_id % 3 = 0").groupBy("trailing_clicks").count(),
        [(NUM_ROWS // 3, NUM_ROWS // 3)],
    )


def test_gaps_avoid_skew_from_hot_key_and_duplicates(skewed_clicks, nothing_is_small):
    instant_counts_df = windows.count_clicks_per_instant(skewed_clicks, ["ad_id"])
    assert (
        get_max_partition_rows(windows.with_gap(instant_counts_df, "ad_id"))
        < NUM_ROWS / 10
    )
    assert (
        get_max_partition_rows(windows.with_click_gaps(skewed_clicks, {"gap": "ad_id"}))
        < NUM_ROWS / 10
    )


@pytest.fixture(scope="module")
def flood(spark):
    """Return clicks from a single IP/ad pair, one every 200 microseconds for a minute."""
    columns = (
        "id AS click_id",
        "'ad' AS ad_id",
        "'ip' AS ip_address",
        "timestamp_micros(id * 200) AS click_time",
    )
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(*columns)


def test_trailing_counts_avoid_skew_from_one_minute_burst(flood, nothing_is_small):
    counts_df = windows.compute_trailing_counts(
        windows.count_clicks_per_instant(flood, windows.BURST_KEY), windows.BURST_KEY
    )
    assert get_max_partition_rows(counts_df) < NUM_ROWS / 10
    assert counts_df.filter("trailing_clicks = instant / 200 + 1").count() == NUM_ROWS


def test_gaps_avoid_skew_from_one_minute_burst(flood, nothing_is_small):
    gaps_df = windows.with_gap(
        windows.count_clicks_per_instant(flood, ["ad_id"]), "ad_id"
    )
    assert get_max_partition_rows(gaps_df) < NUM_ROWS / 10
    assert_rows_equal(
        gaps_df.groupBy("gap_micros").count(), [(None, 1), (200, NUM_ROWS - 1)]
    )


@pytest.fixture
def unreliable_rows(spark):
    """Return a DataFrame whose tasks all fail on their first attempt, after emitting their rows."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(1000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id long"
    )


def test_retried_tasks_write_each_row_exactly_once(warehouse, unreliable_rows):
    assert warehouse.append("layer.ids", unreliable_rows) == 1000
    assert_rows_equal(warehouse.read("layer.ids"), [(n,) for n in range(1000)])


def test_retried_tasks_index_each_row_exactly_once(unreliable_rows):
    assert_rows_equal(
        add_row_index(unreliable_rows, ["id"], "number")[0],
        [(n, n) for n in range(1000)],
    )
