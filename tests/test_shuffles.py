"""Tests that jobs over all clicks minimize shuffles and sort in partitions of bounded size."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from clicksieve.operators import signals, staging
from clicksieve.operators.ip_features import compute_ip_feature_snapshots
from clicksieve.queries import features
from clicksieve.queries.defaults import NOW
from clicksieve.session import session_settings
from clicksieve.sources.tables import read_table
from tests.builders import make_input_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.plan_checks import plan_of, plan_that_ran


@pytest.fixture
def clicks(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_clicks")


def get_shuffle_keys(df):
    """Return the partitioning keys of each hash shuffle in the query plan."""
    return re.findall("Exchange hashpartitioning(.*)", plan_of(df))


def test_default_signals_shuffle_once_and_match_skew_handling_path(clicks):
    default_df = signals.compute_daily_click_signals(clicks)
    skewed_df = signals.compute_daily_click_signals(clicks, flood_clicks=2)
    assert len(get_shuffle_keys(skewed_df)) > len(get_shuffle_keys(default_df)) == 1
    assert_rows_equal(skewed_df, collect_rows(default_df))


def test_filtering_by_ip_day_adds_no_shuffle_of_clicks(clicks):
    expected_df = signals.compute_daily_click_signals(clicks).filter(
        F.xxhash64(*signals.IP_DAY_KEY) < 0
    )
    ip_days_df = clicks.sparkSession.createDataFrame(
        expected_df.select(*signals.IP_DAY_KEY).distinct().toArrow()
    )
    assert (
        len(get_shuffle_keys(signals.compute_daily_click_signals(clicks, ip_days_df)))
        == 2
    )
    assert_rows_equal(
        signals.compute_daily_click_signals(clicks, ip_days_df, flood_clicks=2),
        collect_rows(expected_df),
    )


def test_signals_scan_and_aggregate_clicks_once(
    spark, awkward_dir, clicks, written_plans
):
    result_df = signals.fraud_signals(
        clicks, read_table(spark, awkward_dir, "ad_performance"), NOW
    )
    plans = "".join([*written_plans, plan_of(result_df)])
    assert (
        len(re.findall("FileScan .*raw_clicks", plans))
        == plans.count("Generate explode")
        == 1
    )


@pytest.mark.parametrize("flood_clicks", [0, 1000])
def test_recent_ad_count_applies_to_all_keys_of_ip_with_nulls_and_duplicates(
    spark, monkeypatch, flood_clicks
):
    find_floods = signals.find_floods
    now = NOW + timedelta(hours=12)
    monkeypatch.setattr(
        signals, "find_floods", lambda df, keys, _: find_floods(df, keys, flood_clicks)
    )
    cutoff = now - signals.CLICK_LOOKBACK
    epsilon = timedelta(microseconds=1)
    events = [
        ("A", "a", cutoff - epsilon),
        ("B", "a", cutoff - epsilon),
        ("B", "a", cutoff),
        ("C", "a", NOW - epsilon),
    ]
    events += [("A", "b", cutoff - epsilon), ("B", "b", cutoff - epsilon)]
    events += [(None, "a", cutoff), ("D", None, cutoff), ("E", "a", None)]
    rows = [
        {"click_id": 1, "ad_id": ad, "ip_address": ip, "click_time": time}
        for ad, ip, time in events * 2
    ]
    performance_df = make_input_df(spark, "ad_performance")
    result_df = signals.fraud_signals(
        make_input_df(spark, "raw_clicks", rows), performance_df, now
    )
    assert_rows_equal(
        result_df.select("ad_id", "ip_address", "clicks_day", "uniq_ads_ip_24h"),
        [
            ("A", "a", 2, 2),
            ("B", "a", 4, 2),
            ("C", "a", 2, 2),
            ("A", "b", 2, 1),
            ("B", "b", 2, 1),
        ],
    )
    assert signals.fraud_signals(
        make_input_df(spark, "raw_clicks"), performance_df, now
    ).isEmpty()


def test_snapshots_do_not_shuffle_by_ip_and_date(spark, awkward_dir):
    snapshot_dates = [date(2024, 1, 30), date(2024, 1, 31)]
    snapshots_df = compute_ip_feature_snapshots(
        *features.load_clean_risk_inputs(spark, awkward_dir), snapshot_dates
    )
    assert not [
        keys
        for keys in get_shuffle_keys(snapshots_df)
        if "snapshot_date" in keys and "ip_address" in keys
    ]


def test_dedup_splits_skewed_partition_before_sorting(spark):
    string_exprs = (
        f"string(id % 2) AS {name}"
        for name in ("ip_address", "device_type", "referrer_url", "user_agent")
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "'a' AS ad_id", "timestamp_micros(id) click_time", *string_exprs
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        deduped_df = staging.dedup_clicks(staging.stage_clicks(skewed_df, NOW))
        assert re.search(
            "AQEShuffleRead .*skewed", plan_that_ran(deduped_df).rpartition("Sort ")[2]
        )
        assert_rows_equal(deduped_df.select(F.unix_micros("click_ts")), [(0,)])


def make_staged_clicks(spark, num_rows, second):
    """Build staged clicks where the SQL expression ``second`` maps id to epoch second. Same-second clicks are duplicates."""
    column_names = "ad_id", "ip_address", "device_type", "referrer_url", "user_agent"
    string_exprs = (
        f"concat('1.2.3.', {second} % 7) AS {name}" for name in column_names
    )
    time_expr = f"timestamp_micros({second} * 1000000 + id) AS click_time"
    return staging.stage_clicks(
        spark.range(num_rows, numPartitions=4).selectExpr(time_expr, *string_exprs), NOW
    )


@pytest.mark.parametrize("rows", [8_000, 32_000])
def test_dedup_shuffles_unskewed_clicks_once_into_bounded_partitions(spark, rows):
    staged_df = make_staged_clicks(spark, rows, second="id")
    assert len(get_shuffle_keys(staging.dedup_clicks(staged_df))) == 1
    partition_sizes = dict(
        staging.dedup_clicks(staged_df, clicks_per_task=1000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == rows and max(partition_sizes.values()) < 1200
    )


def test_dedup_keeps_earliest_click_for_skewed_and_unskewed_keys(spark):
    deduped_df = staging.dedup_clicks(
        make_staged_clicks(spark, 60_000, second="least(id DIV 2, 10000)")
    )
    assert_rows_equal(
        deduped_df.select(F.unix_micros("click_ts")),
        [(second * 1_000_002,) for second in range(10_001)],
    )
