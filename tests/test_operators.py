"""Tests for operators on boundary values and edge cases. All IP addresses and emails are fictional."""

import math
from datetime import date, timedelta
from decimal import Decimal
from difflib import SequenceMatcher

import pytest
from pyspark.errors import PySparkException

from clicksieve.operators import ad_days, quality, signals, staging, windows
from clicksieve.operators.categories import (
    CANONICAL_CATEGORIES,
    normalize_categories_fuzzy,
)
from clicksieve.operators.cleaning import clean_clicks, clean_connections
from clicksieve.operators.dashboards import HIGH_RISK_IPS, run_dashboard_query
from clicksieve.operators.ip_features import (
    RiskRules,
    ip_features,
    compute_own_traffic_features,
    with_bigint_totals,
)
from clicksieve.plans.features import store_ip_features
from clicksieve.queries.cleaning import (
    CLEAN_CLICKS_SQL,
    CLEAN_CONNECTIONS_SQL,
    fuzzy_ad_categories,
)
from clicksieve.queries.defaults import NOW
from clicksieve.queries.detection import SUSPICIOUS_CLICKS_SQL
from clicksieve.sources.tables import read_tables
from tests.builders import at, make_input_df
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows

START = at("2024-01-10 00:00")


def make_clicks_df(spark, *offsets_sec, **overrides):
    base_row = {
        "ad_id": "AD1",
        "ip_address": "10.0.0.1",
        "device_type": "Mobile",
        **overrides,
    }
    return make_input_df(
        spark,
        "raw_clicks",
        [{**base_row, "click_time": START + timedelta(seconds=s)} for s in offsets_sec],
    )


def make_ad_performance_df(spark, *rows):
    return make_input_df(
        spark, "ad_performance", [{"ad_id": "AD1", **row} for row in rows]
    )


def test_dedup_keeps_first_click_per_second_and_is_idempotent(spark):
    deduped_df = staging.dedup_clicks(
        staging.stage_clicks(make_clicks_df(spark, 0.9, 0.1, 1.0), NOW)
    )
    assert_rows_equal(
        deduped_df.select("click_ts"),
        [(START + timedelta(seconds=s),) for s in (0.1, 1.0)],
    )
    assert_rows_equal(staging.dedup_clicks(deduped_df), collect_rows(deduped_df))


def test_trailing_counts_include_window_bounds_and_ties(spark):
    counts_df = windows.with_trailing_count(
        make_clicks_df(spark, 0, 300, 300, 300.000001)
    )
    assert_rows_equal(
        counts_df.select("click_id", "trailing_clicks"),
        [(1, 1), (2, 3), (3, 3), (4, 3)],
    )


def test_click_gaps_span_empty_time_buckets(spark):
    gaps_df = windows.with_click_gaps(
        make_clicks_df(spark, 10**8, 59.5, 1, 60, 60, 10**8 + 2), {"gap": "ad_id"}
    )
    assert_rows_equal(
        gaps_df.select("click_id", "gap"),
        [(3, None), (2, 58.5), (4, 0.5), (5, 0.0), (1, 1e8 - 60), (6, 2.0)],
    )


def test_burst_window_spans_midnight_and_night_hours_end_at_6am(spark):
    daily_signals_df = signals.compute_daily_click_signals(
        make_clicks_df(spark, -1, -1, 1, 21_599, 21_600)
    )
    assert_rows_equal(
        daily_signals_df.select("as_of_date", "burst_max_5min", "night_click_rate"),
        [
            (date(2024, 1, 9), 2, Decimal("0.0000")),
            (date(2024, 1, 10), 3, Decimal("0.6667")),
        ],
    )


@pytest.mark.parametrize(
    "days, chosen",
    [
        ([12, 8, 8], 2),
        ([8, 11], 2),
        ([9, 10, 10, 11], 2),
        ([None, 31], 2),
        ([None, None], 1),
        ([], None),
    ],
)
def test_join_nearest_day_breaks_ties_by_earlier_date_then_lower_id(
    spark, days, chosen
):
    performance_df = make_ad_performance_df(
        spark, *({"date": day and date(2024, 1, day)} for day in days)
    )
    joined_df = ad_days.join_nearest_day(
        ad_days.daily_clicks(make_clicks_df(spark, 0)), performance_df
    )
    assert_rows_equal(joined_df.select("perf_id"), [(chosen,)])


def test_ip_features_match_naive_three_way_join(spark, awkward_dir):
    clicks_df, performance_df, connections_df = read_tables(
        spark, awkward_dir, "raw_clicks", "ad_performance", "ad_connections"
    )
    risk_rules = RiskRules(risky_domains=["burnbox"])
    features_df = ip_features(
        clean_clicks(clicks_df),
        performance_df,
        clean_connections(connections_df),
        risk_rules,
    )
    reference_sql = f"""
        SELECT ip_address, sum(ifnull(clicks, 0))::BIGINT AS total_clicks, avg(gap) AS avg_time_between_clicks_sec,
               avg((contains(sign_in_email, 'burnbox') IS TRUE)::INTEGER) AS avg_email_risk_score
        FROM (
            SELECT click.ip_address, clicks, sign_in.email AS sign_in_email,
                   (epoch_us(click_time) - lag(epoch_us(click_time)) OVER in_time_order) / 1e6 AS gap
            FROM ({CLEAN_CLICKS_SQL}) click
            JOIN ad_performance USING (ad_id) JOIN ({CLEAN_CONNECTIONS_SQL}) sign_in USING (ad_id)
            WINDOW in_time_order AS (PARTITION BY click.ip_address ORDER BY click_time)
        )
        WHERE ip_address IS NOT NULL GROUP BY ALL
    """
    columns = [
        "ip_address",
        "total_clicks",
        "avg_time_between_clicks_sec",
        "avg_email_risk_score",
    ]
    assert_matches_sql(
        with_bigint_totals(features_df).select(columns), reference_sql, awkward_dir
    )


def test_join_fanout_reduces_avg_gap_except_in_own_traffic_features(spark):
    connections_df = make_input_df(spark, "ad_connections", [{"ad_id": "AD1"}] * 3)
    input_dfs = (
        make_clicks_df(spark, 0, 110),
        make_ad_performance_df(spark, {}, {}),
        connections_df,
    )
    strict_rules = RiskRules(min_seconds_between_clicks=10.5)
    columns = ["click_to_conv_ratio", "avg_time_between_clicks_sec", "fraud_suspected"]
    assert_rows_equal(
        ip_features(*input_dfs, strict_rules).select(columns), [(math.inf, 10.0, True)]
    )
    assert_rows_equal(
        compute_own_traffic_features(*input_dfs, strict_rules).select(columns),
        [(math.inf, 110.0, False)],
    )


def test_totals_exceeding_bigint_are_stored_exactly_and_rank_first(spark, warehouse):
    def make_single_ad_df(num_rows, *columns):
        return spark.range(num_rows).selectExpr("'AD1' AS ad_id", *columns)

    clicks_df = make_single_ad_df(
        10_000,
        "'a' AS ip_address",
        "'Mobile' AS device_type",
        "timestamp_seconds(id) AS click_time",
    )
    performance_df = make_single_ad_df(
        1_000, "2000000000 AS clicks", "4 AS conversions"
    )
    clicks_df = clicks_df.unionByName(clicks_df.limit(1).replace("a", "0"))
    stored_df = store_ip_features(
        warehouse, clicks_df, performance_df, make_single_ad_df(1_000, "'' AS email")
    )
    ranked_df = run_dashboard_query(HIGH_RISK_IPS, features=stored_df).select(
        "total_clicks", "total_conversions", "click_to_conv_ratio"
    )
    assert collect_rows(ranked_df) == [
        (2 * 10**19, 4 * 10**10, 5e8),
        (2 * 10**15, 4 * 10**6, 5e8),
    ]
    with pytest.raises(PySparkException, match="total_clicks of a exceeds bigint"):
        with_bigint_totals(stored_df).collect()


def test_counts_null_keys_duplicate_keys_and_orphans(spark):
    clicks = [(None, "AD1"), (None, None), (1, "gone"), (1, "gone"), (1, "ad1")]
    tables = {
        "ads": make_input_df(
            spark, "ads", [{"ad_id": ad_id} for ad_id in ("AD1", "AD1", None)]
        ),
        "raw_clicks": make_input_df(
            spark,
            "raw_clicks",
            [{"click_id": click_id, "ad_id": ad_id} for click_id, ad_id in clicks],
        ),
    }
    assert_rows_equal(
        quality.count_constraint_violations(tables),
        [("ads", 1, 1, 0, 0), ("raw_clicks", 2, 2, 3, 2)],
    )


def test_misspelled_categories_are_normalized(spark):
    cases = {
        " TECH ": "tech",
        "tehc": "tech",
        "finanse": "finance",
        "Moblie": "mobile",
        "Pets": "pets",
        "\t": None,
    }
    ads_df = make_input_df(spark, "ads", [{"category": category} for category in cases])
    assert_rows_equal(
        normalize_categories_fuzzy(ads_df).select("category", "category_norm"),
        cases.items(),
    )


def test_categories_map_to_most_similar_canonical_name(spark, medium_dir):
    def get_expected_category(category):
        value = (category or "").strip().lower()
        similarity, name = max(
            (SequenceMatcher(None, name, value).ratio(), name)
            for name in CANONICAL_CATEGORIES
        )
        return (
            name
            if similarity >= 0.7
            else {"": None, "moblie": "mobile"}.get(value, value)
        )

    result_rows = collect_rows(fuzzy_ad_categories(spark, medium_dir))
    assert len(result_rows) > 100
    assert [normalized for _, _, normalized in result_rows] == [
        get_expected_category(category) for _, category, _ in result_rows
    ]
