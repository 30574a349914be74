"""Hand-computed examples covering each operator's thresholds and tie-breaking. All values are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType

from clicksieve.graph.click_graph import ad_graph_features
from clicksieve.operators import identities, traffic
from clicksieve.operators.ip_features import compute_subnet_reputation
from clicksieve.operators.numbers import coerce_numbers
from tests.builders import at, make_df, make_input_df
from tests.comparison import assert_rows_equal

NOON = at("2024-01-10 12:00")
DAY = date(2024, 1, 10)


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def test_identity_hubs_require_twenty_accounts_or_two_devices(spark):
    rows = [
        {"ip": num_users, "user_id": str(user)}
        for num_users in (19, 20)
        for user in range(num_users)
    ]
    rows += [
        {"email": email, "device_fingerprint": device}
        for email, device in (("A", "x"), (" a", "y"), ("b", "x"))
    ]
    hubs_df = identities.find_identity_hubs(make_input_df(spark, "enriched_log", rows))
    assert_rows_equal(hubs_df, [("ip", "20", 20, 20), ("email", "a", 2, 2)])


def test_multi_country_window_includes_ten_minute_boundary(spark):
    events = [
        ("a", "de", 0),
        ("a", "FR", 600),
        ("a", "FR", 601),
        ("b", "DE", 0),
        ("b", "FR", 601),
        ("b", "de", -1),
    ]
    rows = [(email, country, after(seconds)) for email, country, seconds in events]
    log_df = make_df(spark, "email string, country string, click_time timestamp", rows)
    assert_rows_equal(identities.find_multi_country_emails(log_df), [("a", 2, 2, NOON)])


def test_subnet_reputation_and_graph_features(spark):
    scores = [
        ("10.0.1.1", True, 3),
        ("10.0.001.9", False, 0),
        ("10.0.2.1", False, 1),
        ("10.0.1.256", True, 4),
    ]
    subnets_df = compute_subnet_reputation(
        make_df(
            spark,
            "ip_address string, fraud_suspected boolean, fraud_risk_score int",
            scores,
        )
    )
    assert_rows_equal(
        subnets_df, [("10.0.1.0/24", 2, 1, 1.5, 3), ("10.0.2.0/24", 1, 0, 1.0, 1)]
    )
    edges = [("a", "X", 3), ("b", "X", 1), ("b", "Y", 2)]
    features_df = ad_graph_features(
        make_df(spark, "ip_address string, ad_id string, click_count long", edges)
    )
    assert_rows_equal(
        features_df, [("X", 2, 0.5, 1.5, 0.75, 0.625), ("Y", 1, 0.0, 2.0, 1.0, 1.0)]
    )


def test_sign_in_is_attributed_to_latest_click_at_or_before_it(spark):
    join_key = {"ad_id": "1", "ip_address": "a"}
    clicks_df = make_input_df(
        spark,
        "raw_clicks",
        [{**join_key, "click_time": after(seconds)} for seconds in (10.5, 0, 0)],
    )
    sign_ins = [
        *(
            {**join_key, "connection_datetime": after(seconds)}
            for seconds in (-1, 0, 10, 9000)
        ),
        join_key,
    ]
    result_df = traffic.attribute_sign_ins(
        make_input_df(spark, "ad_connections", sign_ins), clicks_df
    )
    attributed_rows = [
        (2, "attributed", 2, 0.0),
        (3, "attributed", 2, 10.0),
        (4, "attributed", 1, 8989.5),
    ]
    assert_rows_equal(
        result_df,
        [(1, "no_click", None, None), *attributed_rows, (5, "incomplete", None, None)],
    )


def test_coerce_numbers_casts_strings_without_rounding_or_overflow(spark):
    cases = [
        (" +007.0", "0.250", 7, Decimal("0.25"), ""),
        (str(-(2**63)), "", -(2**63), None, ""),
        (str(2**63), "10", None, None, "whole,rate"),
        ("7.5", "0.251", None, None, "whole,rate"),
        ("7.", "1e0", None, None, "whole,rate"),
        ("7\n", None, None, None, "whole"),
    ]
    df = make_df(spark, "whole string, rate string", [case[:2] for case in cases])
    assert_rows_equal(
        coerce_numbers(df, {"rate": DecimalType(3, 2), "whole": LongType()}),
        [case[2:] for case in cases],
    )
