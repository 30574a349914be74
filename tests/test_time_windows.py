"""Tests comparing time windows with brute-force results for timestamps near tick, window and slice boundaries."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from clicksieve.functions.times import MICROSECOND, micros
from clicksieve.operators import identities, traffic, windows
from tests.builders import make_input_df
from tests.comparison import assert_rows_equal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WINDOW_DURATIONS = [timedelta(minutes=5), timedelta(microseconds=10_007), MICROSECOND]


def make_boundary_timestamp(
    rng: random.Random, span: timedelta, spans: int = 15
) -> datetime:
    tick_micros = max(micros(span) // windows.TICKS_PER_WINDOW, 1)
    offset_micros = rng.choice(
        [
            0,
            tick_micros,
            2 * tick_micros,
            -tick_micros,
            tick_micros // 2,
            rng.randrange(micros(span)),
        ]
    )
    return (
        EPOCH
        + rng.randint(-spans, spans) * span
        + (offset_micros + rng.randint(-1, 1)) * MICROSECOND
    )


def make_boundary_clicks(span: timedelta, num_clicks: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "click_id": click_id,
            "ad_id": rng.choice(["a", "a", "a", "b", None]),
            "ip_address": rng.choice(["a", "a", "a", None, str(rng.randrange(30))]),
            "click_time": make_boundary_timestamp(rng, span),
        }
        for click_id in range(num_clicks)
    ]


def has_same_burst_key(left: dict, right: dict) -> bool:
    return all(left[key] == right[key] for key in windows.BURST_KEY)


@pytest.mark.parametrize("span", WINDOW_DURATIONS, ids=str)
def test_trailing_counts_match_brute_force(spark, span):
    clicks = make_boundary_clicks(span, 900)

    def count_trailing_clicks(click: dict) -> int:
        ages = (
            click["click_time"] - other["click_time"]
            for other in clicks
            if has_same_burst_key(click, other)
        )
        return sum(timedelta(0) <= age <= span for age in ages)

    counts_df = windows.with_trailing_count(
        make_input_df(spark, "raw_clicks", clicks), span=span
    )
    assert_rows_equal(
        counts_df.select("click_id", "trailing_clicks"),
        enumerate(map(count_trailing_clicks, clicks)),
    )


def test_trailing_window_duration_must_be_positive(spark):
    with pytest.raises(ValueError):
        windows.with_trailing_count(
            make_input_df(spark, "raw_clicks"), span=timedelta(0)
        )


def test_click_gaps_match_brute_force(spark):
    clicks = make_boundary_clicks(WINDOW_DURATIONS[0], 900)
    keys = windows.BURST_KEY
    last_time_by_key, expected = {}, []
    for click in sorted(clicks, key=lambda click: click["click_time"]):
        previous_times = (last_time_by_key.get((key, click[key])) for key in keys)
        gaps = (
            time and (click["click_time"] - time).total_seconds()
            for time in previous_times
        )
        expected.append((click["click_id"], *gaps))
        last_time_by_key |= {
            (key, click[key]): click["click_time"] for key in keys if click[key]
        }
    gaps_df = windows.with_click_gaps(
        make_input_df(spark, "raw_clicks", clicks),
        dict(zip(["on_ad", "from_ip"], keys)),
    )
    assert_rows_equal(gaps_df.select("click_id", "on_ad", "from_ip"), expected)


@pytest.mark.parametrize("span", WINDOW_DURATIONS, ids=str)
def test_impossible_travel_matches_brute_force(spark, span):
    rng = random.Random(0)
    log = [
        (
            str(rng.randrange(25)),
            rng.choice("AAAABC"),
            make_boundary_timestamp(rng, span, spans=25),
        )
        for _ in range(1000)
    ]
    conflicts = defaultdict(list)
    for email, country, time in log:
        if any(
            other_email == email
            and other_country != country
            and abs(other_time - time) <= span
            for other_email, other_country, other_time in log
        ):
            conflicts[email].append((time, country))
    expected = [
        (email, len(events), len({country for _, country in events}), min(events)[0])
        for email, events in conflicts.items()
    ]
    rows = [dict(zip(["email", "country", "click_time"], click)) for click in log]
    assert_rows_equal(
        identities.find_multi_country_emails(
            make_input_df(spark, "enriched_log", rows), span
        ),
        expected,
    )


def test_sign_in_attribution_matches_brute_force(spark):
    clicks = make_boundary_clicks(WINDOW_DURATIONS[0], 600)
    sign_ins = make_boundary_clicks(WINDOW_DURATIONS[0], 600, seed=1)

    def find_attributed_click_id(sign_in: dict) -> int | None:
        matching_clicks = (
            click
            for click in clicks
            if has_same_burst_key(click, sign_in)
            and click["ad_id"]
            and click["ip_address"]
        )
        prior_clicks = (
            click
            for click in matching_clicks
            if click["click_time"] <= sign_in["click_time"]
        )
        return max(prior_clicks, key=lambda click: click["click_time"], default={}).get(
            "click_id"
        )

    rows = [
        {**row, "conn_id": row["click_id"], "connection_datetime": row["click_time"]}
        for row in sign_ins
    ]
    tables = make_input_df(spark, "ad_connections", rows), make_input_df(
        spark, "raw_clicks", clicks
    )
    assert_rows_equal(
        traffic.attribute_sign_ins(*tables).select("conn_id", "click_id"),
        enumerate(map(find_attributed_click_id, sign_ins)),
    )
