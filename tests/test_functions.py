"""Tests for column expressions on hand-picked values. All emails, IP addresses and URLs are fictional."""

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicksieve.functions import addresses, emails, identifiers, rates, text, times, web
from tests.builders import at, make_df
from tests.comparison import collect_rows

TEXT_CASES = {
    addresses.is_valid_ipv4: {
        "1.2.3.4": True,
        "255.255.255.255": True,
        "001.099.0.0": True,
        "256.1.1.1": False,
        "1.2.3.4\n": False,
        "0001.2.3.4": False,
        "n/a": False,
        None: None,
    },
    addresses.is_dotted_quad: {
        "999.999.999.999": True,
        " 1.2.3.4": False,
        "1.2.3": False,
        "١.2.3.4": False,
    },
    addresses.subnet_of: {
        "010.00.100.7": "10.0.100.0/24",
        "256.1.1.1": None,
        "1.2.3": None,
        None: None,
    },
    addresses.clean_ip: {
        "\t1.2.3.4\n": "1.2.3.4",
        " 999.999.999.999": None,
        "junk": "junk",
        " ": "",
    },
    emails.clean_email: {
        " Jo+x (AT) Mail.TEST ": "jox@mail.test",
        "a [at] b.test\n": "a@b.test",
        "é%a@x.test": "a@x.test",
        "a@b": None,
        "a@@b.test": None,
        None: None,
    },
    emails.validate_email: {
        "A+b@X.test": "a+b@x.test",
        " a@x.test": None,
        "a@x.test\n": None,
    },
    emails.is_risky_email: {
        "a@dispostable.com": True,
        "a@x.TempMail.com": True,
        "a@10minutemail.com": False,
        None: False,
    },
    emails.is_temporary_email: {
        "a@10minutemail.com": True,
        "a@x.tempmail.com": False,
        "tempmail.com": False,
        None: False,
    },
    emails.mailbox_of: {
        "a.b_c+x+y@m.n_o": "abc@m.n_o",
        "+x@m": None,
        "a@": None,
        "a@b@c": None,
        "a": None,
    },
    text.capitalize_words: {
        "vex-ORO d'ami 4U": "Vex-Oro D'Ami 4u",
        "app_install": "App_Install",
        "": "",
        None: None,
    },
    text.clean_device_type: {
        " mobile ": "Mobile",
        "Mobile (desktop mode)": "Mobile",
        "desk top": "Desktop",
        "moblie": "Moblie",
        "4g router": "4G Router",
        "\N{NO-BREAK SPACE}\t": None,
    },
    text.lower_trimmed: {" ÉTÉ ": "été", "\tA": "\ta", "  ": None},
    text.normalize_category: {
        "\N{EM SPACE}Pet \t Care ": "pet care",
        "": "",
        None: "unknown",
    },
    text.parse_integer: {
        "007": 7,
        "-1": -1,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "+1": None,
        " 1": None,
    },
    times.parse_time: {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2023-02-29 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01T00:00:00": None,
    },
    web.referrer_domain: {
        "https://www.A.test/x": "a.test",
        "http://WWW.A.test": "www.a.test",
        "a.test:80/c": "a.test",
        "HTTP://a.test": "http",
        "/path": "",
        None: "",
    },
    web.is_bot_user_agent: {"WGet/1": True, "Mozilla": False, "": False, None: None},
    web.remove_tracking_tags: {
        "p?utm_a=1": "p",
        "p?a&UTM_b&&xutm_c#f?utm_d": "p?a&&xutm_c#f?utm_d",
        "p?utm_a&": "p?",
        "p?": "p?",
        "p#?utm_a": "p#?utm_a",
        None: None,
    },
    web.count_tracking_tags: {"p?utm_a&b&Utm_c#&utm_d": 2, "p&utm_a": 0, None: 0},
}


def evaluate(spark, function, schema, rows):
    df = make_df(spark, schema, rows)
    return [
        value for (value,) in collect_rows(df.select(function(*map(F.col, df.columns))))
    ]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(
            zip(
                cases,
                evaluate(
                    spark, function, "value string", [(value,) for value in cases]
                ),
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    "function",
    [
        emails.clean_email,
        text.capitalize_words,
        text.clean_device_type,
        web.remove_tracking_tags,
    ],
)
def test_cleaning_is_idempotent(spark, function):
    cleaned = list(TEXT_CASES[function].values())
    assert (
        evaluate(spark, function, "value string", [(value,) for value in cleaned])
        == cleaned
    )


def test_long_text_is_not_truncated(spark):
    padding = "a&" * 200_000
    assert evaluate(
        spark, web.remove_tracking_tags, "url string", [(f"p?{padding}utm_x&z",)]
    ) == [f"p?{padding}z"]
    assert evaluate(
        spark, emails.clean_email, "email string", [(f"{padding}@x.test",)]
    ) == ["a" * 200_000 + "@x.test"]


def test_int_to_ipv4_wraps_at_32_bits(spark):
    cases = {
        0: "0.0.0.0",
        87540: "0.1.85.244",
        -1: "255.255.255.255",
        2**32 + 1: "0.0.0.1",
        None: None,
    }
    assert evaluate(
        spark, addresses.int_to_ipv4, "ip long", [(ip,) for ip in cases]
    ) == list(cases.values())


def test_identifiers_match_hashlib(spark):
    rows = [(ip * 7919 - 5, ip % 3, ip % 17, ip) for ip in range(50)]
    digests = [
        int(hashlib.sha256(f"{a}|{b}|{c}".encode()).hexdigest(), 16)
        for a, b, c, _ in rows
    ]
    schema = "a long, b long, c long"
    assert evaluate(spark, identifiers.derive_user_id, schema, rows) == [
        f"U{d % 10**6:07d}" for d in digests
    ]
    max_modulo_hashes = evaluate(
        spark,
        lambda *columns: identifiers.stable_hash(*columns, modulo=2**31),
        schema,
        rows,
    )
    assert max_modulo_hashes == [digest % 2**31 for digest in digests]
    fingerprints = [
        hashlib.md5("-".join(map(str, row)).encode()).hexdigest()[:16] for row in rows
    ]
    assert (
        evaluate(spark, identifiers.device_fingerprint, f"{schema}, d long", rows)
        == fingerprints
    )


def test_stable_hash_rejects_modulo_that_would_overflow(spark):
    with pytest.raises(ValueError, match="modulo"):
        identifiers.stable_hash(F.lit(1), modulo=2**31 + 1)


def test_ratios_round_exact_quotient_half_away_from_zero(spark):
    cases = {
        (1, 32): "0.0313",
        (-1, 32): "-0.0313",
        (10**9 - 1, 2 * 10**13): "0.0000",
        (2**62, 2**61): "2.0000",
    }
    assert evaluate(spark, rates.decimal_ratio, "a long, b long", list(cases)) == list(
        map(Decimal, cases.values())
    )
    assert evaluate(spark, rates.percent, "a long, b long", [(1, 32), (1, 0)]) == [
        Decimal("3.13"),
        None,
    ]


def test_pre_epoch_timestamps_are_floored(spark):
    rows = [(at("1969-12-31 23:59:59.5"),)]
    assert evaluate(spark, times.utc_date, "t timestamp", rows) == [date(1969, 12, 31)]
    assert evaluate(spark, times.utc_hour, "t timestamp", rows) == [23]
    floored = evaluate(
        spark, lambda t: times.floor_time(t, times.MINUTE), "t timestamp", rows
    )
    assert floored == [at("1969-12-31 23:59")]


def test_ten_year_cutoff_from_leap_day_is_february_28(spark):
    rows = [(at("2014-02-27 23:59:59"),), (at("2014-02-28"),)]
    assert evaluate(
        spark, lambda t: times.is_too_old(t, at("2024-02-29")), "t timestamp", rows
    ) == [True, False]


def test_as_utc_handles_naive_and_aware_datetimes():
    assert times.as_utc(datetime(2024, 1, 31)) == at("2024-01-31")
    assert times.as_utc(
        datetime(2024, 1, 31, tzinfo=timezone(timedelta(hours=2)))
    ).date() == date(2024, 1, 30)
