"""Small test tables sampled from edge cases: nulls, blanks, ties, boundary values and a skewed key.

All values, including the emails and the malformed log lines, are synthetic.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from clicksieve.sources.click_log import HEADER
from tests.builders import at

KNOWN_AD_IDS = [
    "AD1",
    "AD2",
    "AD3",
    "AD4",
    "AD5",
    "AD6",
    "",
    "10.0.0.1",
    "unreported",
    "unclicked",
]
AD_IDS = [*KNOWN_AD_IDS[:8], "AD1", "AD1", "AD1", "unknown", None]
NAMES = [
    "vex-ORO d'ami 4U",
    " app_install ",
    "APP_INSTALL",
    "été\t",
    "ÉTÉ\t",
    "\N{NO-BREAK SPACE}x  y",
    'a, "b"',
    "",
    " ",
    None,
]
CATEGORIES = [
    "Retail",
    " TECH ",
    "tehc",
    "retal",
    "moblie",
    "Pet \t Care",
    "\tTravel\N{NO-BREAK SPACE}",
    "😀",
    "",
    None,
]
IP_ADDRESSES = [
    *["10.0.0.1"] * 8,
    "10.0.0.2",
    "010.0.0.2",
    "255.255.255.255",
    "999.999.999.999",
    " 999.999.999.999",
    "256.1.1.1",
    "10.0.0.1\n",
    "10.0.0.1\r\n",
    "\r",
    " 10.0.0.1 ",
    "10.0.0.1/32",
    "1.2.3",
    "٣.1.1.1",
    'a,"b"\\',
    "\\N",
    "#",
    "",
    " ",
    None,
]
DEVICES = [
    "Mobile",
    " mobile",
    "MOBILE\t",
    "desk-top",
    "Mobile (desktop)",
    "4g router",
    "e_reader",
    "téléviseur",
    "手机",
    "1",
    "2",
    "\N{NO-BREAK SPACE}Tablet",
    "\t",
    " ",
    "",
    None,
]
REFERRERS = [
    "https://www.A.test/x?utm_id=1",
    "HTTP://a.test",
    "http://WWW.a.test:80",
    "a.test?a=1&UTM_b=2&&xutm_c=3#f?utm_d",
    "?",
    "a?&utm_x",
    "a?utm_x&",
    "a#?utm_x",
    "a?b?utm_x",
    "a?utm_x\n&b\n#\n",
    "/path",
    "www.",
    "",
    None,
]
USER_AGENTS = ["Mozilla", "SomeBOT/1", "curl/8 🙂", 'a "spider"', "", None]
EMAILS = [
    "A+b@X.test",
    " Jo+x (AT) Mail.TEST ",
    "a[at]x.test",
    "a@b",
    "a@@x.test",
    "é@x.test",
    "a@x.test\n",
    "",
    None,
    "a@burnbox.example",
    "a@x.burnbox.example",
    "A@TOSSMAIL.example",
    "a (at) dropinbox.example",
    "a@briefmail.example",
]
MAILBOXES = [
    "A.b_c+x@m.test",
    "abc@m.test",
    " ABC@m.test ",
    "+x@m.test",
    "._@m.test",
    "a@",
    "a@b@c",
    "ab",
    " ",
    None,
]
TIMESTAMPS = [
    at(timestamp)
    for timestamp in (
        "2024-01-31 00:00",
        "2024-01-30 23:59",
        "2024-01-30 00:00",
        "2024-01-28 06:00",
        "2024-01-25 00:00",
        "2024-01-24 00:00",
        "2024-01-21 00:00",
        "2024-01-15 00:00",
        "2024-02-01 00:00",
        "2014-01-31 00:00",
    )
]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 1e-6, -1e-6, 0.5, 1, 60, 300, -300, 300.000001, 599, 600, -600)
]
DATES = [
    *(date(2024, 1, day) for day in (10, 20, 22, 23, 24, 26, 28, 30)),
    date(2024, 2, 3),
    None,
]
COUNTS = [0, 0, 1, 1, 2, 3, 8, 32, 160, 20_000, -4, None]
RATES = [
    *map(
        Decimal,
        ("0", "0.0001", "0.01", "0.4999", "0.5", "0.5001", "1", "1.25", "-0.0003"),
    ),
    None,
]
LOG_NUMBERS = [
    *["1", "7", "007", "-1", "4294967297", "9" * 18] * 5,
    "9" * 19,
    "",
    " 1",
    "+1",
    "1.0",
    "x",
    '"1"',
    "-0",
]
LOG_TIMES = [
    "2024-01-05 10:00:00",
    "2024-02-29 23:59:59",
    "2024-01-05T10:00:00",
    "05/01/2024 10:00:00",
    " 2024-01-05 10:00:00 ",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-1-5 10:00:00",
    "2024-01-05 10:00:00.5",
    "2024-01-05",
    "13/13/2024 10:00:00",
    "\t2024-01-05 10:00:00",
    "pending",
    "",
]
MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    f" {HEADER}",
    "# restarted ✱",
    "1,2,3",
    "1,2,3,4,5,6,7,8,9",
    ",,,,,,,",
    '1,"2,3",4,5,6,7,8',
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        return (
            None if rng.random() < 0.05 else choice(TIMESTAMPS) + choice(TIME_OFFSETS)
        )

    def make_ip_address():
        return (
            f"10.1.0.{rng.randrange(40)}"
            if rng.random() < 0.2
            else choice(IP_ADDRESSES)
        )

    def make_click():
        return {
            "ad_id": choice([*AD_IDS, "unreported"]),
            "ip_address": make_ip_address(),
            "device_type": choice(DEVICES),
            "click_time": make_timestamp(),
            "referrer_url": choice(REFERRERS),
            "user_agent": choice(USER_AGENTS),
        }

    def make_performance_row():
        counts = {
            name: choice(COUNTS) for name in ("impressions", "clicks", "conversions")
        }
        rates = {
            name: choice(RATES) for name in ("ctr", "conversion_rate", "bounce_rate")
        }
        return {
            "ad_id": choice(AD_IDS),
            "date": choice(DATES),
            "fraud": choice([True, False, False, None]),
            **counts,
            **rates,
        }

    def make_connection(ip_address, timestamp):
        return {
            "ad_id": choice(AD_IDS),
            "ip_address": ip_address,
            "connection_datetime": timestamp,
            "email": choice(EMAILS),
        }

    def make_log_line():
        fields = [*(choice(LOG_NUMBERS) for _ in range(5)), choice(LOG_TIMES), "", "0"]
        return choice(MALFORMED_LINES) if rng.random() < 0.2 else ",".join(fields)

    def make_enriched_click(pool_size):
        """Sample a click from ``pool_size`` identities. Small pools yield hubs and conflicts, large ones sparse rings."""
        return {
            "ip": choice(
                [pool_size + rng.randrange(pool_size)] * 9 + [None, -pool_size]
            ),
            "app": choice([1, 2, None]),
            "click_time": make_timestamp(),
            "is_attributed": choice([0, 1, None]),
            "ad_id": choice(AD_IDS),
            "user_id": choice([f"user{rng.randrange(24)}"] * 5 + [None]),
            "country": choice(["NA", "na", " NA", "NA", "FR", "DE", "", None]),
            "device_fingerprint": choice(
                [str(pool_size + rng.randrange(pool_size)), None]
            ),
            "email": (
                choice(MAILBOXES)
                if pool_size < 10
                else choice([f"u{rng.randrange(pool_size)}@m.test", None])
            ),
            "is_synthetic_fraud": choice([True, False, False, None]),
        }

    clicks = [make_click() for _ in range(900)]
    short_lived_ips = [None, *(f"10.2.0.{host}" for host in range(12))]
    return {
        "ads": [
            {
                "ad_id": ad_id,
                "advertiser": choice(NAMES),
                "campaign_name": name,
                "category": category,
                "created_at": make_timestamp(),
            }
            for ad_id, name, category in zip(KNOWN_AD_IDS, NAMES, CATEGORIES)
        ],
        "raw_clicks": clicks + rng.choices(clicks[:20], k=300),
        "ad_performance": [make_performance_row() for _ in range(120)],
        "ad_connections": [
            *(make_connection(make_ip_address(), make_timestamp()) for _ in range(80)),
            *(
                make_connection(
                    choice(short_lived_ips), TIMESTAMPS[0] + abs(choice(TIME_OFFSETS))
                )
                for _ in range(80)
            ),
        ],
        "click_log": [
            {
                "file_name": choice(["a.csv", "b c.csv", "_d.csv"]),
                "line_text": make_log_line(),
            }
            for _ in range(300)
        ],
        "enriched_log": [make_enriched_click(choice([3, 300])) for _ in range(700)],
    }
