"""Default settings for the built-in queries."""

from datetime import UTC, datetime

from clicksieve.operators.ip_features import RiskRules

NOW = datetime(2024, 1, 31, tzinfo=UTC)
NOW_SQL = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"

# Disposable email domains: the first list is used for IP risk scoring, the second for per-ad features.
DEFAULT_RISK = RiskRules(
    risky_domains=("burnbox.example", "tossmail.example", "dropinbox.example")
)
TEMPORARY_DOMAINS = ("burnbox.example", "tossmail.example", "briefmail.example")
