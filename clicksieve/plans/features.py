"""Jobs that write feature tables and return their updated contents."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.emails import TEMPORARY_DOMAINS
from clicksieve.functions.times import week_start_date
from clicksieve.operators.ad_features import ad_features
from clicksieve.operators.ip_features import (
    DEFAULT_RISK_RULES,
    RiskRules,
    compute_ip_feature_snapshots,
    ip_features,
)
from clicksieve.operators.signals import SIGNAL_KEY, fraud_signals
from clicksieve.operators.sketches import build_daily_reach_sketches
from clicksieve.plans import layout
from clicksieve.sources.exports import export_csv
from clicksieve.sources.upsert import upsert
from clicksieve.sources.warehouse import Warehouse


def store_signals(
    warehouse: Warehouse, signals: DataFrame, label: str | None = None
) -> None:
    """Upsert ``fraud_signals`` output by day, ad and IP address. Only the affected date partitions are rewritten."""
    upsert(
        warehouse,
        layout.FRAUD_SIGNALS,
        signals,
        SIGNAL_KEY,
        F.col("as_of_date"),
        label,
        keys_are_unique=True,
    )


def update_fraud_signals(
    warehouse: Warehouse, clicks: DataFrame, performance: DataFrame, now: datetime
) -> DataFrame:
    """Recompute the signals for the given clicks. Signals whose clicks have since been purged are kept."""
    store_signals(warehouse, fraud_signals(clicks, performance, now))
    return warehouse.read(layout.FRAUD_SIGNALS)


def store_ad_features(
    warehouse: Warehouse,
    ads: DataFrame,
    clicks: DataFrame,
    connections: DataFrame,
    temporary_domains: Sequence[str] = TEMPORARY_DOMAINS,
) -> DataFrame:
    """Compute ad features from validated tables, overwrite the feature table and export it as CSV."""
    warehouse.replace(
        layout.AD_FEATURES, ad_features(ads, clicks, connections, temporary_domains)
    )
    features = warehouse.read(layout.AD_FEATURES)
    export_csv(features, warehouse.path(layout.EXPORTS, "ad_features"))
    return features


def store_ip_features(
    warehouse: Warehouse,
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Compute IP features from cleaned tables and overwrite the feature table."""
    warehouse.replace(
        layout.IP_FEATURES, ip_features(clicks, performance, connections, rules)
    )
    return warehouse.read(layout.IP_FEATURES)


def snapshot_ip_features(
    warehouse: Warehouse,
    clicks: DataFrame,
    performance: DataFrame,
    connections: DataFrame,
    days: Sequence[date],
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Snapshot the IP features as of the start of each day, overwriting only those days' partitions."""
    snapshots = compute_ip_feature_snapshots(
        clicks, performance, connections, days, rules
    )
    warehouse.replace_partitions(
        layout.IP_SNAPSHOTS, snapshots, F.col("snapshot_date"), days
    )
    return warehouse.read(layout.IP_SNAPSHOTS)


def store_reach_sketches(warehouse: Warehouse, clicks: DataFrame) -> DataFrame:
    """Upsert one reach sketch per ad and day, keeping all other sketches. ``clicks`` must cover whole days."""
    sketches = build_daily_reach_sketches(clicks)
    upsert(
        warehouse,
        layout.REACH_SKETCHES,
        sketches,
        ["as_of_date", "ad_id"],
        week_start_date("as_of_date"),
    )
    return warehouse.read(layout.REACH_SKETCHES)
