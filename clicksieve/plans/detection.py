"""Jobs that apply the fraud rules and report on the findings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.concurrency import run_concurrently
from clicksieve.operators import rules
from clicksieve.plans import layout
from clicksieve.sources.exports import export_csv, read_csv, read_csv_export
from clicksieve.sources.scratch import materialize
from clicksieve.sources.warehouse import Warehouse

FINDINGS_EXPORT = "fraud_findings"


def save_findings(
    warehouse: Warehouse, clicks: DataFrame, performance: DataFrame, now: datetime
) -> DataFrame:
    """Apply the fraud rules, then overwrite and return the findings export, sorted by descending click count."""
    findings = rules.detect_fraud(clicks, performance, now)
    # Most findings share a few small counts. Also sorting by the key avoids skewed range partitions.
    sorted_findings = findings.orderBy(
        F.col("total_clicks_ip").desc(), "ad_id", "ip_address"
    )
    export_csv(sorted_findings, warehouse.path(layout.EXPORTS, FINDINGS_EXPORT))
    return load_findings(warehouse)


def load_findings(warehouse: Warehouse) -> DataFrame:
    """Load the most recently saved findings."""
    return read_csv_export(
        warehouse.spark, warehouse.path(layout.EXPORTS, FINDINGS_EXPORT), rules.FINDINGS
    )


def report_suspicious_traffic(warehouse: Warehouse, clicks: DataFrame) -> DataFrame:
    """Export the top IPs, top ads and hourly click counts for the saved findings. Return the hourly counts."""
    findings = materialize(
        load_findings(warehouse).select("ad_id", "ip_address", "total_clicks_ip")
    )

    def export_report(name: str, report: DataFrame) -> DataFrame:
        return read_csv(
            warehouse.spark,
            export_csv(report, warehouse.path(layout.EXPORTS, name)),
            report.schema,
        )

    def export_hourly_counts() -> DataFrame:
        series = rules.hourly_series(rules.suspicious_clicks(clicks, findings))
        return export_report("suspicious_clicks_per_hour", series.orderBy("click_hour"))

    hourly_counts, *_ = run_concurrently(
        warehouse.spark,
        export_hourly_counts,
        lambda: export_report("top_suspicious_ips", rules.top_suspicious_ips(findings)),
        lambda: export_report("top_suspicious_ads", rules.top_suspicious_ads(findings)),
    )
    return hourly_counts
