"""Resumable end-to-end pipeline from input tables and CSV logs to dashboards and predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.times import as_utc
from clicksieve.ml.training_data import training_table
from clicksieve.operators.ip_features import DEFAULT_RISK_RULES, RiskRules
from clicksieve.operators.joins import combine_summaries
from clicksieve.plans import cleaning, layout, loading, modelling, publishing
from clicksieve.plans.features import store_ip_features
from clicksieve.sources import files
from clicksieve.sources.click_log import stream_click_log
from clicksieve.sources.scratch import scratch_scope
from clicksieve.sources.tables import read_validated_raw_tables
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.log_loading import start_raw_click_loader

log = logging.getLogger(__name__)

STEPS = ("bootstrap", "load", "clean", "refresh", "features", "publish", "train")

_COUNTED_TABLES = {
    "raw_click_rows": layout.RAW_CLICKS,
    "quarantined_lines": layout.REJECTED_LINES,
    "clean_click_rows": layout.CLEAN_CLICKS,
    "valid_click_rows": layout.VALID_CLICKS,
    "connection_rows": layout.CLEAN_CONNECTIONS,
}


@dataclass(frozen=True)
class EndToEndRun:
    """A pipeline run as of ``now``. Each step is a method of the same name that reads the output of earlier steps."""

    warehouse: Warehouse
    data_dir: str
    log_dir: str
    now: datetime
    risk: RiskRules = DEFAULT_RISK_RULES

    def run(self, stop_after: str = STEPS[-1]) -> None:
        """Run the steps in order, stopping at the first error. An incomplete run resumes where it stopped."""
        spark = self.warehouse.spark
        steps = STEPS[: STEPS.index(stop_after) + 1]
        files.require(spark, self.log_dir)
        read_validated_raw_tables(spark, self.data_dir)

        runs_dir = self.warehouse.path(layout.RUNS, f"{as_utc(self.now):%Y%m%dT%H%M%S}")
        finished_runs = files.find(spark, runs_dir, f"*/{STEPS[-1]}")
        progress_dir = f"{runs_dir}/{len(finished_runs) + 1}"
        for step in steps:
            # Always republish: views are cheap to create and may have been lost with the previous session's catalog.
            if step != "publish" and files.exists(spark, f"{progress_dir}/{step}"):
                log.info("step %s was finished earlier", step)
                continue
            log.info("starting step %s", step)
            with scratch_scope():
                getattr(self, step)()
            files.make_dirs(spark, f"{progress_dir}/{step}")

    def bootstrap(self) -> None:
        """Create the layers and load the input tables, if not already done."""
        loading.bootstrap_raw_layer(
            self.warehouse,
            read_validated_raw_tables(self.warehouse.spark, self.data_dir),
        )

    def load(self) -> None:
        """Incrementally load new log files. The stream's checkpoint tracks which files are already loaded."""
        start_raw_click_loader(
            self.warehouse, stream_click_log(self.warehouse.spark, self.log_dir)
        ).awaitTermination()

    def clean(self) -> None:
        """Overwrite the cleaned tables."""
        cleaning.build_clean_layer(
            self.warehouse, cleaning.RawTables.from_warehouse(self.warehouse)
        )

    def refresh(self) -> None:
        """Overwrite the validated tables."""
        cleaning.refresh_validated_layer(
            self.warehouse, cleaning.RawTables.from_warehouse(self.warehouse)
        )

    def features(self) -> None:
        """Overwrite the IP features."""
        inputs = self.warehouse.read_all(
            layout.CLEAN_CLICKS, layout.CLEAN_PERFORMANCE, layout.CLEAN_CONNECTIONS
        )
        store_ip_features(self.warehouse, *inputs, self.risk)

    def publish(self) -> None:
        """Publish the dashboard views."""
        publishing.publish_dashboards(self.warehouse, as_utc(self.now).date())

    def train(self) -> None:
        """Train the baseline model, and save it with its metrics and predictions."""
        inputs = self.warehouse.read_all(
            layout.CLEAN_CLICKS, layout.CLEAN_PERFORMANCE, layout.CLEAN_ADS
        )
        modelling.train_baseline(self.warehouse, training_table(*inputs))

    def summary(self) -> DataFrame:
        """Return a single row of output counts for a completed run."""
        ip_features, predictions = self.warehouse.read_all(
            layout.IP_FEATURES, layout.PREDICTIONS
        )
        view_count = len(publishing.published_dashboards(self.warehouse))
        return combine_summaries(
            [
                *(
                    self.warehouse.read(table).agg(F.count("*").alias(name))
                    for name, table in _COUNTED_TABLES.items()
                ),
                ip_features.agg(
                    F.lit(view_count).cast("long").alias("view_count"),
                    F.count("*").alias("feature_ips"),
                    F.count_if("fraud_suspected").alias("suspected_ips"),
                ),
                predictions.agg(F.count("*").alias("prediction_rows")),
            ]
        )
