"""Run clicksieve's jobs on a warehouse."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from clicksieve.functions.emails import RISKY_DOMAINS, TEMPORARY_DOMAINS
from clicksieve.functions.times import as_utc
from clicksieve.ml.forest import GREATEST_DEPTH, ROWS_PER_CLASS, ForestSettings
from clicksieve.ml.training_data import label_signals, training_table
from clicksieve.operators.ip_features import RiskRules
from clicksieve.plans import (
    cleaning,
    detection,
    features,
    graphs,
    layout,
    loading,
    modelling,
    publishing,
    traffic,
)
from clicksieve.plans.cleaning import RawTables
from clicksieve.plans.end_to_end import STEPS, EndToEndRun
from clicksieve.queries.index import all_queries, run_query
from clicksieve.schemas import SchemaMismatchError
from clicksieve.session import build_session
from clicksieve.sources.click_log import read_click_log, stream_click_log
from clicksieve.sources.database import Database
from clicksieve.sources.exports import export_csv
from clicksieve.sources.scratch import scratch_scope
from clicksieve.sources.stored_queries import run_query_file
from clicksieve.sources.tables import read_validated_raw_tables, stream_table
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.deduplication import start_click_deduplication
from clicksieve.streaming.log_loading import start_raw_click_loader
from clicksieve.streaming.monitors import start_burst_alerts, start_quality_monitor
from clicksieve.streaming.runner import await_all
from clicksieve.streaming.signals import start_signal_updates
from clicksieve.streaming.watchlists import start_ip_watchlist, start_rapid_ip_alerts

log = logging.getLogger(__name__)

# Read credentials from environment variables to keep them out of the shell history and the process list.
CREDENTIAL_VARIABLES = {
    "user": "CLICKSIEVE_DB_USER",
    "password": "CLICKSIEVE_DB_PASSWORD",
}

OPTIONS = {
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "table": {"help": "name of a stored table, such as live.unique_clicks"},
    "--input": {
        "required": True,
        "help": "folder that holds <table>.parquet for each input table",
    },
    "--logs": {"required": True, "help": "folder with CSV click logs"},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "ISO time to take as now, in UTC unless it has a zone",
    },
    "--stop-after": {
        "choices": STEPS,
        "default": STEPS[-1],
        "help": "the last step to run",
    },
    "--interval": {
        "help": "keep running with a batch every '1 minute', say, instead of ending once caught up"
    },
    "--risky-domains": {
        "nargs": "+",
        "default": RISKY_DOMAINS,
        "help": "mail domains that raise an address's risk",
    },
    "--temporary-domains": {
        "nargs": "+",
        "default": TEMPORARY_DOMAINS,
        "help": "disposable mail domains",
    },
    "--trees": {
        "type": int,
        "default": modelling.BASELINE_FOREST.trees,
        "help": "trees in the forest",
    },
    "--max-depth": {
        "type": int,
        "help": f"greatest depth of a tree; {GREATEST_DEPTH} at most and by default",
    },
    "--min-leaf": {
        "type": int,
        "default": 1,
        "help": "fewest rows in a leaf; more make the model smaller",
    },
    "--rows-per-class": {
        "type": int,
        "default": ROWS_PER_CLASS,
        "help": "most rows of a class to fit a forest on",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--file": {"required": True, "help": "file with one Spark SQL query"},
}

type Command = Callable[[Warehouse, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand. Its docstring is used as help text, and any DataFrame it returns is previewed."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _read_risk_inputs(warehouse: Warehouse) -> list[DataFrame]:
    return warehouse.read_all(
        layout.CLEAN_CLICKS, layout.CLEAN_PERFORMANCE, layout.CLEAN_CONNECTIONS
    )


def _load_training_table(warehouse: Warehouse) -> DataFrame:
    return training_table(
        *warehouse.read_all(
            layout.CLEAN_CLICKS, layout.CLEAN_PERFORMANCE, layout.CLEAN_ADS
        )
    )


@command("run", "--input", "--logs", "--now", "--stop-after", "--risky-domains")
def _run(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run the pipeline from ingestion to dashboards and predictions. Pass the same --now to resume a stopped run."""
    pipeline = EndToEndRun(
        warehouse,
        args.input,
        args.logs,
        args.now,
        RiskRules(risky_domains=args.risky_domains),
    )
    pipeline.run(args.stop_after)
    return pipeline.summary() if args.stop_after == STEPS[-1] else None


@command("bootstrap", "--input")
def _bootstrap(warehouse: Warehouse, args: Namespace) -> None:
    """Create the warehouse layers and load any raw tables that are still empty."""
    loading.bootstrap_raw_layer(
        warehouse, read_validated_raw_tables(warehouse.spark, args.input)
    )


@command("load", "--logs", "--interval")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new log files into the raw clicks table."""
    start_raw_click_loader(
        warehouse, stream_click_log(warehouse.spark, args.logs), args.interval
    ).awaitTermination()


@command("enrich", "--logs")
def _enrich(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the click logs enriched with user IDs and device fingerprints."""
    return loading.enrich_click_log(
        warehouse, read_click_log(warehouse.spark, args.logs)
    )


@command("clean")
def _clean(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the cleaned tables used by features and models."""
    cleaning.build_clean_layer(warehouse, RawTables.from_warehouse(warehouse))


@command("refresh")
def _refresh(warehouse: Warehouse, _: Namespace) -> None:
    """Refresh the four validated tables used by the dashboards."""
    cleaning.refresh_validated_layer(warehouse, RawTables.from_warehouse(warehouse))


@command("stage", "--now")
def _stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the staging tables and show the data quality counts."""
    return cleaning.build_staging_layer(
        warehouse, RawTables.from_warehouse(warehouse), args.now
    )


@command("detect", "--now")
def _detect(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply the fraud rules and export the findings."""
    return detection.save_findings(
        warehouse,
        *warehouse.read_all(layout.RAW_CLICKS, layout.RAW_PERFORMANCE),
        args.now,
    )


@command("report")
def _report(warehouse: Warehouse, _: Namespace) -> None:
    """Export the top IPs, top ads and hourly clicks for the saved findings."""
    detection.report_suspicious_traffic(warehouse, warehouse.read(layout.RAW_CLICKS))


@command("filter", "--now", "--risky-domains")
def _filter(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write valid and invalid clicks separately, and export the daily statement per advertiser."""
    rules = RiskRules(risky_domains=args.risky_domains)
    return traffic.filter_invalid_clicks(
        warehouse, RawTables.from_warehouse(warehouse), args.now, rules
    )


@command("signals", "--now")
def _signals(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the daily fraud signals."""
    features.update_fraud_signals(
        warehouse,
        *warehouse.read_all(layout.RAW_CLICKS, layout.RAW_PERFORMANCE),
        args.now,
    )


@command("ad-features", "--temporary-domains")
def _ad_features(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild and export the per-ad features."""
    inputs = warehouse.read_all(
        layout.VALID_ADS, layout.VALID_CLICKS, layout.VALID_CONNECTIONS
    )
    features.store_ad_features(warehouse, *inputs, args.temporary_domains)


@command("ip-features", "--risky-domains")
def _ip_features(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the per-IP features and risk scores."""
    features.store_ip_features(
        warehouse,
        *_read_risk_inputs(warehouse),
        RiskRules(risky_domains=args.risky_domains),
    )


@command("snapshot", "--now", "--risky-domains")
def _snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Write today's snapshot of the IP features for the trend dashboard."""
    rules = RiskRules(risky_domains=args.risky_domains)
    features.snapshot_ip_features(
        warehouse, *_read_risk_inputs(warehouse), [args.now.date()], rules
    )


@command("publish")
def _publish(warehouse: Warehouse, _: Namespace) -> None:
    """Create or replace the dashboard views in the catalog."""
    publishing.publish_dashboards(warehouse)


@command("graph")
def _graph(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Rebuild the click graph and its communities, and export the IPs flagged for review."""
    graphs.store_click_graph(warehouse, warehouse.read(layout.RAW_CLICKS))
    edges, performance = warehouse.read_all(layout.GRAPH_EDGES, layout.RAW_PERFORMANCE)
    summary = graphs.review_communities(
        warehouse, edges, graphs.store_click_communities(warehouse, edges), performance
    )
    return summary.orderBy("community_fraud_rate", ascending=False)


@command("train", "--trees", "--max-depth", "--min-leaf", "--rows-per-class")
def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train, evaluate and save the baseline random forest."""
    settings = ForestSettings(args.trees, args.max_depth, min_leaf=args.min_leaf)
    modelling.train_baseline(
        warehouse,
        _load_training_table(warehouse),
        settings,
        rows_per_class=args.rows_per_class,
    )


@command("train-signals", "--now")
def _train_signals(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and save gradient-boosted trees on the stored signals, and export scores for the latest week."""
    labelled_signals = label_signals(
        *warehouse.read_all(layout.FRAUD_SIGNALS, layout.RAW_PERFORMANCE)
    )
    return modelling.train_on_signals(warehouse, labelled_signals, args.now)


@command("score")
def _score(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Score every ad-day with the saved baseline random forest."""
    return modelling.score_ad_days(warehouse, _load_training_table(warehouse))


@command("compare", "--rows-per-class")
def _compare(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and compare a linear model and a random forest."""
    return modelling.compare_models(
        warehouse, _load_training_table(warehouse), rows_per_class=args.rows_per_class
    )


@command("search", "--rows-per-class")
def _search(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Tune random forest hyperparameters with cross-validation and save the best model."""
    return modelling.tune_forest(
        warehouse, _load_training_table(warehouse), rows_per_class=args.rows_per_class
    )


@command("anomalies")
def _anomalies(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Publish the most anomalous ad-days."""
    modelling.find_anomalies(warehouse, _load_training_table(warehouse))
    return warehouse.read(layout.ANOMALIES)


@command("watch-clicks", "--inbox", "--interval")
def _watch_clicks(warehouse: Warehouse, args: Namespace) -> None:
    """Run the streaming queries for click deduplication, burst alerts, hourly data quality and the IP watchlist."""
    clicks = stream_table(warehouse.spark, args.inbox, "raw_clicks")
    query_starters = (
        start_click_deduplication,
        start_burst_alerts,
        start_quality_monitor,
        start_ip_watchlist,
    )
    await_all(
        [
            start_query(warehouse, clicks, args.interval)
            for start_query in query_starters
        ]
    )


@command("watch-connections", "--inbox", "--interval")
def _watch_connections(warehouse: Warehouse, args: Namespace) -> None:
    """Stream alerts for IPs that connect to several ads in quick succession."""
    connections = stream_table(warehouse.spark, args.inbox, "ad_connections")
    start_rapid_ip_alerts(warehouse, connections, args.interval).awaitTermination()


@command("watch-signals", "--inbox", "--now", "--interval")
def _watch_signals(warehouse: Warehouse, args: Namespace) -> None:
    """Update the daily fraud signals from the click stream."""
    clicks = stream_table(warehouse.spark, args.inbox, "raw_clicks")
    performance = warehouse.read(layout.RAW_PERFORMANCE)
    start_signal_updates(
        warehouse, clicks, performance, args.now, args.interval
    ).awaitTermination()


@command("sync", "--url", "--now")
def _sync(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the raw tables from a database, and write findings and campaign reports back to it."""
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    publishing.sync_database(warehouse, Database(args.url, credentials), args.now)


@command("sql", "--file", "--now")
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query on the warehouse's tables and views, binding :now, and export the result as CSV."""
    publishing.restore_catalog(warehouse)
    result = run_query_file(warehouse.spark, args.file, {"now": args.now})
    export_csv(result, warehouse.path(layout.EXPORTS, Path(args.file).stem))


@command("query", "query", "--input", "--now", "--risky-domains", "--temporary-domains")
def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables and write the result to results.<query>."""
    rules = RiskRules(risky_domains=args.risky_domains)
    settings = {
        "now": args.now,
        "risk": rules,
        "temporary_domains": args.temporary_domains,
    }
    table = f"{layout.RESULT_LAYER}.{args.query}"
    warehouse.replace(
        table, run_query(args.query, warehouse.spark, args.input, **settings)
    )
    return warehouse.read(table)


@command("compact", "table")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table fragmented by many batches into a single version. Stop the stream writing to it first."""
    warehouse.compact(args.table)


@command("superseded")
def _superseded(warehouse: Warehouse, _: Namespace) -> None:
    """List the directories of superseded table versions so that a retention job can delete them."""
    for table in warehouse.tables():
        for folder in warehouse.superseded_folders(table):
            print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="clicksieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--prefix", default="", help="prefix of the warehouse's catalog databases"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=handler, now=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Unhandled job errors propagate and also cause a non-zero exit."""
    args = build_parser().parse_args(argv)
    args.now = as_utc(args.now)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = args.command(
                Warehouse(build_session(), args.output, args.prefix), args
            )
            if result is not None:
                result.show(truncate=False)
    except (FileNotFoundError, SchemaMismatchError) as exc:
        log.error("%s", exc)
        return 1
    return 0
