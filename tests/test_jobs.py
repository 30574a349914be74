"""Integration tests for dependent jobs that share a warehouse, run from Python and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from clicksieve.cli import main
from clicksieve.operators.ip_features import with_bigint_totals
from clicksieve.plans import features, layout
from clicksieve.plans.modelling import BASELINE_MODEL, load_model
from clicksieve.queries import dashboards
from clicksieve.queries.cleaning import CLEAN_CONNECTIONS_SQL, VALID_CLICKS_SQL
from clicksieve.queries.defaults import NOW, DEFAULT_RISK
from clicksieve.queries.features import (
    AD_FEATURES_SQL,
    FRAUD_SIGNALS_SQL,
    IP_FEATURES_SQL,
    load_clean_risk_inputs,
)
from clicksieve.queries.reports import RAPID_IPS_SQL
from clicksieve.sources.click_log import HEADER
from clicksieve.sources.exports import read_csv_export
from clicksieve.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_rows


@pytest.fixture
def clicksieve(warehouse):
    """Provide a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda *args: main(
        [*map(str, args), "--output", warehouse.root, "--prefix", warehouse.prefix]
    )


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    write_log(log_dir / "first.csv", 300)
    return log_dir


def write_log(path, num_clicks):
    """Write a synthetic click log with one deliberately malformed line."""
    path.write_text(
        "\n".join(
            [
                HEADER,
                "broken",
                *(f"{ip},1,1,1,1,2024-01-05 10:00:00,,0" for ip in range(num_clicks)),
            ]
        )
    )


def test_run_with_missing_input_fails_before_writing(
    warehouse, clicksieve, small_dir, logs, tmp_path
):
    assert clicksieve("run", "--input", tmp_path, "--logs", logs) == 1
    assert clicksieve("run", "--input", small_dir, "--logs", tmp_path / "nowhere") == 1
    assert not Path(warehouse.root).exists()


def test_ingestion_model_and_streaming_jobs_run_individually(
    spark, warehouse, clicksieve, small_dir, logs, tmp_path
):
    for table in ("raw_clicks", "ad_connections"):
        read_table(spark, small_dir, table).write.parquet(str(tmp_path / table))
    commands = [
        ["bootstrap", "--input", small_dir],
        ["load", "--logs", logs],
        ["compact", layout.RAW_CLICKS],
        ["load", "--logs", logs],
        ["enrich", "--logs", logs],
        ["clean"],
        ["train", "--trees", 7, "--max-depth", 3, "--min-leaf", 5],
        ["score"],
        ["watch-connections", "--inbox", tmp_path / "ad_connections"],
        ["watch-signals", "--inbox", tmp_path / "raw_clicks", "--now", NOW],
    ]
    assert [clicksieve(*command) for command in commands] == [0] * len(commands)

    assert (
        warehouse.read(layout.RAW_CLICKS).count()
        == read_table(spark, small_dir, "raw_clicks").count() + 300
    )
    assert (
        read_csv_export(
            spark, warehouse.path(layout.EXPORTS, "enriched_click_log")
        ).count()
        == 300
    )
    forest = load_model(warehouse, BASELINE_MODEL).pipeline.stages[-1]
    assert (
        len(forest.trees),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (7, 3, 5)
    holdout_df, scores_df = warehouse.read_all(layout.PREDICTIONS, layout.AD_DAY_SCORES)
    assert set(collect_rows(holdout_df.select(scores_df.columns[:3]))) < set(
        collect_rows(scores_df.drop("pred_label"))
    )
    assert_matches_sql(warehouse.read(layout.RAPID_IP_ALERTS), RAPID_IPS_SQL, small_dir)
    assert_matches_sql(
        warehouse.read(layout.FRAUD_SIGNALS), FRAUD_SIGNALS_SQL, small_dir
    )


def test_builtin_query_runs_by_name_with_options(
    warehouse, clicksieve, small_dir, capsys
):
    command = [
        "query",
        "high_risk_ips",
        "--input",
        small_dir,
        "--risky-domains",
        *DEFAULT_RISK.risky_domains,
    ]
    assert [clicksieve(*command) for _ in range(2)] == [0, 0]
    assert_matches_sql(
        warehouse.read("results.high_risk_ips"), dashboards.HIGH_RISK_IPS_SQL, small_dir
    )

    capsys.readouterr()
    assert clicksieve("superseded") == 0
    assert (
        capsys.readouterr().out.split()
        == warehouse.superseded_folders("results.high_risk_ips")
        != []
    )
