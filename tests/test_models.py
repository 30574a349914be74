"""Tests for the model jobs: holdout accuracy, output invariants and stored artifacts."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from clicksieve.ml.training_data import (
    ensure_two_classes,
    labelled_ad_days,
)
from clicksieve.plans import layout, modelling
from clicksieve.sources.versions import get_latest_version_path
from tests.builders import at, make_input_df
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def read_report(warehouse, name):
    (report_path,) = Path(
        get_latest_version_path(warehouse.spark, warehouse.path(layout.REPORTS, name))
    ).glob("*.json")
    return json.loads(report_path.read_text())


def test_labels_fall_back_to_heuristic_without_fraud_column(spark):
    conversions = {"none": 0, "some": 1, "unreported": None}
    click_rows = [
        {"ad_id": ad_id, "click_time": at("2024-01-01")} for ad_id in conversions
    ]
    clicks_df = make_input_df(spark, "raw_clicks", click_rows * 50)
    performance_df = make_input_df(
        spark,
        "ad_performance",
        [{"ad_id": ad_id, "conversions": n} for ad_id, n in conversions.items()],
    )
    labelled_df = labelled_ad_days(clicks_df, performance_df.drop("fraud"))
    assert_rows_equal(
        labelled_df.select("ad_id", "label"),
        [("none", 1), ("some", 0), ("unreported", 0)],
    )


def test_top_scores_are_labelled_fraud_for_single_class_input(spark):
    single_class_df = spark.range(101).selectExpr(
        "id AS clicks_day", "0 AS conversions", "0 AS label"
    )
    assert_rows_equal(
        ensure_two_classes(single_class_df).where("label = 1").select("clicks_day"),
        [(98,), (99,), (100,)],
    )


def test_only_baseline_split_assigns_synthetic_positive_labels(spark):
    columns = (
        "id AS clicks_day",
        "0 AS conversions",
        "0 AS label",
        "id AS ad_id",
        "DATE '2024-01-01' AS as_of_date",
    )
    single_class_df = spark.range(101).selectExpr(*columns)
    splits = modelling.Holdout.at_random(
        single_class_df
    ), modelling.Holdout.for_baseline(single_class_df)
    assert [split.rows.where("label = 1").count() for split in splits] == [0, 3]
