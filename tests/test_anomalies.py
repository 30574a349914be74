"""Tests for isolation forest scoring and DBSCAN clustering."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from clicksieve.ml.density import run_dbscan
from clicksieve.ml.isolation_forest import fit_isolation_forest, with_anomaly_scores
from clicksieve.plans.modelling import find_anomalies
from clicksieve.queries.features import FRAUD_SIGNALS_SQL
from tests import brute_force
from tests.builders import at, make_df
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def test_injected_outliers_get_highest_scores(spark):
    inliers = np.random.default_rng(0).normal(size=(990, 2)).tolist()
    outliers = [[12 * math.cos(angle), 12 * math.sin(angle)] for angle in range(10)]
    df = make_df(
        spark,
        "id long, x double, y double",
        [(n, *point) for n, point in enumerate(inliers + outliers)],
    )
    scored_df = with_anomaly_scores(
        df, fit_isolation_forest(df, ["id"], ["x", "y"]), contamination=0.01
    )
    assert_rows_equal(
        scored_df.filter("is_outlier").select("id"), [(n,) for n in range(990, 1000)]
    )


@pytest.mark.parametrize("size", [2, 50, 5000])
def test_identical_points_score_one_half(spark, size):
    df = spark.range(size).selectExpr("id", "1.0D AS x")
    forest = fit_isolation_forest(df, ["id"], ["x"], trees=7)
    assert len(forest.feature) == 7
    assert_rows_equal(df.select(forest.score()).distinct(), [(0.5,)])


@pytest.mark.parametrize("radius, min_points", [(100, 5), (37, 3)])
def test_dbscan_matches_brute_force_on_boundaries_duplicates_and_chains(
    spark, radius, min_points
):
    rng = random.Random(radius)
    random_points = [
        (rng.randint(-13 * radius, 13 * radius), rng.randint(-13 * radius, 13 * radius))
        for _ in range(900)
    ]
    points_at_radius = [(20_000 + step * radius, 0) for step in range(30)] * 2
    points_beyond_radius = [(-20_000, 0), (-20_000 + radius, 1)] * min_points
    coordinates = (
        random_points + points_at_radius + points_beyond_radius + [(5, 5)] * 400
    )
    points = dict(zip(rng.sample(range(10_000), len(coordinates)), coordinates))
    rows = [
        (n, Decimal(x).scaleb(-4), Decimal(y).scaleb(-4))
        for n, (x, y) in points.items()
    ]
    rows.append((-1, None, Decimal(0)))
    points_df = make_df(spark, "id long, a decimal(5,4), b decimal(5,4)", rows)
    clusters_df = run_dbscan(
        points_df, "id", "a", "b", Decimal(radius).scaleb(-4), min_points
    )
    assert_rows_equal(clusters_df, brute_force.dbscan(points, radius, min_points))
