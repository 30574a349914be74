"""Tests for global ordering, exact-size sampling and sketches."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.functions.identifiers import deterministic_random
from clicksieve.operators import sampling, sketches
from clicksieve.operators.ordering import exact_quantile, add_row_index
from clicksieve.operators.sampling import (
    sample_rows,
    stratified_folds,
    stratified_split,
)
from clicksieve.queries import inspection
from clicksieve.queries.cleaning import VALID_CLICKS_SQL
from clicksieve.session import session_settings
from tests.builders import at, make_df, make_input_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_index_is_contiguous_across_range_partitions(spark, many_ranges):
    indexed_df, row_count = add_row_index(
        spark.range(1000).repartition(5), [F.desc("id")], "number"
    )
    assert row_count == 1000
    assert_rows_equal(indexed_df, [(999 - index, index) for index in range(1000)])


@pytest.mark.parametrize("quantile", [0, 0.37, 0.98, 1])
def test_quantiles_are_exact_and_interpolated(spark, many_ranges, quantile):
    values = [*np.random.default_rng(1).normal(size=200).tolist(), *[0.25] * 100]
    df = make_df(spark, "value double", [(value,) for value in [*values, None]])
    assert exact_quantile(df, "value", quantile) == pytest.approx(
        np.quantile(values, quantile), abs=1e-12
    )


@pytest.mark.parametrize(
    "rows, amount, drawn",
    [
        (10, {"share": 0.05}, 1),
        (9, {"share": 0.05}, 0),
        (300_000, {"share": 0.3}, 90_000),
        (7, {"share": 1}, 7),
        (0, {"share": 0.5}, 0),
        (1000, {"size": 13}, 13),
        (5, {"size": 13}, 5),
    ],
)
def test_sample_has_exact_requested_size(spark, rows, amount, drawn):
    assert sample_rows(spark.range(rows), ["id"], **amount).count() == drawn


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(collect_rows(sample_rows(df, ["id"], share=0.05, seed=seed)))

    df = spark.range(20_000)
    sample = collect_sample(df, 42)
    assert sample == collect_sample(df.orderBy(F.desc("id")).repartition(3), 42)
    assert len(sample & collect_sample(df, 43)) < 100
    assert all(
        abs(count - 100) < 5 * math.sqrt(100)
        for count in Counter(key // 2000 for (key,) in sample).values()
    )


@pytest.mark.parametrize("deviations", [sampling.BAND_DEVIATIONS, 0.01])
def test_sample_selects_lowest_random_values_even_if_cutoff_is_outside_initial_band(
    spark, monkeypatch, deviations
):
    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", deviations)
    df = spark.range(20_000)
    for size in (1, 3_000, 15_000, 19_999):
        expected_df = df.orderBy(deterministic_random(42, "id")).limit(size)
        assert_rows_equal(
            sample_rows(df, ["id"], size=size, seed=42), collect_rows(expected_df)
        )


@pytest.mark.parametrize(
    "amount", [{}, {"size": 1, "share": 0.1}, {"share": 1.5}, {"size": -1}]
)
def test_sample_requires_exactly_one_valid_size_or_share(spark, amount):
    with pytest.raises(ValueError):
        sample_rows(spark.range(1), ["id"], **amount)


def test_sampled_clicks_are_subset_of_source_rows(spark, awkward_dir):
    clicks = collect_rows(run_sql("FROM raw_clicks", awkward_dir))
    sample = collect_rows(inspection.sample_clicks(spark, awkward_dir))
    assert len(set(sample) & set(clicks)) == len(sample) == (len(clicks) + 10) // 20


def test_stratified_splits_and_folds_preserve_class_proportions(spark):
    df = spark.range(1002).withColumn("label", (F.col("id") < 102).cast("int"))
    split_counts_df = stratified_split(df, ["id"]).groupBy("label", "split").count()
    assert_rows_equal(
        split_counts_df,
        [(0, "test", 225), (0, "train", 675), (1, "test", 26), (1, "train", 76)],
    )
    fold_counts_df = stratified_folds(df, ["id"]).groupBy("label", "fold").count()
    assert_rows_equal(
        fold_counts_df,
        [
            (label, fold, size)
            for label, size in ((0, 300), (1, 34))
            for fold in range(3)
        ],
    )


def test_stratified_split_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="classes"):
        stratified_split(spark.range(1000), ["id"], label="id")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
class TestEstimatesStayWithinTheirErrorBounds:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_reach(self, spark, data_dir):
        sql = f"SELECT ad_id, count(*), count(DISTINCT ip_address) FROM ({VALID_CLICKS_SQL}) GROUP BY 1"
        exact_counts = {
            ad_id: counts
            for ad_id, *counts in collect_rows(run_sql(sql, data_dir))
            if ad_id is not None
        }
        estimates = {
            ad_id: counts
            for ad_id, *counts in collect_rows(
                inspection.approx_ad_reach(spark, data_dir)
            )
        }
        assert estimates == {
            ad_id: [clicks, pytest.approx(reach, rel=0.03)]
            for ad_id, (clicks, reach) in exact_counts.items()
        }

    def test_median_gap(self, spark, data_dir):
        times_by_ad = defaultdict(list)
        for ad_id, micros in collect_rows(
            run_sql(
                f"SELECT ad_id, epoch_us(click_time) FROM ({VALID_CLICKS_SQL})",
                data_dir,
            )
        ):
            times_by_ad[ad_id].append(micros)
        result_rows = collect_rows(inspection.approx_median_click_gap(spark, data_dir))
        assert sorted(row[0] for row in result_rows) == sorted(
            ad_id
            for ad_id in times_by_ad
            if ad_id is not None and len(times_by_ad[ad_id]) > 1
        )
        for ad_id, count, mean, median in result_rows:
            gaps = np.diff(sorted(times_by_ad[ad_id])) / 1e6
            assert (count, mean) == (len(gaps), pytest.approx(gaps.mean()))
            assert min((gaps <= median).mean(), (gaps >= median).mean()) >= 0.49

    def test_heavy_hitter_ips(self, spark, data_dir):
        sql = "SELECT ip_address, count(*) FROM raw_clicks WHERE ip_address IS NOT NULL GROUP BY 1"
        assert_heavy_hitters(
            dict(collect_rows(inspection.approx_heavy_ips(spark, data_dir))),
            dict(collect_rows(run_sql(sql, data_dir))),
        )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {ip for ip, clicks in exact_counts.items() if clicks >= total / 1000} <= set(
        estimates
    )
    for ip, estimate in estimates.items():
        assert exact_counts[ip] >= total / 2000 >= abs(estimate - exact_counts[ip])


def test_finds_heavy_hitters_when_ip_cardinality_exceeds_sketch_capacity(spark):
    ip_col = F.when(F.col("id") % 4 == 0, F.floor(F.sqrt(F.col("id") / 16))).otherwise(
        -F.col("id")
    )
    clicks_df = spark.range(1_000_000).select(ip_col.cast("string").alias("ip_address"))
    estimates = dict(collect_rows(sketches.find_heavy_hitter_ips(clicks_df)))
    assert len(estimates) > 100
    assert_heavy_hitters(
        estimates, dict(collect_rows(clicks_df.groupBy("ip_address").count()))
    )


def test_median_gap_handles_any_fraction_of_tied_timestamps(spark):
    rng = np.random.default_rng(1)
    gaps_by_ad = {
        f"{num_zeros} of {size}": rng.permutation(
            [0] * num_zeros + rng.integers(1, 10**9, size - num_zeros).tolist()
        )
        for size in (1, 2, 3, 4, 7, 20_000)
        for num_zeros in {0, size // 3, size // 2, (size - 1) // 2, size - 1, size}
    }
    rows = [
        (ad_id, micros)
        for ad_id in gaps_by_ad
        for micros in np.cumsum([0, *gaps_by_ad[ad_id]]).tolist()
    ]
    clicks_df = make_df(spark, "ad_id string, micros long", rows).withColumn(
        "click_time", F.timestamp_micros("micros")
    )
    medians = dict(
        collect_rows(
            sketches.estimate_median_click_gaps(clicks_df).select(
                "ad_id", "median_gap_sec"
            )
        )
    )
    for ad_id, micros in gaps_by_ad.items():
        assert (
            min(
                (micros / 1e6 <= medians[ad_id]).mean(),
                (micros / 1e6 >= medians[ad_id]).mean(),
            )
            >= 0.495
        ), ad_id


def test_reach_estimate_filters_by_date_range(spark):
    visits = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")]
    clicks = [
        {"ad_id": "AD1", "ip_address": ip, "click_time": at(f"2024-01-0{day}")}
        for day, ip in visits
    ]
    daily_sketches_df = sketches.build_daily_reach_sketches(
        make_input_df(spark, "raw_clicks", clicks)
    )
    assert_rows_equal(
        sketches.estimate_ad_reach(
            daily_sketches_df, date(2024, 1, 2), date(2024, 1, 3)
        ),
        [("AD1", 3, 2)],
    )
