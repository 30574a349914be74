"""Tests for eager cleanup of intermediate results and for finding the latest output without reading older versions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicksieve.sources import files, scratch
from clicksieve.sources.scratch import LoopState, materialize, scratch_scope
from clicksieve.sources.versions import get_latest_version_path, new_version
from tests.comparison import assert_rows_equal


def test_loop_state_retains_only_input_and_latest_iteration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with scratch_scope():
        initial_df = materialize(spark.range(3))
        state = LoopState(initial_df)
        for _ in range(3):
            state.advance(lambda df: materialize(df).withColumn("id", F.col("id") * 2))
            assert len(list(tmp_path.glob("*/*"))) == 2
        assert_rows_equal(state.rows, [(0,), (8,), (16,)])
        assert_rows_equal(initial_df, [(0,), (1,), (2,)])
    assert not list(tmp_path.glob("*/*"))


def test_latest_version_lookup_skips_uncommitted_without_checking_older_versions(
    spark, tmp_path, monkeypatch
):
    for _ in range(20):
        with new_version(spark, str(tmp_path)) as committed_path:
            pass
    with pytest.raises(InterruptedError), new_version(
        spark, str(tmp_path)
    ) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError

    checked_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    assert get_latest_version_path(spark, str(tmp_path)) == committed_path
    assert [str(Path(path).parent) for path in checked_paths] == [
        uncommitted_path,
        committed_path,
    ]
