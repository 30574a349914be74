"""Tests for warehouse tables, upserts and materialized intermediate results."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicksieve.concurrency import run_concurrently
from clicksieve.sources import commits, files
from clicksieve.sources.scratch import materialize, scratch_scope, shared_folder
from clicksieve.sources.upsert import DuplicateKeyError, upsert
from clicksieve.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.comparison import assert_rows_equal

SCHEMA = "day date, name string, amount int"
TABLE = "layer.amounts"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
EXISTING_ROWS = [(MONDAY, "a", 1), (MONDAY, None, 2), (TUESDAY, "a", 3)]


def inject_write_failure(df):
    """Return a version of ``df`` that raises an error while it is being written."""
    return df.repartition(2).withColumn("amount", F.raise_error("stopped").cast("int"))


def upsert_amounts(warehouse, updates):
    upsert(
        warehouse,
        TABLE,
        make_df(warehouse.spark, SCHEMA, updates),
        ["day", "name"],
        F.col("day"),
    )


def assert_table_rows(warehouse, expected):
    assert_rows_equal(warehouse.read(TABLE), expected)
    assert_rows_equal(warehouse.spark.table(warehouse.catalog_name(TABLE)), expected)


def test_create_table_creates_empty_table_with_schema_and_is_idempotent(
    spark, warehouse
):
    df = make_df(spark, SCHEMA, EXISTING_ROWS)
    warehouse.create_table(TABLE, df.schema)
    assert warehouse.read(TABLE).dtypes == df.dtypes
    assert warehouse.append(TABLE, df) == 3
    warehouse.create_table(TABLE, df.schema)
    assert_table_rows(warehouse, EXISTING_ROWS)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match=TABLE):
        warehouse.read(TABLE)


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.append(TABLE, make_df(spark, SCHEMA, EXISTING_ROWS))
    warehouse.replace(TABLE, warehouse.read(TABLE).filter("amount > 1"))
    assert_table_rows(warehouse, EXISTING_ROWS[1:])


def test_append_is_idempotent_per_label(spark, warehouse):
    df = make_df(spark, SCHEMA, EXISTING_ROWS)
    assert [
        warehouse.append(TABLE, df, label) for label in ("load-1", "load-1", "load-11")
    ] == [3, 0, 3]
    assert_table_rows(warehouse, EXISTING_ROWS * 2)


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, write
):
    df = make_df(spark, SCHEMA, EXISTING_ROWS)
    warehouse.replace(TABLE, df)
    with pytest.raises(PySparkException, match="stopped"):
        write(warehouse, TABLE, inject_write_failure(df), "again")
    assert_table_rows(warehouse, EXISTING_ROWS)
    write(warehouse, TABLE, df, "again")
    assert_table_rows(
        warehouse, EXISTING_ROWS * (2 if write is Warehouse.append else 1)
    )


def test_upsert_inserts_updates_preserves_other_rows_and_is_idempotent(warehouse):
    upsert_amounts(warehouse, EXISTING_ROWS)
    untouched_files = warehouse.read(TABLE, [TUESDAY]).inputFiles()
    for _ in range(2):
        upsert_amounts(warehouse, [(MONDAY, None, 20), (MONDAY, "b", 30)])
        assert_table_rows(
            warehouse,
            [
                (MONDAY, "a", 1),
                (MONDAY, None, 20),
                (MONDAY, "b", 30),
                (TUESDAY, "a", 3),
            ],
        )
    assert sorted(warehouse.read(TABLE, [TUESDAY]).inputFiles()) == sorted(
        untouched_files
    )


def test_upsert_rejects_duplicate_keys(warehouse):
    upsert_amounts(warehouse, EXISTING_ROWS)
    with pytest.raises(DuplicateKeyError, match="2024-01-02"):
        upsert_amounts(
            warehouse, [(MONDAY, "b", 1), (TUESDAY, None, 1), (TUESDAY, None, 2)]
        )
    assert_table_rows(warehouse, EXISTING_ROWS)


def test_upsert_interrupted_before_commit_loses_no_data(warehouse, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    upsert_amounts(warehouse, EXISTING_ROWS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", raise_interrupt)
        upsert_amounts(warehouse, [(MONDAY, "a", 9)])
    assert_table_rows(warehouse, EXISTING_ROWS)
    upsert_amounts(warehouse, [(MONDAY, "a", 9)])
    assert_table_rows(warehouse, [(MONDAY, "a", 9), *EXISTING_ROWS[1:]])


def test_partition_can_be_replaced_with_empty_dataframe(spark, warehouse):
    upsert_amounts(warehouse, EXISTING_ROWS)
    warehouse.replace_partitions(
        TABLE, make_df(spark, SCHEMA, []), F.col("day"), [MONDAY]
    )
    assert_table_rows(warehouse, EXISTING_ROWS[2:])


def test_superseded_directories_contain_no_active_files(warehouse):
    for updates in (EXISTING_ROWS, EXISTING_ROWS[:1], EXISTING_ROWS[:1]):
        upsert_amounts(warehouse, updates)
    (superseded_dir,) = warehouse.superseded_folders(TABLE)
    assert Path(superseded_dir).is_dir()
    assert not any(
        superseded_dir in file for file in warehouse.read(TABLE).inputFiles()
    )


def test_upsert_rejects_unpartitioned_table(spark, warehouse):
    warehouse.replace(TABLE, make_df(spark, SCHEMA, EXISTING_ROWS))
    with pytest.raises(ValueError, match="without partitions"):
        upsert_amounts(warehouse, EXISTING_ROWS[:1])
    assert_table_rows(warehouse, EXISTING_ROWS)


@pytest.mark.parametrize("partitioned", [False, True])
def test_compaction_preserves_rows_partitions_and_last_label(
    spark, warehouse, partitioned
):
    for batch_id, row in enumerate(EXISTING_ROWS):
        warehouse.append(
            TABLE,
            make_df(spark, SCHEMA, [row]),
            f"batch_{batch_id}",
            F.col("day") if partitioned else None,
        )
    for _ in range(2):
        warehouse.compact(TABLE)
    assert_table_rows(warehouse, EXISTING_ROWS)
    assert (len(warehouse.superseded_folders(TABLE)), warehouse.last_label(TABLE)) == (
        3,
        "batch_2",
    )
    if partitioned:
        assert_rows_equal(warehouse.read(TABLE, [MONDAY]), EXISTING_ROWS[:2])


def test_upsert_file_listings_do_not_grow_with_commit_count(
    spark, warehouse, monkeypatch
):
    def count_upsert_listings():
        with monkeypatch.context() as patch:
            patch.setattr(files, "find", find_spy := Mock(wraps=files.find))
            upsert_amounts(warehouse, EXISTING_ROWS[:1])
        return find_spy.call_count

    upsert_amounts(warehouse, EXISTING_ROWS)
    initial_listings = count_upsert_listings()
    table_dir = warehouse.path(*TABLE.split("."))
    latest_commit = commits.get_latest_commit(spark, table_dir)
    for number in range(latest_commit.number + 1, 1001):
        Path(commits.get_commit_path(table_dir, number)).write_text(
            json.dumps(latest_commit._replace(number=number)._asdict())
        )
    assert count_upsert_listings() == initial_listings == 1
    assert commits.get_latest_commit(spark, table_dir).number == 1001
    assert_table_rows(warehouse, EXISTING_ROWS)


def test_appends_are_compacted_to_limit_directory_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr("clicksieve.sources.warehouse.APPENDS_PER_MERGE", 2)
    for _ in range(5):
        assert warehouse.append(TABLE, make_df(spark, SCHEMA, EXISTING_ROWS)) == 3
    assert len({Path(file).parent for file in warehouse.read(TABLE).inputFiles()}) == 2
    assert_table_rows(warehouse, EXISTING_ROWS * 5)


def test_tables_can_be_registered_in_another_catalog(spark, warehouse):
    upsert_amounts(warehouse, EXISTING_ROWS)
    reopened_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_")
    assert reopened_warehouse.tables() == [TABLE]
    reopened_warehouse.register(TABLE)
    assert_table_rows(reopened_warehouse, EXISTING_ROWS)


def test_root_path_supports_spaces_and_quotes(spark, warehouse):
    other_warehouse = Warehouse(
        spark, f"{warehouse.root}/team's data", warehouse.prefix
    )
    upsert_amounts(other_warehouse, EXISTING_ROWS)
    assert_table_rows(other_warehouse, EXISTING_ROWS)


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(make_df(spark, SCHEMA, EXISTING_ROWS))
    assert_rows_equal(materialized_df, EXISTING_ROWS)
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def all_exist(paths):
        return all(files.exists(spark, path) for path in paths)

    df = make_df(spark, SCHEMA, EXISTING_ROWS)
    preexisting_df = materialize(df)
    with scratch_scope():
        (thread_files,) = run_concurrently(spark, lambda: materialize(df).inputFiles())
        with scratch_scope():
            nested_files = materialize(df).inputFiles()
        assert all_exist(thread_files) and not all_exist(nested_files)
    assert not all_exist(thread_files)
    assert_rows_equal(preexisting_df, EXISTING_ROWS)


def test_temporary_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryDirectory(spark, str(tmp_path))
