"""Fixtures shared by all tests."""

import os

import pytest

from clicksieve.session import build_session, session_settings
from clicksieve.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.builders import write_tables
from tests.plan_checks import UNSCALABLE_PLAN_PATTERN, plan_of

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("local[*, 2]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_files(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture
def awkward_dir(spark, awkward_files):
    """Provide the edge-case tables, with a non-UTC session time zone and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield awkward_files


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Warehouse.fresh(spark).prefix)


@pytest.fixture
def watch_writes(spark, monkeypatch):
    """Provide a function that spies on writes, appending ``describe(df)`` for each one to the list it returns."""

    def install_spy(describe):
        descriptions, df_class = [], type(spark.range(0))
        original_write = df_class.write.fget

        def record_write(df):
            descriptions.append(describe(df))
            return original_write(df)

        monkeypatch.setattr(df_class, "write", property(record_write))
        return descriptions

    return install_spy


@pytest.fixture
def written_plans(watch_writes):
    """Capture the query plan of every DataFrame written, including intermediate results."""
    return watch_writes(plan_of)


@pytest.fixture
def only_scalable_plans(written_plans):
    """Fail the test if any write uses a cross join, an unpartitioned window or row-at-a-time Python."""
    yield
    assert not [
        match[0]
        for match in map(UNSCALABLE_PLAN_PATTERN.search, written_plans)
        if match
    ]
