"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from clickloom.operators.joins import MAX_BROADCAST_CELLS_KEY
from clickloom.operators.skew import MIN_HOT_ROWS_KEY
from clickloom.session import build_session, default_settings
from tests.odd_tables import write_edge_case_tables

# Force small test inputs through the code paths normally used only for very large tables.
LARGE_TABLE_SETTINGS = {
    MIN_HOT_ROWS_KEY: "1",
    MAX_BROADCAST_CELLS_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A time zone with DST exposes timestamp arithmetic that isn't done in wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with default_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)
