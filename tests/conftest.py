import os

import pytest

from seasonkeep.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_SLICE_ROWS_SETTING
from seasonkeep.session import get_session, session_settings
from seasonkeep.sources.warehouse import Warehouse
from tests.seasons import make_edge_case_season, make_example_season, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes accidental use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small data: split hot keys and disable broadcast joins."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "1",
        MAX_BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_season())


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **make_example_season())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table except the model registry is empty."""
    registry = make_edge_case_season()["model_registry"]
    return write_tables(tmp_path_factory.mktemp("empty"), model_registry=registry)
