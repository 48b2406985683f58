"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from lexmast import settings
from lexmast.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lexmast-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Retain the task metrics that ``traffic`` aggregates. The Spark UI stays disabled.
            "spark.ui.retainedStages": "100000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_limits(spark):
    """Yield a function that lowers the size limits, so small inputs use the large-input plans."""

    def apply_limits(max_broadcast_rows, rows_per_task):
        spark.conf.set(settings.MAX_BROADCAST_ROWS, max_broadcast_rows)
        spark.conf.set(settings.ROWS_PER_TASK, rows_per_task)

    yield apply_limits
    spark.conf.unset(settings.MAX_BROADCAST_ROWS)
    spark.conf.unset(settings.ROWS_PER_TASK)
