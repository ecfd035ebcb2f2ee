"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from reviewtone.session import build_session
from tests.support.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


def generated_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Large Arrow batches in both directions can, rarely, stall a loopback TCP connection.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated tables large enough to reach the vocabulary size limit."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Directory of generated tables at the smallest scale factor."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of generated tables at the largest scale factor."""
    return generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Temporary directory of small edge-case tables."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Data directory, parametrized over the generated and edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
