"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tickertone.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="built,sf0.01",
        help="Data sets to compare on: folders of TEST_DATA_DIR, or 'built' for the odd rows that the tests build.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of a small market dataset with nulls, duplicates and invalid values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


def require_sample_dir(name: str) -> str:
    """Return the path of a sample dataset, skipping the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def market_dir():
    """Directory of a market dataset of 20 symbols over five years, in which sentiment weakly predicts prices."""
    return require_sample_dir("sf0.01")


@pytest.fixture
def data_dir(request, odd_dir):
    """Dataset directory, parametrized over the datasets selected with --data."""
    return odd_dir if request.param == "built" else require_sample_dir(request.param)
