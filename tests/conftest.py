import os
from pathlib import Path

import pytest
from riskgrove.session import get_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # A time zone with DST exposes any step that treats timezone-naive timestamps as local time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("riskgrove-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
