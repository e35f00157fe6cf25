import os
from pathlib import Path

import pytest

from tests import datasets
from tierforge.session import create_local_session
from tierforge.sources import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        cores=4,
        settings={
            # Retry each failed task once to mimic task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Use a zone with DST, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(medium_dir, tmp_path_factory):
    return datasets.write_dirty_copy(medium_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return datasets.write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))
