"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_shop import write_edge_case_dataset
from tests.builders import LandingBuilder
from tillstream.session import build_session
from tillstream.storage.store import Store


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Many cluster nodes have no UTF-8 locale, so text handling must not rely on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    """Return the root of the sample landing datasets, or skip if `TEST_DATA_DIR` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a landing dataset with ties, nulls, duplicates and malformed records."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def shop(tmp_path):
    """Return an empty `LandingBuilder` that writes to a temporary directory."""
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
