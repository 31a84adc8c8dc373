"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample tables."""

import os

import pytest

from chalkline.models.catalog import BOOSTING_PARAMS
from chalkline.session import build_session
from tests.dirty_tables import generate_dirty_tables
from tests.support import settings, write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sources sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("dirty"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def short_boosting(monkeypatch):
    """Limit boosting to two iterations for tests that do not depend on the number of trees."""
    monkeypatch.setitem(BOOSTING_PARAMS, "maxIter", 2)
