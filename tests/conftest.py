"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from pagesift.session import build_session
from tests.conditions import FORCE_SPLIT_CONF, session_settings
from tests.made_up_tables import make_edge_case_tables, write_tables


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def split_everything(spark):
    with session_settings(spark, FORCE_SPLIT_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
