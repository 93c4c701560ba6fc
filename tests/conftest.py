from __future__ import annotations

import os

import pytest

from cohortloom import limits
from cohortloom.session import build_session
from tests import edge_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of generated tables with about 1,000 patients."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of generated tables with about 100 patients."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge"), **edge_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(edge_tables.TABLES, ())
    )


@pytest.fixture
def as_if_huge(spark):
    """Lower the limits so small tables take the large-scale code paths: salted joins, many ranges and segments."""
    settings = {
        limits.BROADCAST_BYTES: "0",
        limits.TASK_ROWS: "20",
        limits.TASK_ENTRIES: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
