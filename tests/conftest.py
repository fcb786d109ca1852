from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_shop
from tillroll import build_session


@pytest.fixture(scope="session")
def spark():
    """A session whose time zone has a half-hour offset and DST. Results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic shop dataset with 10,000 orders."""
    return get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to the sample dataset scaled to 100,000 orders."""
    return get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with nulls, ties, hot keys and extreme values."""
    return write_shop(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
