"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelwise.session import build_session
from reelwise.sources.schemas import TABLE_SCHEMAS
from tests.building import write_tables
from tests.odd_tables import EDGE_CASE_TABLES


def generated_tables(scale: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "reelwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def site() -> str:
    """Return the directory of the smallest generated rating site dataset."""
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def larger_site() -> str:
    """Return the directory of a dataset ten times the size of ``site``."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_site(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_site(spark, tmp_path_factory) -> str:
    """Write an empty version of every table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
