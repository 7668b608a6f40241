from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablelab.frames import create_local_dataframe
from tablelab.session import build_session
from tests.odd_tables import make_edge_case_tables, make_constant_tables, write_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a 10x larger sample, for accuracy tests that need more rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame with one partition per core."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def duck(sample):
    return connect_duckdb(sample)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def constant(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("constant"), make_constant_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
