"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slowspot.session import build_session
from slowspot.sources.catalog import AuditTables
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the generated tables for all data scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark) -> AuditTables:
    """Create the three core tables in a new namespace."""
    audit_tables = AuditTables.fresh(spark)
    audit_tables.set_up()
    return audit_tables


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    """Write small input tables covering edge cases and return their folder."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> Path:
    """Write empty input tables and return their folder."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
