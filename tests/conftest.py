"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.awkward_tables import write_edge_case_tables
from tests.support import start_test_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_test_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset of a few thousand realistic results, with their scores and runs."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset ten times the sample size, with more kinds of data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Generate small tables with many ties, nulls, duplicates and extreme values, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
