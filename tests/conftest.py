"""Shared fixtures: one local Spark session, and the folder of test data sets.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from trackerlake.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 data sets")
    return value


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="trackerlake-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder for one test's outputs."""
    folder = tempfile.mkdtemp(prefix="trackerlake-out-")
    spark.conf.set("trackerlake.output.dir", folder)
    return folder


@pytest.fixture()
def many_parts(spark):
    """Small shuffles stay in all their partitions, as large ones do."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")
