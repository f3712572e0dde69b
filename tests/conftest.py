"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest

from citypulse.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table sets (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citypulse-tests-")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
