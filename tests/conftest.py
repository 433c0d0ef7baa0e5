"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

import os
import tempfile

import pytest

from shelfmark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("shelfmark-tests", master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="shelfmark-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)
