"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the samples ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from equiscreen.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.equiscreen.outputRoot", str(tmp_path_factory.mktemp("tables")))
    yield session
    session.stop()
