"""Shared fixtures: one local session for the whole run and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from corvid.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="corvid-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="corvid-test-")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_root) -> str:
    """The regular tables and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)
