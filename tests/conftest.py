"""Shared fixtures: one local Spark session and folders of test tables."""

from __future__ import annotations

import tempfile

import pytest
from support import data_root

from callqa.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callqa-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
