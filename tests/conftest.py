"""Shared Spark session for the tests: local, small shuffles, UI off."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from analogcast.session import local_session
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, checkpoint_dir=os.path.join(tmp, "ckpt"),
                      warehouse_dir=os.path.join(tmp, "wh"))
    yield s
    s.stop()


@pytest.fixture()
def workspace(spark):
    from analogcast.sources.tables import Workspace
    return Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
