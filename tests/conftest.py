"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the scale folders sf0.001,
sf0.01 and sf0.1; it must be set.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from corpusforge.session import build_session
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", app_name="corpusforge-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": str(scratch / "ckpt"),
                               "spark.sql.warehouse.dir": str(scratch / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
