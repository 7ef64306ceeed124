"""Shared Spark session and helpers for the test suite.

The landed tables are read from ``$TEST_DATA_DIR/<scale>``; the variable
names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("shared"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write under the session's shared folder; give the tests one only when none is set.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", shared)
        session.sparkContext.setCheckpointDir(shared)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
