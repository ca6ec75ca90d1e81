"""Shared fixtures: one local Spark session and the folder of generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Python workers import the package too (pandas functions, streaming batches).
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (_REPO, os.environ.get("PYTHONPATH")) if p)
    session = (
        SparkSession.builder.master("local[4]")
        .appName("versionist-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    conf = session.sparkContext.getConf()
    if not (conf.get("spark.checkpoint.dir", None) or session.conf.get("spark.checkpoint.dir", None)):
        folder = tempfile.mkdtemp(prefix="versionist-tests-")
        session.conf.set("spark.versionist.workspace", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")
