"""Session helpers and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.versionist.workspace"


def local_session(cores: int = 8, app_name: str = "versionist", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Adaptive execution re-plans joins and splits skewed join partitions at run time;
    the session time zone is UTC so that dates derived from timestamps are stable.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables, state and checkpoints.

    ``spark.versionist.workspace`` wins; otherwise the cluster's ``spark.checkpoint.dir``
    is used, so that outputs land on storage every executor can reach.
    """
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
        if value:
            return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs here, so a local folder is shared.
        folder = tempfile.mkdtemp(prefix="versionist-")
        spark.conf.set(WORKSPACE_CONF, folder)
        return folder
    raise RuntimeError(
        "No shared working folder: set spark.checkpoint.dir (or spark.versionist.workspace) on the session"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the workspace."""
    return os.path.join(workspace_dir(spark), "versionist", job, uuid.uuid4().hex)
