"""Session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All instants are UTC; calendar features and date partitions rely on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir``). Only a local session
    without one gets a folder of its own, the same one for every local session on the
    machine so that saved model fits are reused; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark keeps checkpoints in a per-application subfolder of the folder it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = os.path.join(tempfile.gettempdir(), f"hazecast-local-{getpass.getuser()}")
    os.makedirs(local, exist_ok=True)
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hazecast/{job}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` computed once, stored in a fresh folder of ``job`` and read from there."""
    rows.write.parquet(path := job_dir(rows.sparkSession, job))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cache_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder for artifacts reused across runs."""
    return f"{shared_dir(spark)}/hazecast/{name}"
