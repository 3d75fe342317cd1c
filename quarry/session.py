"""Session construction and shared working folders.

Jobs never create their own scratch space on the local disk: iterative
operators cut lineage with ``DataFrame.checkpoint()`` and incremental jobs
keep their tables under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from the running context, else from ``spark.checkpoint.dir``.
    Raises when neither is set: a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return it."""
    return checkpoint_root(spark)


def state_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's durable state under the checkpoint root.

    Passing the same ``run_id`` again resumes the same state; by default a
    fresh folder is used.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-state/{job}/{run_id or uuid.uuid4().hex}"
