"""Keyed tables built from batches, with a commit log for restarts.

A keyed table is kept as a set of batch folders under one directory:
``<store>/batches/<batch>/`` holds the rows one batch contributed, and
``<store>/_commits/<batch>/`` is written only after that folder is
complete. Readers see committed batches only, so a batch that failed half
way is invisible and is simply written again (with ``overwrite``) by the
next run. Reading the table reduces all committed rows to one row per key
with a hash aggregate, which pre-aggregates on the map side and needs no
sort.

Every folder lives on the shared file system that the caller names, and all
reads and writes go through Spark, so the store works on any file system
Spark can reach.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT_SCHEMA = "batch string, low string, high string, kind string, rows long"


def _batch_name(batch: str | int) -> str:
    return str(batch).replace("/", "_").replace(":", "").replace(" ", "T")


def read_commits(spark: SparkSession, store: str) -> list[dict]:
    """Committed batches of ``store`` as dicts, oldest first (empty if none)."""
    try:
        rows = (spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True)
                .json(f"{store}/_commits").collect())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return sorted((r.asDict() for r in rows), key=lambda r: (r["high"] or "", r["batch"]))


def write_commit(spark: SparkSession, store: str, batch: str | int, low: str | None,
                 high: str | None, kind: str = "batch", rows: int = 0) -> None:
    """Record that ``batch`` is complete; written after the batch's data."""
    marker = spark.createDataFrame([(str(batch), low, high, kind, rows)], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(f"{store}/_commits/{_batch_name(batch)}")


def batch_path(store: str, batch: str | int, part: str = "batches") -> str:
    return f"{store}/{part}/{_batch_name(batch)}"


def write_batch(spark: SparkSession, store: str, batch: str | int, rows: DataFrame,
                low: str | None = None, high: str | None = None) -> None:
    """Write ``rows`` as batch ``batch`` and commit it.

    Rewriting an existing batch replaces its folder, so rerunning a batch
    that failed before its commit is safe.
    """
    rows.write.mode("overwrite").parquet(batch_path(store, batch))
    write_commit(spark, store, batch, low, high, "batch")


def committed_rows(spark: SparkSession, store: str, part: str = "batches") -> DataFrame | None:
    """Union of every committed batch (none: None)."""
    paths = [batch_path(store, c["batch"], part) for c in read_commits(spark, store)]
    return spark.read.parquet(*paths) if paths else None
