"""File-by-file case ingestion: a validated append table and a latest-status table.

Case reports arrive as numbered delivery files (``batch_no``). Both jobs
take one file at a time in ``batch_no`` order, write its result to a
folder of its own and then commit the file in the store's log, so a
stopped run resumes at the next file and a rerun of a finished file
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import latest_per_key
from quarry.plans.cases import TABLE
from quarry.session import state_dir
from quarry.sources.tables import load_table
from quarry.streaming.store import (
    batch_path, committed_rows, read_commits, write_batch, write_commit)


def _file_name(batch_no: int) -> str:
    return f"{int(batch_no):09d}"


def delivery_files(raw: DataFrame, column: str = "batch_no") -> list[int]:
    """Distinct delivery numbers in ascending order (one small aggregate)."""
    return sorted(r[0] for r in raw.select(column).distinct().collect() if r[0] is not None)


def _finished(spark: SparkSession, store: str) -> set[str]:
    return {c["batch"] for c in read_commits(spark, store)}


# ---------------------------------------------------------------- latest status

STATUS_COLUMNS = ["case_code", "batch_no", "health_status", "removal_type", "date_rep_conf"]


def _status_order() -> list[F.Column]:
    # Later file first, then later recovery and death dates; a null date
    # ranks below any date. The remaining columns break exact ties.
    return [F.col("batch_no"), F.col("date_recover"), F.col("date_died")]


def merge_case_files(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Merge each unfinished delivery file into the keyed case table at ``store``."""
    rows = raw.select(*STATUS_COLUMNS, "date_recover", "date_died")
    done = _finished(spark, store)
    for b in delivery_files(raw):
        name = _file_name(b)
        if name in done:
            continue
        best = latest_per_key(rows.filter(F.col("batch_no") == b), ["case_code"],
                              _status_order())
        write_batch(spark, store, name, best, name, name)
    merged = committed_rows(spark, store)
    return latest_per_key(merged, ["case_code"], _status_order()).select(*STATUS_COLUMNS)


def case_latest_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One row per case with its status from the latest delivery file."""
    raw = load_table(spark, root, TABLE)
    store = store or state_dir(spark, "case_latest_status")
    return merge_case_files(spark, raw, store)


# ---------------------------------------------------------------- validated ingest

INGEST_COLUMNS = ["case_code", "batch_no", "date_rep_conf", "age"]


def case_rejection_reason() -> F.Column:
    """First failed check of a case row, or null for a valid row."""
    return (F.when(F.col("case_code").isNull() | (F.trim("case_code") == ""), "case_code")
            .when(F.col("date_rep_conf").isNull(), "date_rep_conf")
            .when(~F.col("age").between(0, 120), "age"))


def ingest_case_files(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Validate and append each unfinished delivery file; return the valid table.

    Exact copies within a file are kept once. Valid rows go to
    ``<store>/batches/<file>``, rejected rows with their reason to
    ``<store>/quarantine/<file>``; the file is committed after both.
    """
    done = _finished(spark, store)
    for b in delivery_files(raw):
        name = _file_name(b)
        if name in done:
            continue
        checked = raw.filter(F.col("batch_no") == b).distinct() \
            .withColumn("reason", case_rejection_reason()).persist()
        checked.filter(F.col("reason").isNull()).select(*INGEST_COLUMNS) \
            .write.mode("overwrite").parquet(batch_path(store, name))
        checked.filter(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(batch_path(store, name, "quarantine"))
        write_commit(spark, store, name, name, name)
        checked.unpersist()
    valid = committed_rows(spark, store)
    if valid is None:
        return spark.createDataFrame([], raw.select(*INGEST_COLUMNS).schema)
    return valid.select(*INGEST_COLUMNS)


def case_quarantine(spark: SparkSession, store: str) -> DataFrame | None:
    """Rejected rows of every committed file, with their reason."""
    return committed_rows(spark, store, part="quarantine")


def case_incremental_file_ingest(spark: SparkSession, root: str,
                                 store: str | None = None) -> DataFrame:
    """Valid case rows of every delivery file, ingested one file at a time."""
    raw = load_table(spark, root, TABLE)
    store = store or state_dir(spark, "case_incremental_file_ingest")
    return ingest_case_files(spark, raw, store)


# ---------------------------------------------------------------- reference SQL

# Latest status per case after every file, as one DuckDB query over case_reports.
CASE_LATEST_STATUS_SQL = """
SELECT case_code, batch_no, health_status, removal_type, date_rep_conf
FROM (SELECT *, row_number() OVER (
        PARTITION BY case_code
        ORDER BY batch_no DESC, date_recover DESC NULLS LAST, date_died DESC NULLS LAST,
                 health_status DESC NULLS LAST, removal_type DESC NULLS LAST,
                 date_rep_conf DESC NULLS LAST) AS rn
      FROM case_reports)
WHERE rn = 1
"""

# Valid rows of every file, copies within a file kept once, as one DuckDB query.
CASE_INCREMENTAL_FILE_INGEST_SQL = """
SELECT case_code, batch_no, date_rep_conf, age
FROM (SELECT DISTINCT * FROM case_reports)
WHERE case_code IS NOT NULL AND trim(case_code) <> ''
  AND date_rep_conf IS NOT NULL
  AND NOT coalesce(age < 0 OR age > 120, false)
"""
