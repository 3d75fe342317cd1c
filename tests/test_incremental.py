"""Incremental jobs: partial runs, restarts and reruns end in the one-pass result."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from quarry.session import checkpoint_root
from quarry.sources.tables import load_table
from quarry.streaming import calls as call_streams
from quarry.streaming import cases as case_files
from quarry.streaming.store import read_commits

from .oracle import assert_same_rows, duckdb_result, spark_rows


def _fresh(spark, name: str) -> str:
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_upsert_resumes_and_ignores_reruns(spark, small):
    source = load_table(spark, small, "agent_calls")
    store = _fresh(spark, "upsert")
    cuts = call_streams.loaded_at_cuts(source, 6)
    # A first run that stops after two batches, then a run with a different
    # batch plan, then a rerun of everything.
    call_streams.upsert_by_loaded_at(spark, source, store, cuts[:2])
    call_streams.upsert_by_loaded_at(spark, source, store, call_streams.loaded_at_cuts(source, 3))
    again = call_streams.upsert_by_loaded_at(spark, source, store, cuts)
    expected = duckdb_result(small, call_streams.CALL_INCREMENTAL_UPSERT_SQL)
    actual = spark_rows(again)
    actual["loaded_at"] = actual["loaded_at"].astype("datetime64[us]")
    assert_same_rows(actual, expected)


def test_case_files_resume_after_stop(spark, small):
    raw = load_table(spark, small, "case_reports")
    store = _fresh(spark, "cases")
    case_files.merge_case_files(spark, raw.filter(F.col("batch_no") <= 2), store)
    assert len(read_commits(spark, store)) == 2
    merged = case_files.merge_case_files(spark, raw, store)
    rerun = case_files.merge_case_files(spark, raw, store)
    expected = duckdb_result(small, case_files.CASE_LATEST_STATUS_SQL)
    assert_same_rows(spark_rows(merged), expected)
    assert_same_rows(spark_rows(rerun), expected)


def test_case_ingest_quarantines_with_reasons(spark, small):
    raw = load_table(spark, small, "case_reports")
    store = _fresh(spark, "ingest")
    valid = case_files.ingest_case_files(spark, raw, store)
    rejected = case_files.case_quarantine(spark, store)
    distinct_rows = raw.distinct().count()
    assert valid.count() + rejected.count() == distinct_rows
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"case_code", "date_rep_conf", "age"}


def test_kpi_stream_restart_gives_one_pass_result(spark, small, scratch_dir):
    calls = load_table(spark, small, "agent_calls")
    landing = f"{scratch_dir}/landing"
    cuts = call_streams.loaded_at_cuts(calls, 3)
    low = None
    for i, high in enumerate(cuts):
        part = calls.filter(F.col("loaded_at") <= F.lit(high).cast("timestamp_ntz"))
        if low is not None:
            part = part.filter(F.col("loaded_at") > F.lit(low).cast("timestamp_ntz"))
        part.coalesce(1).write.parquet(f"{scratch_dir}/parts/{i}")
        low = high
    store = _fresh(spark, "kpis")
    # Files land one delivery at a time; the stream stops after each.
    for i in range(len(cuts)):
        spark.read.parquet(f"{scratch_dir}/parts/{i}").coalesce(1).write.mode("append") \
            .parquet(landing)
        result = call_streams.run_call_kpi_stream(spark, landing, store)
    expected = duckdb_result(small, call_streams.CALL_KPI_STREAM_SQL)
    assert_same_rows(spark_rows(result), expected)


def test_kpi_stream_keeps_calls_of_files_in_any_order(spark, small, scratch_dir):
    """A table stored as a folder, whose files are not ordered by arrival time."""
    path = f"{scratch_dir}/agent_calls.parquet"
    calls = load_table(spark, small, "agent_calls")
    calls.unionByName(calls.limit(50)).repartition(4).write.parquet(path)
    result = call_streams.run_call_kpi_stream(spark, path, _fresh(spark, "unordered"), files_per_trigger=1)
    assert_same_rows(spark_rows(result), duckdb_result(small, call_streams.CALL_KPI_STREAM_SQL))


def test_upsert_merges_an_old_batch_that_comes_last(spark, small):
    source = load_table(spark, small, "agent_calls")
    store = _fresh(spark, "late")
    cut = F.lit(call_streams.loaded_at_cuts(source, 10)[0]).cast("timestamp_ntz")
    newer = source.filter(F.col("loaded_at") > cut)
    call_streams.upsert_by_loaded_at(spark, newer, store, call_streams.loaded_at_cuts(newer, 2))
    cuts = call_streams.loaded_at_cuts(source, 2)
    call_streams.upsert_by_loaded_at(spark, source, store, cuts)
    merged = len(read_commits(spark, store))
    actual = spark_rows(call_streams.upsert_by_loaded_at(spark, source, store, cuts))
    assert len(read_commits(spark, store)) == merged
    actual["loaded_at"] = actual["loaded_at"].astype("datetime64[us]")
    assert_same_rows(actual, duckdb_result(small, call_streams.CALL_INCREMENTAL_UPSERT_SQL))
