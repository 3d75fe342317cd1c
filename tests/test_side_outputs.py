"""Files that the reporting jobs write beside the table they return."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.plans import bookings, calls, cases, helpline
from quarry.sources.tables import load_table


def test_call_report_is_written_by_grain(spark, small, scratch_dir):
    report = calls.call_center_report(spark, small, f"{scratch_dir}/report")
    written = spark.read.option("header", True).csv(f"{scratch_dir}/report")
    assert ({(r["grain"], r["n"]) for r in written.groupBy("grain").agg(F.count("*").alias("n")).collect()}
            == {(r["grain"], r["n"]) for r in report.groupBy("grain").agg(F.count("*").alias("n")).collect()})
    assert written.agg(F.sum(F.col("answered").cast("long"))).first() == report.agg(F.sum("answered")).first()


def test_a_report_replaces_no_existing_folder(spark, small, scratch_dir):
    with pytest.raises(AnalysisException):
        bookings.prepare_bookings(spark, small, output=scratch_dir)


def test_prepared_bookings_are_written(spark, small, scratch_dir):
    prepared = bookings.prepare_bookings(spark, small, output=f"{scratch_dir}/bookings")
    written = spark.read.option("header", True).csv(f"{scratch_dir}/bookings")
    assert written.columns == prepared.columns
    assert written.count() == prepared.count() > 0


def test_checked_calls_are_parted_by_verdict(spark, data_dir, scratch_dir):
    checked = calls.call_ingest_validation(spark, f"{data_dir}/odd", f"{scratch_dir}/checked")
    good = spark.read.parquet(f"{scratch_dir}/checked/calls")
    bad = spark.read.parquet(f"{scratch_dir}/checked/quarantine")
    assert good.count() == checked.where("reason is null").count()
    assert bad.count() == checked.where("reason is not null").count() > 0
    assert bad.where("reason is null").isEmpty()


def test_prepared_cases_and_extracts_are_written(spark, small, scratch_dir):
    prepared = cases.prepare_cases(spark, small, output=f"{scratch_dir}/cases")
    n = prepared.count()
    assert n > 0
    for name, columns in cases.EXTRACTS.items():
        extract = spark.read.parquet(f"{scratch_dir}/cases/{name}")
        assert extract.columns == ["case_code", *columns]
        assert extract.count() == n


def test_unparsable_months_are_listed(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    helpline.helpline_seasonality_report(spark, root, output=f"{scratch_dir}/months")
    written = spark.read.option("header", True).csv(f"{scratch_dir}/months/unparsable_months")
    wanted = helpline.unparsable_months(load_table(spark, root, "monthly_calls"))
    assert ({(r["month"], int(r["n"])) for r in written.collect()}
            == {(r["month"], r["n"]) for r in wanted.collect()})


def test_default_outputs_lie_in_the_shared_state(spark, small):
    assert calls.call_ingest_validation(spark, small).count() > 0
    assert helpline.helpline_seasonality_report(spark, small).count() == 12
