"""Readers and writers: round trips through CSV, pixel rows, text files and keyed extracts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.sources.files import (
    scan_csv, scan_pixel_csv, scan_text, union_batches, write_projections, write_table)
from quarry.sources.tables import load_table


def test_csv_round_trip_keeps_rows_and_types(spark, small, scratch_dir):
    orders = load_table(spark, small, "ad_spend")
    path = os.path.join(scratch_dir, "ads_csv")
    write_table(orders, path)
    back = scan_csv(spark, path, schema=orders.schema)
    assert sorted(back.collect()) == sorted(orders.collect())


def test_pixel_rows_parse_with_and_without_labels(spark, scratch_dir):
    # Made-up 2 x 2 images: one labelled file and one unlabelled file.
    labelled = os.path.join(scratch_dir, "labelled.csv")
    with open(labelled, "w") as fh:
        fh.write("3,0,255,10,0\n7, 1,2,3,4\n\n")
    unlabelled = os.path.join(scratch_dir, "new.csv")
    with open(unlabelled, "w") as fh:
        fh.write("5,6,7,8\n")
    rows = scan_pixel_csv(spark, labelled, labelled=True, width=2, height=2).collect()
    assert [(r["label"], list(r["pixels"])) for r in rows] == [(3, [0, 255, 10, 0]),
                                                              (7, [1, 2, 3, 4])]
    new = scan_pixel_csv(spark, unlabelled, labelled=False, width=2, height=2).first()
    assert new["label"] is None and list(new["pixels"]) == [5, 6, 7, 8]


def test_text_files_read_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("first line\nsecond líne\n")
    row = scan_text(spark, path).first()
    assert row["text"] == "first line\nsecond líne\n"


def test_batches_union_by_name_and_extracts_share_the_key(spark, small, scratch_dir):
    cases = load_table(spark, small, "case_reports").select("case_code", "batch_no", "age", "sex")
    first = cases.filter(F.col("batch_no") == 1).drop("sex")
    rest = cases.filter(F.col("batch_no") > 1)
    both = union_batches([first, rest])
    assert both.count() == cases.count()
    assert both.filter((F.col("batch_no") == 1) & F.col("sex").isNotNull()).count() == 0
    root = os.path.join(scratch_dir, "extracts")
    write_projections(cases, "case_code", {"people": ["age", "sex"], "files": ["batch_no"]}, root)
    people = spark.read.parquet(f"{root}/people")
    assert people.columns == ["case_code", "age", "sex"]
    assert people.count() == cases.count()
