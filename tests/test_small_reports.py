"""Reporting delays and the remark holdout against direct computations."""

from __future__ import annotations

from math import ceil

import pandas as pd
import pytest

from quarry.plans import cases


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reporting_delays_by_pandas(spark, data_dir, tables):
    rows = pd.read_parquet(f"{data_dir}/{tables}/case_reports.parquet")
    wanted = {}
    for stage, (start, end) in cases.DELAYS.items():
        days = (pd.to_datetime(rows[end]) - pd.to_datetime(rows[start])).dt.days
        longest = rows.assign(days=days).dropna(subset=["days"]).groupby(["region_res", "case_code"])["days"].max()
        for region, own in longest.groupby("region_res"):
            wanted[region, stage] = (len(own), pytest.approx(own.mean()), own.max())
    got = cases.case_reporting_delays(spark, f"{data_dir}/{tables}").collect()
    assert {(r["region_res"], r["stage"]): (r["cases"], r["mean_days"], r["max_days"]) for r in got} == wanted
