"""Forecasts and risk scores against direct computations and the laws they keep."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.functions.parsing import MONTH_ALIASES, MONTH_NAMES
from quarry.plans.churn import churn_risk_scores
from quarry.plans.helpline import helpline_forecast


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_equals_least_squares(spark, data_dir, scale):
    raw = pd.read_parquet(f"{data_dir}/{scale}/monthly_calls.parquet")
    numbers = {name: i + 1 for i, name in enumerate(MONTH_NAMES)} | MONTH_ALIASES
    raw["m"] = raw["month"].str.strip(" ").str.lower().map(numbers)
    raw = raw[raw["m"].notna() & (raw["year"] != 2020)]
    raw["at"] = (raw["year"] * 12 + raw["m"]).astype(int)
    months = raw[["helpline_id", "at", "total_calls"]].drop_duplicates().groupby(["helpline_id", "at"])["total_calls"].mean()
    expected = {}
    for helpline, calls in months.groupby(level=0):
        at = calls.index.get_level_values(1).to_numpy()
        present = sorted(set((at - 1) % 12))
        design = np.column_stack([*((at - 1) % 12 == m for m in present), at - at[0]]).astype(float)
        if np.linalg.matrix_rank(design) < design.shape[1]:
            continue
        fit = np.linalg.lstsq(design, calls.to_numpy(), rcond=None)[0]
        for ahead in range(at.max() + 1, at.max() + 13):
            if (ahead - 1) % 12 in present:
                expected[helpline, (ahead - 1) // 12, (ahead - 1) % 12 + 1] = fit[present.index((ahead - 1) % 12)] + fit[-1] * (ahead - at[0])
    found = {(r.helpline_id, r.year, r.month): r.calls for r in helpline_forecast(spark, f"{data_dir}/{scale}").collect()}
    assert expected and found == pytest.approx(expected, rel=1e-6, abs=1e-4)


def test_forecast_needs_a_repeated_month(spark, scratch_dir):
    rows = [(1, 2018, "May", 10), (1, 2019, "June", 20), (2, 2018, "May", 10), (2, 2019, "May", 34), (2, 2019, "June", 5)]
    spark.createDataFrame(rows, "helpline_id long, year int, month string, total_calls long").write.parquet(f"{scratch_dir}/monthly_calls.parquet")
    found = {(r.helpline_id, r.year, r.month): r.calls for r in helpline_forecast(spark, scratch_dir).collect()}
    assert found == pytest.approx({(2, 2020, 5): 58, (2, 2020, 6): 29})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_risk_scores_rank_churners_first(spark, data_dir, scale):
    people = pd.read_parquet(f"{data_dir}/{scale}/subscribers.parquet", columns=["customer_id", "churn"])
    found = churn_risk_scores(spark, f"{data_dir}/{scale}").toPandas().sort_values("rank")
    n = people["customer_id"].nunique()
    assert set(found["customer_id"]) == set(people["customer_id"]) and list(found["rank"]) == list(range(1, n + 1))
    assert found["probability"].between(0, 1).all()
    assert list(found["customer_id"]) == list(found.sort_values(["probability", "customer_id"], ascending=[False, True])["customer_id"])
    assert list(found["decile"]) == [1 + 10 * i // n for i in range(n)]
    lifts = found.groupby("decile")["lift"].agg(["min", "max"])
    assert (lifts["min"] == lifts["max"]).all() and lifts["min"][1] > 1.3 > 0.7 > lifts["min"][10]
    if people["customer_id"].is_unique:
        churned = found.merge(people)["churn"] == "Yes"
        assert lifts["min"].to_dict() == pytest.approx((churned.groupby(found["decile"].to_numpy()).mean() / churned.mean()).to_dict())
