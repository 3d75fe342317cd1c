"""Tables behind charts, against pandas and by their laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.plans import ads, calls

from .oracle import spark_rows


def test_hourly_chart_rescales_ratings(spark, small):
    report = spark_rows(calls.call_hourly_report(spark, small)).set_index("hour").astype(float)
    chart = spark_rows(calls.call_hourly_chart(spark, small)).pivot(index="hour", columns="series", values="value").astype(float)
    rating = report["avg_satisfaction_rating"]
    want = 0.1 + 0.2 * (rating - rating.min()) / (rating.max() - rating.min())
    assert np.allclose(chart["scaled_satisfaction"], want.loc[chart.index], equal_nan=True)
    assert np.allclose(chart[["unanswered", "unresolved"]], report.loc[chart.index, ["unanswer_ratio", "unresolved_ratio"]])


def test_fitted_curves_follow_the_training_markets(spark, small):
    rows = pd.read_parquet(f"{small}/ad_spend.parquet").dropna(subset=["tv", "sales"]).sort_values(["tv", "market_id"])
    train = rows.head(int(np.ceil(0.8 * len(rows))))
    got = spark_rows(ads.ad_fitted_curves(spark, small)).sort_values(["degree", "point"])
    for degree, curve in got.groupby("degree"):
        assert np.allclose(curve["tv"], np.linspace(rows["tv"].min() - 5, rows["tv"].max() + 5, 100))
        assert np.allclose(curve["sales"], np.polynomial.Polynomial.fit(train["tv"], train["sales"], degree)(curve["tv"].to_numpy(float)))
