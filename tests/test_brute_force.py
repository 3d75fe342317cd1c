"""Jobs without reference SQL, checked against direct NumPy and pandas computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.operators import images
from quarry.plans import ads, bookings

from .oracle import spark_rows


def _pixels(root: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/digit_scans.parquet")


def test_blank_images_have_no_corners_or_hu_moments():
    blank = images.descriptors(np.zeros((2, 28, 28)))
    assert blank[["corner_density", "hu1"]].isna().all(axis=None) and (blank[["fourier_mean", "radial1"]] == 0).all(axis=None)


def test_ad_multiple_regression_by_lstsq(spark, medium):
    ad = pd.read_parquet(f"{medium}/ad_spend.parquet").dropna(
        subset=["tv", "radio", "newspaper", "sales"])
    a = np.column_stack([np.ones(len(ad)), ad[["tv", "radio", "newspaper"]].to_numpy()])
    coef, *_ = np.linalg.lstsq(a, ad["sales"].to_numpy(), rcond=None)
    rss = float(((ad["sales"].to_numpy() - a @ coef) ** 2).sum())
    got = spark_rows(ads.ad_multiple_regression(spark, medium)).set_index("term")
    assert np.allclose(got.loc[["intercept", "tv", "radio", "newspaper"], "estimate"], coef,
                       rtol=1e-7)
    assert got["rss"].iloc[0] == pytest.approx(rss, rel=1e-7)
    residuals = spark_rows(ads.ad_residuals(spark, medium))["residual"]
    assert abs(residuals.sum()) < 1e-6 * len(residuals)


def test_prepare_bookings_by_pandas(spark, medium):
    raw = pd.read_parquet(f"{medium}/hotel_bookings.parquet")
    raw = raw[(raw["hotel"] == "City Hotel") & (raw["adults"] > 0)]
    raw = raw.dropna(subset=[c for c in raw.columns if c not in ("agent", "company")])

    def right_closed(v, edges, labels):
        for edge, label in zip(edges, labels):
            if v <= edge:
                return label
        return labels[-1]

    got = spark_rows(bookings.prepare_bookings(spark, medium)).set_index("booking_id")
    assert len(got) == len(raw)
    for row in raw.head(300).itertuples():
        have = got.loc[row.booking_id]
        nights = row.stays_in_weekend_nights + row.stays_in_week_nights
        stay = ("Mixed" if row.stays_in_weekend_nights > 0 and row.stays_in_week_nights > 0
                else "Weekdays" if row.stays_in_week_nights > 0 else "Weekend")
        people = "/".join(n for n, v in [("Adults", row.adults), ("Children", row.children),
                                         ("Babies", row.babies)] if v > 0) or "Unknown"
        assert have["stay_nights"] == stay
        assert have["occupants"] == people
        assert have["room_upgrade"] == ("Yes" if row.assigned_room_type != row.reserved_room_type
                                        else "No")
        assert have["adr_bin"] == right_closed(row.adr, [50, 150], ["Low", "Medium", "High"])
        assert have["stay_duration_bin"] == right_closed(
            nights, [2, 5], ["Short Stay", "Medium Stay", "Long Stay"])
        assert have["lead_time_bin"] == right_closed(
            row.lead_time, [7, 30, 90, 180], ["Very Short", "Short", "Medium", "Long", "Very Long"])


def test_compare_curve_fits_by_polyfit(spark, medium):
    ad = pd.read_parquet(f"{medium}/ad_spend.parquet").dropna(
        subset=["tv", "sales"]).sort_values(["tv", "market_id"])
    n_train = int(np.ceil(0.8 * len(ad)))
    parts = {"train": ad.iloc[:n_train], "test": ad.iloc[n_train:]}
    got = spark_rows(ads.compare_curve_fits(spark, medium)).set_index(["degree", "split"])
    for degree in (1, 2, 3):
        coef = np.polyfit(parts["train"]["tv"], parts["train"]["sales"], degree)
        for split, rows in parts.items():
            y = rows["sales"].to_numpy()
            rss = float(((y - np.polyval(coef, rows["tv"].to_numpy())) ** 2).sum())
            n = len(rows)
            r2 = 1 - rss / float(((y - y.mean()) ** 2).sum())
            aic = n * np.log(rss / n) + 2 * (degree + 1)
            have = got.loc[(degree, split)]
            assert have["n"] == n
            assert have["rss"] == pytest.approx(rss, rel=1e-6)
            assert have["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
            assert have["aic"] == pytest.approx(aic, rel=1e-6)


def test_booking_rule_transactions_by_pandas(spark, medium):
    raw = pd.read_parquet(f"{medium}/hotel_bookings.parquet")
    rows = raw[(raw["hotel"] == "City Hotel") & (raw["adults"] > 0)]
    cuts = {}
    for c in ("lead_time", "adr"):
        values = np.sort(rows[c].dropna().to_numpy())
        cuts[c] = [values[int(np.floor((len(values) - 1) * p))] for p in (1 / 3, 2 / 3)]

    def label(c, v):
        if pd.isna(v):
            return None
        return "low" if v < cuts[c][0] else "mid" if v < cuts[c][1] else "high"

    got = {r["booking_id"]: list(r["items"])
           for r in bookings.booking_rule_transactions(spark, medium).collect()}
    assert len(got) == len(rows)
    for row in rows.head(300).itertuples():
        want = [f"{c}={getattr(row, c)}" for c in ("market_segment", "meal", "customer_type")
                if not pd.isna(getattr(row, c))]
        want += [f"{c}={label(c, getattr(row, c))}" for c in ("lead_time", "adr")
                 if label(c, getattr(row, c)) is not None]
        assert got[row.booking_id] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_helpline_gap_interpolation_by_lagrange(spark, data_dir, scale):
    from quarry.plans import helpline as helpline_jobs
    root = f"{data_dir}/{scale}"
    names = ["january", "february", "march", "april", "may", "june", "july", "august",
             "september", "october", "november", "december"]
    month_no = {n: i + 1 for i, n in enumerate(names)} | {"sept": 9}
    raw = pd.read_parquet(f"{root}/monthly_calls.parquet").drop_duplicates()
    raw = raw.assign(m=raw["month"].str.strip().str.lower().map(month_no)).dropna(subset=["m"])
    raw["idx"] = raw["year"] * 12 + raw["m"].astype(int)
    parts = ["doctor_consultancy", "health_information", "ambulance_information", "complaints",
             "service_information"]
    want = {}
    for (hid, col), grp in raw.melt(["helpline_id", "idx", "year", "m"], parts,
                                    var_name="column").groupby(["helpline_id", "column"]):
        months = grp.groupby("idx", as_index=False).agg(
            value=("value", "mean"), year=("year", "first"), m=("m", "first"))
        known = months.dropna(subset=["value"]).sort_values("idx")
        for row in months[months["value"].isna()].itertuples():
            before = known[known["idx"] < row.idx].tail(2)
            after = known[known["idx"] > row.idx].head(2)
            knots = pd.concat([before, after])
            if len(knots) < 2:
                continue
            xs, ys = knots["idx"].to_numpy(float), knots["value"].to_numpy(float)
            value = sum(ys[i] * np.prod([(row.idx - xs[j]) / (xs[i] - xs[j])
                                         for j in range(len(xs)) if j != i])
                        for i in range(len(xs)))
            want[(hid, col, int(row.year), int(row.m))] = (value, len(xs))
    got = {(r["helpline_id"], r["column"], r["year"], r["month"]): (r["value"], r["knots"])
           for r in helpline_jobs.helpline_gap_interpolation(spark, root).collect()}
    assert set(got) == set(want)
    for key, (value, knots) in want.items():
        assert got[key][1] == knots
        assert got[key][0] == pytest.approx(value, rel=1e-6, abs=1e-6)
