"""Operators on small frames built here, including edge cases."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.images import basic_features, hu_invariants, wrapped_filter, SOBEL_X
from quarry.operators.ordering import latest_per_key, stratified_split
from quarry.operators.topology import line_persistence_summary


def test_line_persistence_gaps_and_open_bar(spark):
    rows = spark.createDataFrame(
        [(1, [0.0, 1.0, 5.0, 5.5]), (2, [2.0, 2.0]), (3, [None, 1.0]), (4, [])],
        "id int, v array<double>")
    out = {r["id"]: r["t"] for r in rows.select(
        "id", line_persistence_summary(F.col("v"), 3.0).alias("t")).collect()}
    # Gaps 1, 4 (capped at 3) and 0.5, plus the component that never dies.
    assert out[1]["pairs"] == 4
    assert out[1]["total_lifetime"] == pytest.approx(1 + 3 + 0.5 + 3)
    assert out[1]["max_lifetime"] == 3.0
    # Equal values give a zero-length pair, which is left out.
    assert out[2]["pairs"] == 1
    assert out[3]["pairs"] == 1
    assert out[4]["pairs"] == 0 and out[4]["mean_lifetime"] == 0.0


def test_wrapped_sobel_is_zero_on_flat_images():
    flat = np.full((2, 28, 28), 7.0)
    assert np.allclose(wrapped_filter(flat, SOBEL_X), 0)
    feats = basic_features(flat)
    assert np.allclose(feats["edge_strength"], 0)
    assert np.allclose(feats["m2"], 49.0)


def test_sobel_wraps_around_borders():
    img = np.zeros((1, 28, 28))
    img[0, :, 0] = 1.0
    gx = wrapped_filter(img, SOBEL_X)
    # The left column's left neighbour is the right column.
    assert gx[0, 5, 27] == pytest.approx(4.0)
    assert gx[0, 5, 1] == pytest.approx(-4.0)


def test_hu_invariants_survive_rotation_and_blank_images():
    rng = np.random.default_rng(0)
    img = np.zeros((28, 28))
    img[5:20, 8:14] = rng.integers(1, 255, size=(15, 6))
    stack = np.stack([img, np.rot90(img), np.zeros((28, 28))])
    hu = hu_invariants(stack)
    first, rotated = hu.iloc[0].astype(float), hu.iloc[1].astype(float)
    assert np.allclose(first[:6], rotated[:6], rtol=1e-9)
    assert np.isclose(abs(first.iloc[6]), abs(rotated.iloc[6]), rtol=1e-9)
    assert hu.iloc[2].isna().all()


def test_latest_per_key_breaks_ties_on_other_columns(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), ("b", 1, None)],
        "k string, v int, s string")
    out = {r["k"]: (r["v"], r["s"]) for r in
           latest_per_key(rows, ["k"], [F.col("v")]).collect()}
    assert out == {"a": (2, "y"), "b": (1, None)}


def test_stratified_split_takes_ceil_share_of_each_class(spark):
    # Made-up labelled rows: class sizes 7, 3 and 1.
    data = [(i, "a") for i in range(7)] + [(10 + i, "b") for i in range(3)] + [(20, "c")]
    rows = spark.createDataFrame(data, "id long, label string")
    split = stratified_split(rows, "id", "label", 0.3, seed=42)
    counts = {(r["label"], r["split"]): r["count"]
              for r in split.groupBy("label", "split").count().collect()}
    assert counts[("a", "test")] == 3 and counts[("a", "train")] == 4
    assert counts[("b", "test")] == 1 and counts[("b", "train")] == 2
    assert counts[("c", "test")] == 1
    again = stratified_split(rows.repartition(5), "id", "label", 0.3, seed=42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_rips_square_has_one_short_loop():
    from quarry.operators.topology import rips_lifetimes
    square = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    life0, life1 = rips_lifetimes(square, 5.0)
    assert sorted(life0.tolist()) == [1.0, 1.0, 1.0, 5.0]
    assert life1.tolist() == pytest.approx([np.sqrt(2) - 1])


def test_rips_ring_loop_lives_to_the_scale_limit():
    from quarry.operators.topology import rips_lifetimes
    angles = np.linspace(0, 2 * np.pi, 12, endpoint=False)
    ring = np.column_stack([3 * np.cos(angles), 3 * np.sin(angles)])
    life0, life1 = rips_lifetimes(ring, 5.0)
    side = 2 * 3 * np.sin(np.pi / 12)
    assert len(life0) == 12
    assert life1.tolist() == pytest.approx([5.0 - side])


def test_rips_fills_a_whole_image_quickly():
    from quarry.operators.topology import image_cloud, rips_lifetimes
    start = time.process_time()
    life0, life1 = rips_lifetimes(image_cloud([1] * 784), 5.0)
    assert time.process_time() - start < 3
    assert sorted(life0.tolist()) == [1.0] * 783 + [5.0]
    # One loop in each square of four neighbouring pixels.
    assert life1.tolist() == pytest.approx([np.sqrt(2) - 1] * 27 * 27)


def test_rips_far_apart_points_stay_separate():
    from quarry.operators.topology import rips_lifetimes
    life0, life1 = rips_lifetimes(np.array([[0.0, 0.0], [10.0, 0.0]]), 5.0)
    assert life0.tolist() == [5.0, 5.0] and len(life1) == 0
    empty0, empty1 = rips_lifetimes(np.zeros((0, 2)), 5.0)
    assert len(empty0) == 0 and len(empty1) == 0
