"""Probability measures and the discriminant against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.discriminant import fit_discriminant


def area(score, positive):
    """Share of (positive, negative) pairs in the right order, ties half."""
    a, b = score[positive][:, None], score[~positive][None, :]
    return ((a > b) + 0.5 * (a == b)).mean()


def test_discriminant_equals_gaussian_posteriors(spark):
    draw = np.random.default_rng(2)
    label = draw.choice([0, 2, 5], 400, p=[0.5, 0.3, 0.2])
    x = draw.normal(size=(400, 3)) @ draw.normal(size=(3, 3)) + label[:, None]
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(label, x, strict=True))]
    table = spark.createDataFrame(rows, "id int, label int, x array<double>").repartition(3)
    scored = table.select("id", fit_discriminant(table, "x", "label", 3).probabilities("x", 6).alias("p")).orderBy("id").collect()
    within = sum((x[label == c] - x[label == c].mean(0)).T @ (x[label == c] - x[label == c].mean(0)) for c in (0, 2, 5)) / 397
    density = np.zeros((400, 6))
    for c in (0, 2, 5):
        away = x - x[label == c].mean(0)
        density[:, c] = (label == c).mean() * np.exp(-0.5 * (away @ np.linalg.inv(within) * away).sum(1))
    assert np.allclose([r.p for r in scored], density / density.sum(1, keepdims=True))
