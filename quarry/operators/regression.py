"""Least-squares regression by distributed normal equations.

One aggregate pass sums the Gram matrix ``X'X`` and ``X'y`` (d(d+1)/2 + d
numbers, partial on the map side); the d-by-d system is solved on the
driver with NumPy. A second pass evaluates residual statistics with the
coefficients as literals. Polynomials are fitted in a centred and scaled
variable so that high powers stay well conditioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def gram_solve(df: DataFrame, features: list[Column], target: Column) -> np.ndarray:
    """Least-squares coefficients for ``target ~ features`` (features include any intercept)."""
    d = len(features)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(features[i] * features[j]).alias(f"g{i}_{j}"))
        aggs.append(F.sum(features[i] * target).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    gram = np.zeros((d, d))
    rhs = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
        rhs[i] = row[f"b{i}"] or 0.0
    coef, *_ = np.linalg.lstsq(gram, rhs, rcond=None)
    return coef


def linear_predictor(coef: np.ndarray, features: list[Column]) -> Column:
    expr = F.lit(0.0)
    for c, f in zip(coef, features):
        expr = expr + F.lit(float(c)) * f
    return expr


@dataclass
class LinearModel:
    """Coefficients by name; ``intercept`` is the constant term."""
    predictors: list[str]
    intercept: float
    slopes: list[float]

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, b in zip(self.predictors, self.slopes):
            expr = expr + F.lit(b) * _q(name).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.predictors, self.slopes))


def fit_linear(df: DataFrame, predictors: list[str], target: str) -> LinearModel:
    """Ordinary least squares with an intercept over rows where all columns are present."""
    used = df.na.drop(subset=[*predictors, target])
    feats = [F.lit(1.0)] + [_q(p).cast("double") for p in predictors]
    coef = gram_solve(used, feats, _q(target).cast("double"))
    return LinearModel(predictors, float(coef[0]), [float(c) for c in coef[1:]])


def residual_stats(df: DataFrame, actual: Column, predicted: Column,
                   by: list[str] | None = None, k: Column | int | None = None) -> DataFrame:
    """n, RSS, RMSE = sqrt(RSS/n), R^2 = 1 - RSS/TSS (own mean) and, with k, AIC."""
    by = by or []
    staged = df.select(*by, actual.cast("double").alias("_y"), predicted.alias("_p"))
    stats = staged.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum((F.col("_y") - F.col("_p")) ** 2).alias("rss"),
        F.var_pop("_y").alias("_var"))
    out = (stats.withColumn("rmse", F.sqrt(F.col("rss") / F.col("n")))
           .withColumn("r2", 1 - F.try_divide(F.col("rss"), F.col("_var") * F.col("n"))))
    if k is not None:
        kk = F.lit(k) if isinstance(k, int) else k
        out = out.withColumn("aic", F.col("n") * F.log(F.col("rss") / F.col("n")) + 2 * kk)
    return out.drop("_var")


@dataclass
class PolynomialModel:
    """Polynomial in ``z = (x - centre) / scale``; coefficients low degree first."""
    x: str
    centre: float
    scale: float
    coef: list[float]

    @property
    def degree(self) -> int:
        return len(self.coef) - 1

    def predict(self) -> Column:
        z = (_q(self.x).cast("double") - F.lit(self.centre)) / F.lit(self.scale)
        expr = F.lit(self.coef[-1])
        for c in reversed(self.coef[:-1]):
            expr = expr * z + F.lit(c)
        return expr


def fit_polynomial(df: DataFrame, x: str, target: str, degree: int) -> PolynomialModel:
    """Least-squares polynomial of ``target`` in ``x`` of the given degree."""
    used = df.na.drop(subset=[x, target])
    row = used.agg(F.avg(_q(x).cast("double")).alias("m"),
                   F.stddev_pop(_q(x).cast("double")).alias("s")).first()
    centre, scale = float(row["m"] or 0.0), float(row["s"] or 0.0) or 1.0
    z = (_q(x).cast("double") - F.lit(centre)) / F.lit(scale)
    feats = [F.pow(z, F.lit(p)) if p > 0 else F.lit(1.0) for p in range(degree + 1)]
    coef = gram_solve(used, feats, _q(target).cast("double"))
    return PolynomialModel(x, centre, scale, [float(c) for c in coef])


def simple_regressions(df: DataFrame, predictors: list[str], target: str) -> DataFrame:
    """Slope, intercept, R^2 and n of ``target`` on each predictor alone, in one pass."""
    y = _q(target).cast("double")
    aggs = []
    for i, p in enumerate(predictors):
        x = _q(p).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_slope(y, x).alias(f"s{i}"),
                 F.regr_intercept(y, x).alias(f"i{i}"), F.regr_r2(y, x).alias(f"r{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(p).alias("predictor"), F.col(f"n{i}").alias("n"),
                        F.col(f"s{i}").alias("slope"), F.col(f"i{i}").alias("intercept"),
                        F.col(f"r{i}").alias("r2"))
               for i, p in enumerate(predictors)]
    return wide.select(F.inline(F.array(*entries)))
