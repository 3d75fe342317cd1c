"""Advertising-spend jobs over ``ad_spend``: describe, correlate, regress.

Sales are modelled on TV, radio and newspaper spend: each channel alone,
all three together with residuals, and polynomials in TV compared on an
ordered hold-out that measures extrapolation to the highest spends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_split
from quarry.operators.regression import (
    PolynomialModel, fit_linear, fit_polynomial, residual_stats, simple_regressions)
from quarry.operators.stats import correlation_matrix, describe
from quarry.sources.tables import load_table

TABLE = "ad_spend"
CHANNELS = ["tv", "radio", "newspaper"]
MEASURES = [*CHANNELS, "sales"]
DEGREES = (1, 2, 3)
TRAIN_FRACTION = 0.8


def ad_spend_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure."""
    return describe(load_table(spark, root, TABLE), MEASURES)


def ad_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures."""
    return correlation_matrix(load_table(spark, root, TABLE), MEASURES)


def _used(spark: SparkSession, root: str) -> DataFrame:
    """Markets with every channel and sales present."""
    return load_table(spark, root, TABLE).na.drop(subset=[*CHANNELS, "sales"])


def ad_simple_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Sales on each channel alone, over markets with both present: n, slope, intercept and R^2."""
    return simple_regressions(load_table(spark, root, TABLE), CHANNELS, "sales")


def ad_multiple_regression(spark: SparkSession, root: str) -> DataFrame:
    """Sales on all three channels: coefficients with RSS, RMSE and R^2."""
    used = _used(spark, root)
    model = fit_linear(used, CHANNELS, "sales")
    stats = residual_stats(used, F.col("sales"), model.predict())
    terms = F.array(*[F.struct(F.lit(name).alias("term"), F.lit(value).alias("estimate"))
                      for name, value in model.terms()])
    return stats.select(F.inline(terms), "rss", "rmse", "r2")


def ad_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per-market prediction and residual of the three-channel model."""
    used = _used(spark, root)
    model = fit_linear(used, CHANNELS, "sales")
    return (used.select("market_id", model.predict().alias("predicted"), "sales")
            .select("market_id", "predicted",
                    (F.col("sales") - F.col("predicted")).alias("residual")))


def fitted_curves(spark: SparkSession, root: str, x: str, target: str, degrees: tuple[int, ...],
                  train_fraction: float) -> tuple[DataFrame, list[PolynomialModel]]:
    """Markets with both columns, split in the order of ``x`` and ``market_id``, and the polynomials of the first part."""
    used = load_table(spark, root, TABLE).na.drop(subset=[x, target])
    split = ordered_split(used, [x, "market_id"], train_fraction).persist()
    train = split.filter(F.col("split") == "train")
    return split, [fit_polynomial(train, x, target, degree) for degree in degrees]


def compare_curve_fits(spark: SparkSession, root: str, x: str = "tv", target: str = "sales",
                       degrees: tuple[int, ...] = DEGREES,
                       train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Polynomial fits of sales in TV compared on train and ordered test rows.

    Rows sorted by ``x`` then ``market_id``; the first ``ceil(0.8 n)`` train.
    Statistics use each split's own mean; AIC uses k = degree + 1.
    """
    split, models = fitted_curves(spark, root, x, target, degrees, train_fraction)
    frames = []
    for model in models:
        stats = residual_stats(split, F.col(target), model.predict(), by=["split"],
                               k=model.degree + 1)
        frames.append(stats.select(F.lit(model.degree).alias("degree"), "split", "n", "rss",
                                   "rmse", "r2", "aic"))
    return reduce(DataFrame.unionByName, frames)


def ad_fitted_curves(spark: SparkSession, root: str, points: int = 100, margin: float = 5.0) -> DataFrame:
    """Sales that each polynomial of :func:`compare_curve_fits` predicts on an even grid of TV spend.

    The grid reaches ``margin`` beyond the smallest and largest spend.
    """
    split, models = fitted_curves(spark, root, "tv", "sales", DEGREES, TRAIN_FRACTION)
    low, high = split.agg(F.min("tv"), F.max("tv")).first()
    if low is None:
        return spark.createDataFrame([], "degree int, point int, tv double, sales double")
    step = (high - low + 2 * margin) / (points - 1)
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"),
                                             (F.lit(low - margin) + (F.col("id") - 1) * F.lit(step)).alias("tv"))
    return reduce(DataFrame.unionByName, [
        grid.select(F.lit(m.degree).alias("degree"), "point", "tv", m.predict().alias("sales")) for m in models])
