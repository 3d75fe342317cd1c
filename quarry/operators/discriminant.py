"""Linear discriminant analysis from distributed sums.

Every task adds up counts, feature sums and products of its rows; Spark adds
the tasks' sums entry by entry. Only class means and one pooled covariance
(features x features) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Discriminant:
    """Linear scores per class; their softmax is the probability of the class."""
    classes: list[int]
    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, features: Column | str, n_classes: int) -> Column:
        """Probabilities of classes 0..n_classes-1; classes without training rows get 0."""
        classes, weights, offsets = self.classes, self.weights, self.offsets

        @F.pandas_udf("array<double>")
        def score(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            linear = np.stack(x.to_numpy()) @ weights + offsets
            linear = np.exp(linear - linear.max(axis=1, keepdims=True))
            out = np.zeros((len(x), n_classes))
            out[:, classes] = linear / linear.sum(axis=1, keepdims=True)
            return pd.Series(list(out))

        return score(F.col(features) if isinstance(features, str) else features)


def class_sums(df: DataFrame, features: str, label: str, d: int) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Per class the count and feature sums, and the sums of all feature products."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        products = np.zeros((d, d))
        for batch in batches:
            if len(batch) == 0:
                continue
            x, y = np.stack(batch["x"].to_numpy()), batch["y"].to_numpy()
            products += x.T @ x
            for c in np.unique(y):
                own = x[y == c]
                sums[int(c)] = sums.get(int(c), 0) + np.append(len(own), own.sum(axis=0))
        for c, total in [*sums.items(), (-1, products.ravel())]:
            yield pd.DataFrame({"y": c, "at": np.arange(len(total)), "total": total})

    rows = df.select(F.col(features).alias("x"), F.col(label).cast("int").alias("y"))
    totals = (rows.mapInPandas(partial, "y int, at int, total double")
              .groupBy("y", "at").agg(F.sum("total").alias("total")).toPandas().sort_values("at"))
    by_class = {int(c): own["total"].to_numpy() for c, own in totals.groupby("y")}
    return by_class, by_class.pop(-1).reshape(d, d)


def fit_discriminant(df: DataFrame, features: str, label: str, d: int) -> Discriminant:
    """Discriminant of non-negative integer classes over an array column of ``d`` features."""
    sums, products = class_sums(df, features, label, d)
    classes = sorted(sums)
    counts = np.array([sums[c][0] for c in classes])
    means = np.array([sums[c][1:] / sums[c][0] for c in classes])
    within = products - (means * counts[:, None]).T @ means
    inverse = np.linalg.pinv(within / max(1.0, counts.sum() - len(classes)), hermitian=True)
    weights = inverse @ means.T
    return Discriminant(classes, weights, np.log(counts / counts.sum()) - 0.5 * (means.T * weights).sum(axis=0))
