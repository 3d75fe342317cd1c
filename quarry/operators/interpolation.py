"""Polynomial interpolation of gaps in many short series at once.

Input is a long table ``(keys..., x, value)`` where a null ``value`` marks
a point to fill. For every gap, the nearest ``before`` known points below
it and ``after`` above it (by ``x``) are the knots, and the unique
polynomial through them (Lagrange form, equal to Newton's divided
differences) is evaluated at the gap.

Knot lookup is an equi-join: known points are numbered 1..m per series,
each gap counts the known points before it, and only the candidate knot
numbers are joined. Windows run per series (keys), never globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGRANGE_AT = """
aggregate(sequence(0, size(_knots) - 1), CAST(0.0 AS DOUBLE), (acc, i) ->
  acc + _knots[i].y * aggregate(sequence(0, size(_knots) - 1), CAST(1.0 AS DOUBLE), (p, j) ->
    IF(i = j, p, p * ({t} - _knots[j].x) / (_knots[i].x - _knots[j].x))))
"""


def lagrange_value(target: str) -> F.Column:
    """Column expression: polynomial through array ``_knots`` of (x, y) at ``target``."""
    return F.expr(LAGRANGE_AT.format(t=target))


def fill_gaps(series: DataFrame, keys: list[str], x: str, value: str,
              before: int = 2, after: int = 2, min_knots: int = 2) -> DataFrame:
    """Interpolated value for every null ``value``; returns keys, x, value, knots."""
    w = Window.partitionBy(*keys).orderBy(x)
    known_before = F.coalesce(
        F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0))
        .over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    staged = series.select(*keys, x, value, known_before.alias("_before"))
    knots = (staged.filter(F.col(value).isNotNull())
             .select(*keys, F.col(x).cast("double").alias("_kx"),
                     F.col(value).cast("double").alias("_ky"),
                     F.row_number().over(w).alias("_k")))
    offsets = F.array(*[F.lit(o) for o in range(-before + 1, after + 1)])
    gaps = (staged.filter(F.col(value).isNull())
            .select(*keys, x, F.explode(F.transform(offsets, lambda o: F.col("_before") + o))
                    .alias("_k")))
    joined = gaps.join(knots, [*keys, "_k"])
    grouped = (joined.groupBy(*keys, x)
               .agg(F.array_sort(F.collect_list(F.struct(F.col("_kx").alias("x"),
                                                          F.col("_ky").alias("y"))))
                    .alias("_knots")))
    return (grouped.filter(F.size("_knots") >= min_knots)
            .select(*keys, x, lagrange_value(f"CAST(`{x}` AS DOUBLE)").alias(value),
                    F.size("_knots").alias("knots")))
