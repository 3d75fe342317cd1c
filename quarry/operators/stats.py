"""Descriptive statistics: profiles, describe, box statistics, quantiles,
correlation matrices, missing-value patterns and value counts.

All are aggregates with a partial (map-side) phase. Exact interpolated
quantiles use Spark's ``percentile``, whose buffer is a value-to-count map:
memory follows the number of distinct values in a group, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.parsing import is_blank


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, row count, present, missing and distinct non-null values per column."""
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(_q(c)).alias(f"_p{i}"), F.count_distinct(_q(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_p{i}").alias("present"),
                        (F.col("_rows") - F.col(f"_p{i}")).alias("missing"),
                        F.col(f"_d{i}").alias("distinct_values"))
               for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*entries)))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("std"),
                        F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
                        F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
                        F.col(f"max{i}").alias("max"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts.

    Two aggregates: quartiles per group, then (after joining them back on
    the group keys) whisker extremes and outlier counts.
    """
    x = _q(value).cast("double")
    quart = (df.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
        .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    joined = df.select(*keys, x.alias("_x")).join(quart, keys)
    inside = (F.col("_x") >= lo) & (F.col("_x") <= hi)
    fences = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_x"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"))
    return (quart.join(fences, keys)
            .select(*keys, "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"))


def lower_quantiles(df: DataFrame, value: str, probs: list[float],
                    keys: list[str] | None = None) -> DataFrame:
    """Exact "lower" quantiles: the sorted value at index ``floor((n-1) p)``.

    Values are first counted per (keys, value), so the running count runs
    over distinct values only; the quantile is the smallest value whose
    running count passes the index. Returns keys plus ``q0, q1, ...``.
    """
    keys = keys or []
    counts = (df.filter(_q(value).isNotNull()).groupBy(*keys, _q(value).alias("_v"))
              .agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    run = (counts.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    aggs = [F.min(F.when(F.col("_cum") > F.floor((F.col("_n") - 1) * F.lit(p)), F.col("_v")))
            .alias(f"q{i}") for i, p in enumerate(probs)]
    return run.groupBy(*keys).agg(*aggs)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; null for a constant column."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs of ``cols`` with their pairwise-complete Pearson correlation."""
    aggs, entries = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(pearson(_q(a).cast("double"), _q(b).cast("double")).alias(f"r{i}_{j}"))
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"r{min(i, j)}_{max(i, j)}"
            value = F.lit(1.0) if i == j else F.col(name)
            entries.append(F.struct(F.lit(a).alias("col1"), F.lit(b).alias("col2"),
                                    value.cast("double").alias("correlation")))
    return wide.select(F.inline(F.array(*entries)))


def missing_patterns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct sets of missing columns (null, or blank text), with counts and shares."""
    cols = cols or df.columns
    flags = []
    for c in cols:
        missing = is_blank(_q(c)) if isinstance(df.schema[c].dataType, StringType) \
            else _q(c).isNull()
        flags.append(F.when(missing, F.lit(c)))
    patterns = (df.select(F.concat_ws("|", *flags).alias("pattern"))
                .groupBy("pattern").agg(F.count("*").alias("n")))
    return patterns.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column (values as text)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count("*").alias("n")))


def sparse_columns(df: DataFrame, max_missing_share: float = 0.9) -> list[str]:
    """Names of columns whose share of nulls exceeds ``max_missing_share``."""
    row = df.agg(F.count("*").alias("_rows"),
                 *[F.count(_q(c)).alias(f"_p{i}") for i, c in enumerate(df.columns)]).first()
    rows = row["_rows"] or 0
    if rows == 0:
        return []
    return [c for i, c in enumerate(df.columns)
            if (rows - row[f"_p{i}"]) / rows > max_missing_share]


def class_histograms(df: DataFrame, columns: list[str], label: str, bins: int = 10) -> DataFrame:
    """Joint counts of ``bins`` equal-width bins for each class and pair of columns, a column with itself included.

    Bins cut each column's range over all rows; a null leaves the row out of
    that column's pairs. All pairs are counted in one aggregate. Columns:
    label, x, y, x_bin, y_bin, n.
    """
    limits = df.agg(*[F.min(c) for c in columns], *[F.max(c) for c in columns]).first()
    cut = {}
    for i, c in enumerate(columns):
        low, high = limits[i], limits[len(columns) + i]
        if low is None or low == high:
            cut[c] = F.when(F.col(c).isNotNull(), 1)
        else:
            place = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(low)) / F.lit(high - low)) + 1
            cut[c] = F.when(F.col(c).isNotNull(), F.least(place, F.lit(bins)))
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), cut[x].cast("int").alias("x_bin"), cut[y].cast("int").alias("y_bin"))
             for i, x in enumerate(columns) for y in columns[i:]]
    return (df.select(label, F.inline(F.array(*pairs))).where("x_bin is not null and y_bin is not null")
            .groupBy(label, "x", "y", "x_bin", "y_bin").agg(F.count("*").alias("n")))
