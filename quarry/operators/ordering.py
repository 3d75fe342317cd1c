"""Positions, ranks, splits and samples without a single global partition.

Spark has no row index. A window ordered over a whole table (or over a
class of a two-class label) runs in one task, so these operators cut the
order into buckets first: rows are numbered inside each bucket in
parallel, and a tiny table of bucket sizes turns local numbers into
global ones.

Random choices use a seeded hash of the row id, so they do not depend on
partitioning, reruns or the number of executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32

# Buckets hold about this many rows (at least MIN_BUCKETS buckets), so each
# bucket's sort stays task-sized as the input grows.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64


def bucket_count(df: DataFrame, buckets: int | None = None) -> int:
    """``buckets`` if given, else enough buckets for about ``ROWS_PER_BUCKET`` rows each."""
    if buckets is not None:
        return buckets
    return max(MIN_BUCKETS, -(-df.count() // ROWS_PER_BUCKET))


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Uniform non-negative 32-bit number from md5 of ``seed:col1:col2...``."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                              else c.cast("string"), F.lit("\u0000"))
                                  for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _with_offsets(numbered: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Add the global offset of each (keys, bucket) from the bucket sizes."""
    sizes = numbered.groupBy(*keys, bucket).agg(F.count("*").alias("_bucket_rows"))
    w = (Window.partitionBy(*keys).orderBy(bucket)
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, bucket,
                           F.coalesce(F.sum("_bucket_rows").over(w), F.lit(0)).alias("_offset"))
    # One row per (keys, bucket). Spark broadcasts it when its measured size
    # is under the broadcast threshold, and shuffles otherwise.
    return numbered.join(offsets, [*keys, bucket])


def hash_positions(df: DataFrame, id_col: str, seed: int, keys: list[str] | None = None,
                   buckets: int | None = None, name: str = "position") -> DataFrame:
    """1-based position of each row in a seeded random order within ``keys``.

    Rows are bucketed by hash range, numbered inside each (keys, bucket) by
    (hash, id), and shifted by the sizes of earlier buckets. The result is a
    permutation 1..n per key group, the same on every run.
    """
    keys = keys or []
    buckets = bucket_count(df, buckets)
    h = seeded_hash(seed, id_col)
    width = -(-HASH_RANGE // buckets)
    staged = (df.withColumn("_h", h)
              .withColumn("_bucket", (F.col("_h") / F.lit(width)).cast("int")))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_h", id_col)
    local = staged.withColumn("_local", F.row_number().over(w))
    out = _with_offsets(local, keys, "_bucket")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_h", "_bucket", "_local", "_offset"))


def _range_buckets(df: DataFrame, first: str, buckets: int, accuracy: int) -> DataFrame:
    """Add ``_bucket``: the range bucket of ``first`` between approximate quantiles.

    The cut list is model-sized (``buckets`` numbers) and travels as a literal;
    the bucket is the number of distinct cut points strictly below the value.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(first, probs, accuracy)).first()[0] or []
    cut_array = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array()
    return df.withColumn(
        "_bucket", F.when(F.col(first).isNull(), F.lit(-1)).otherwise(
            F.size(F.filter(cut_array, lambda c: c < F.col(first)))))


def running_total(df: DataFrame, order_by: list[str], value: Column, name: str,
                  buckets: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Inclusive running sum of ``value`` in the order of ``order_by`` (ascending).

    The first sort column is cut into range buckets at approximate
    quantiles, so every bucket sorts in its own task; ties on the first
    column always share a bucket, so the result is exact. A value that
    holds a large share of rows makes a large bucket, not a wrong answer.
    """
    staged = _range_buckets(df, order_by[0], bucket_count(df, buckets), accuracy) \
        .withColumn("_v", value)
    w = (Window.partitionBy("_bucket").orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, 0))
    local = staged.withColumn("_local", F.sum("_v").over(w))
    totals = staged.groupBy("_bucket").agg(F.sum("_v").alias("_bucket_total"))
    before = (Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_total").over(before),
                                                  F.lit(0)).alias("_offset"))
    out = local.join(offsets, "_bucket")
    return (out.withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset", "_v"))


def keyed_running_totals(df: DataFrame, keys: list[str], order_by: str, values: list[str],
                         buckets: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over the key's rows with a smaller ``order_by``.

    ``order_by`` is unique within a key. Each key is cut into range buckets that
    sort in parallel, so one large key does not sort in one task.
    """
    staged = _range_buckets(df, order_by, bucket_count(df, buckets), accuracy)
    before = [Window.unboundedPreceding, -1]
    sums = staged.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*before)
    offsets = sums.select(*keys, "_bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_offset") for v in values])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_by).rowsBetween(*before)
    local = staged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_{v}_local") for v in values])
    return local.join(offsets, [*keys, "_bucket"]).select(
        *df.columns, *[(F.col(f"_{v}_offset") + F.col(f"_{v}_local")).alias(f"{v}_before") for v in values])


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number",
                buckets: int | None = None, accuracy: int = 10000) -> DataFrame:
    """1-based position of each row in the order of ``order_by`` (ascending).

    Rows are numbered inside range buckets of the first sort column in
    parallel, then shifted by the sizes of earlier buckets; see
    :func:`running_total`.
    """
    staged = _range_buckets(df, order_by[0], bucket_count(df, buckets), accuracy)
    w = Window.partitionBy("_bucket").orderBy(*order_by)
    local = staged.withColumn("_local", F.row_number().over(w))
    out = _with_offsets(local, [], "_bucket")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float,
                     seed: int, split_col: str = "split") -> DataFrame:
    """Exactly ``ceil(test_fraction * n_c)`` rows of each class go to test."""
    ranked = hash_positions(df, id_col, seed, keys=[label], name="_pos")
    sizes = df.groupBy(label).agg(F.count("*").alias("_n"))
    return (ranked.join(sizes, [label], "left")
            .withColumn(split_col, F.when(
                F.col("_pos") <= F.ceil(F.col("_n") * F.lit(test_fraction)), "test")
                .otherwise("train"))
            .drop("_pos", "_n"))


def stratified_folds(df: DataFrame, id_col: str, label: str, folds: int, seed: int,
                     fold_col: str = "fold") -> DataFrame:
    """Fold 0..folds-1 per row, dealing each class's random order round robin."""
    ranked = hash_positions(df, id_col, seed, keys=[label], name="_pos")
    return ranked.withColumn(fold_col, ((F.col("_pos") - 1) % folds).cast("int")).drop("_pos")


def ordered_split(df: DataFrame, order_by: list[str], train_fraction: float,
                  split_col: str = "split") -> DataFrame:
    """The first ``ceil(train_fraction * n)`` rows in sort order train, the rest test."""
    numbered = number_rows(df, order_by, name="_rn")
    n_train = ceil_count(df.count(), train_fraction)
    return (numbered.withColumn(split_col, F.when(F.col("_rn") <= n_train, "train")
                                .otherwise("test"))
            .drop("_rn"))


def sample_rows(df: DataFrame, n: int, seed: int, *hash_cols: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen by the smallest seeded hashes.

    ``orderBy().limit()`` runs as a per-partition top-n plus a merge of at
    most ``n`` rows per partition, so memory is bounded by ``n``.
    """
    cols = list(hash_cols) or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h")


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each key group by ``order`` (row_number)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def ceil_count(n: int, fraction: float) -> int:
    return int(math.ceil(n * fraction))


def latest_per_key(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order``, then by every column.

    ``order`` entries are ascending expressions (wrap a column in a struct
    or negate it to change direction). The maximum of a struct is taken by
    a hash aggregate, so the reduction is partial on the map side and a hot
    key costs one row per map task before the shuffle.
    """
    others = [c for c in rows.columns if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    best = rows.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*rows.columns)
