"""Character-sequence operators: vocabulary, consecutive pairs, bigram model.

``split(text, '')`` cuts a string into code points, and ``length`` counts
code points, so positions agree with character offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def char_vocabulary(texts: DataFrame, text_col: str, separator: str | None = "\n") -> DataFrame:
    """``(char, id)``: sorted distinct characters numbered from 0.

    The vocabulary is bounded by the number of code points in use, so the
    final numbering runs over that small distinct set.
    """
    chars = texts.select(F.explode(F.split(F.col(text_col), "")).alias("char")) \
        .filter(F.col("char") != "")
    if separator is not None:
        chars = chars.unionByName(texts.sparkSession.range(1).select(F.lit(separator).alias("char")))
    distinct = chars.distinct()
    return distinct.withColumn("id", (F.row_number().over(Window.orderBy("char")) - 1).cast("int"))


def char_pairs(segments: DataFrame, text_col: str, start_col: str) -> DataFrame:
    """``(a, b, pos)``: consecutive characters of a corpus cut into ordered segments.

    ``pos`` is the corpus position of ``a``. Every segment but the last ends
    with the separator, so the pair that crosses into a segment is
    (separator, its first character) at ``start - 1``.
    """
    chars = F.split(F.col(text_col), "")
    n = F.length(F.col(text_col))
    within = F.when(n >= 2, F.arrays_zip(F.slice(chars, 1, n - 1).alias("a"),
                                         F.slice(chars, 2, n - 1).alias("b")))
    inner = (segments.select(start_col, F.posexplode(within).alias("i", "ab"))
             .select(F.col("ab.a").alias("a"), F.col("ab.b").alias("b"),
                     (F.col(start_col) + F.col("i")).alias("pos")))
    cross = (segments.filter((F.col(start_col) > 0) & (n >= 1))
             .select(F.lit("\n").alias("a"), F.element_at(chars, 1).alias("b"),
                     (F.col(start_col) - 1).alias("pos")))
    return inner.unionByName(cross)


def bigram_model(counts: DataFrame) -> DataFrame:
    """``(a, b, p)`` with ``p(b | a) = count(a, b) / count(a, *)`` from pair counts ``n``."""
    per_a = Window.partitionBy("a")
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n")) \
        .select("a", "b", (F.col("n") / F.sum("n").over(per_a)).alias("p"))
