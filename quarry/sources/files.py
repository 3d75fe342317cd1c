"""File readers and writers: headed CSV, headerless pixel rows, whole text
files, appended delivery batches and narrow keyed extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Read headed CSV files; pass a schema, or ``infer=True`` to sample types."""
    reader = spark.read.option("header", True).option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def scan_pixel_csv(spark: SparkSession, paths: str | list[str], labelled: bool,
                   width: int = 28, height: int = 28) -> DataFrame:
    """Headerless rows of ``[label,] p1..pN`` as ``label int``, ``pixels array<int>``.

    Each line is split once into an array instead of planning N columns.
    """
    n = width * height
    values = F.split(F.trim(F.col("value")), ",")
    parts = F.transform(values, lambda v: F.trim(v).try_cast("int"))
    lines = spark.read.text(paths).filter(F.trim(F.col("value")) != "")
    if labelled:
        return lines.select(F.element_at(parts, 1).alias("label"),
                            F.slice(parts, 2, n).alias("pixels"))
    return lines.select(F.lit(None).cast("int").alias("label"), F.slice(parts, 1, n).alias("pixels"))


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file: ``path`` and its whole UTF-8 ``text``."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("text")))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append tables by column name; a column missing from a batch is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_table(df: DataFrame, path: str, fmt: str = "csv",
                partition_by: list[str] | None = None) -> None:
    """Write a table (headed CSV or Parquet) to ``path``, which must not exist yet."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_projections(df: DataFrame, key: str, groups: dict[str, list[str]], root: str,
                      fmt: str = "parquet") -> None:
    """Write one narrow extract per group, each keyed by ``key``.

    Callers persist ``df`` first so the extracts share one computation.
    """
    for name, cols in groups.items():
        write_table(df.select(key, *cols), f"{root.rstrip('/')}/{name}", fmt)
