"""Readers for the Parquet tables that the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The scan is lazy, so later projections and filters reach the Parquet
    reader as ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(table_path(root, name))
