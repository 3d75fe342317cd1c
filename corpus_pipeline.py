"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor wrote, so a run that was stopped goes on from
the last finished stage when it gets the same folder again. Ids name documents: a stage that drops an id drops its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_text
from quarry.llm.line_chunks import remove_repeated_chunks
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_documents
from quarry.session import state_dir
from quarry.sources.tables import load_table
from quarry.streaming.store import read_commits, write_commit


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``; null counts as an id."""
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def _with_text(found: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents in struct ``row`` with a new text and its length."""
    changed = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _with_ids(docs, judge_documents(docs).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go.

    ``whole_text`` keeps the text of each document that lost lines, so that near
    copies can still be told by it.
    """
    found = remove_repeated_chunks(docs).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    whole = F.struct("row.*", F.when(F.col("n_removed") > 0, F.col("row.text")).alias("whole_text"))
    return _with_text(found.withColumn("row", whole), "text", [*docs.columns, "whole_text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Documents that lost lines are compared with and without them: what is left of
    a near copy resembles nothing, and shared passages can hide a near copy.
    """
    whole = docs.where("whole_text is not null").select("doc_id", F.col("whole_text").alias("text"))
    groups = near_duplicate_groups(docs.select("doc_id", "text").unionByName(whole))
    first = groups.groupBy("doc_id").agg(F.min(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")).where("first")
    return _with_ids(docs.drop("whole_text"), first).dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark's passages."""
    return _with_text(find_benchmark_text(docs, load_table(spark, sf_dir, "benchmark")), "clean_text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over ``documents``, each written below ``folder``.

    Stages that an earlier run with the same ``folder`` finished are read, not run
    again; one that it left half written starts anew beside the old files. By
    default the folder is a new one of the shared state.
    """
    folder = folder or state_dir(spark, "corpus-pipeline")
    finished = {c["batch"]: c["kind"] for c in read_commits(spark, folder)}
    docs = load_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        key = f"{number}-{name.replace(' ', '-')}"
        if key not in finished:
            finished[key] = uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{key}/{finished[key]}")
            write_commit(spark, folder, key, None, None, kind=finished[key])
        docs = spark.read.parquet(f"{folder}/{key}/{finished[key]}")
    return docs
