"""Token sequences written in their training order.

A keyed Feistel network permutes the numbers of all sequences, so each sequence
knows its place in a random order without any sort key or table of the order:
numbers outside the range walk on through the permutation until they land inside.
Ranges of places become shard files of fixed-size records, which a trainer reads
front to back and can resume at any record.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.streams import key_runs
from quarry.llm.tokens import TEXTS_AT_ONCE, tokenizer_json, word_encoder
from quarry.llm.words import mixed
from quarry.session import state_dir
from quarry.sources.tables import load_table

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
END_ID = 0
ROUNDS = 6


def training_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Place of each sequence number below ``total`` in the order that ``key`` selects."""
    half = max(1, ((total - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) ^ np.uint64(key))

    def permuted(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            left, right = right, left ^ (mixed(right ^ k) & mask)
        return left << np.uint64(half) | right

    slots = permuted(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(slots >= total)):
        slots[outside] = permuted(slots[outside])
    return slots.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer: str, tokens: int) -> Iterator[pa.RecordBatch]:
    """The task's documents end to end, cut into equal sequences; the last is filled up with end ids."""
    encoder, end = word_encoder(tokenizer, "<u2"), np.array([END_ID], "<u2").tobytes()
    size, task, number, rest = 2 * tokens, TaskContext.get().partitionId(), 0, b""

    def rows(data: bytes) -> pa.RecordBatch:
        nonlocal number
        cut = [data[i:i + size] for i in range(0, len(data), size)]
        number += len(cut)
        return pa.RecordBatch.from_arrays(
            [pa.array([task] * len(cut), pa.int32()), pa.array(range(number - len(cut), number), pa.int64()),
             pa.array(cut, pa.binary())], ["task", "number", "ids"])

    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = batch.column(0).slice(i, TEXTS_AT_ONCE).to_pylist()
            data = rest + b"".join(ids + end for ids in encoder.encode(texts))
            whole = len(data) // size * size
            rest = data[whole:]
            if whole:
                yield rows(data[:whole])
    if rest:
        yield rows(rest + end * ((size - len(rest)) // 2))


def _slotted(batches: Iterator[pa.RecordBatch], total: int, key: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = training_slots(batch.column("number").to_numpy(), total, key)
        yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("ids")], ["slot", "ids"])


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
    for shard, rows in key_runs(batches, "shard"):
        records = rows.column("ids").to_pylist()
        name = f"{path}/shard-{shard:08d}.bin"
        # A task that runs twice writes the same bytes; a reader never sees half a file.
        with store.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
            for record in records:
                out.write(record)
        store.move(part, name)
        slots = rows.column("slot").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(np.full(len(slots), shard)), pa.array((slots - slots[0]) * len(records[0])),
             pa.array([zlib.crc32(r) for r in records], pa.int64())], ["slot", "shard", "byte_offset", "ids_crc32"])


def write_token_shards(docs: DataFrame, folder: str, text_col: str = "text", tokenizer_path: str | None = None,
                       tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = 1) -> DataFrame:
    """Write all texts as shuffled token sequences to ``folder``; one row per sequence written.

    Each document ends with an end id (null and empty texts are just that).
    Sequence ``slot`` lies in file ``shard-<slot // shard_sequences>.bin`` at
    ``byte_offset``, as ``tokens`` little-endian 16-bit ids. ``folder`` is a
    store that all executors reach. Work tables lie in ``folder/staged``.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
    store.create_dir(path, recursive=True)
    staged = f"{folder}/staged"
    (docs.select(F.col(text_col).alias("text"))
     .mapInArrow(lambda b: _sequences(b, tokenizer.value, tokens), "task int, number long, ids binary")
     .write.option("compression", "zstd").parquet(staged))
    sequences = spark.read.parquet(staged)
    # One row per task.
    counts = sorted(map(tuple, sequences.groupBy("task").count().collect()))
    firsts, total = [], 0
    for task, count in counts:
        firsts.append((task, total))
        total += count
    first = F.broadcast(spark.createDataFrame(firsts, "task int, first long"))
    shards = max(1, -(-total // shard_sequences))
    return (sequences.join(first, "task").select((F.col("number") + F.col("first")).alias("number"), "ids")
            .mapInArrow(lambda b: _slotted(b, total, key), "slot long, ids binary")
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
            .repartitionByRange(shards, "shard").sortWithinPartitions("slot")
            .mapInArrow(lambda b: _write_shards(b, folder), "slot long, shard long, byte_offset long, ids_crc32 long"))


def document_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write ``documents`` as token shards to a new folder of the shared state and list the sequences."""
    return write_token_shards(load_table(spark, root, "documents"), state_dir(spark, "token-shards"))
