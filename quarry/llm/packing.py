"""Training sequences packed from whole documents.

Only lengths decide how items share sequences, so the packing is computed on a
histogram of lengths (at most one entry per token of capacity) and holds for any
number of documents. Items over a third of the capacity fit at most twice into a
sequence: each is matched with the largest partner that fits. Smaller items then
go to the tightest gap that holds them. Every document finds its place from its
length and its number among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import TEXTS_AT_ONCE, tokenizer_json, word_encoder
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

CAPACITY = 2048
END_ID = 0

# Equal lengths are numbered in blocks of about this many pieces.
BLOCK_PIECES = 20_000


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` items of each length, as rows of
    (length, first item, items, items per sequence, first sequence, offset)."""
    left = dict(counts)
    used = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    plan: list[tuple[int, ...]] = []
    sequences = 0

    def place(length: int, number: int, per: int, first: int, offset: int) -> None:
        plan.append((length, used[length], number, per, first, offset))
        used[length] += number
        left[length] -= number

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, number))

    large = sorted(n for n in counts if 3 * n > capacity)
    while large:
        a = large[-1]
        at = bisect_right(large, min(a, capacity - a)) - 1
        if at >= 0 and large[at] == a and left[a] == 1:
            at -= 1
        b = large[at] if at >= 0 else 0
        number = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        if a == b:
            place(a, 2 * number, 2, sequences, 0)
        else:
            place(a, number, 1, sequences, 0)
            if b:
                place(b, number, 1, sequences, a)
        leave(capacity - a - b, sequences, number)
        sequences += number
        large = [n for n in large if left[n]]
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = open_gaps[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            per = min(gap // length, left[length])
            taken = min(number, left[length] // per)
            place(length, taken * per, per, first, capacity - gap)
            leave(gap, first + taken, number - taken)
            leave(gap - per * length, first, taken)
    return np.array(sorted(plan), np.int64).reshape(-1, 6)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
    for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
        rows: list[tuple] = []
        for i, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[start:start + 4 * capacity]
                rows.append((i, piece, start // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
        row, piece, start, length, crc, ids = zip(*rows, strict=True) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(ids, pa.binary())],
            ["id", "piece", "start", "length", "ids_crc32", "ids"])
    # Spark keeps the worker process for later tasks, which need its memory.
    encoder.known.clear()


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = plan[:, 0] << 40 | plan[:, 1]
    for batch in batches:
        length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        row = plan[np.searchsorted(keys, length << 40 | number, "right") - 1]
        sequence, place = np.divmod(number - row[:, 1], row[:, 3])
        out = {c: batch.column(c) for c in batch.schema.names if c != "number"}
        out |= {"sequence_id": pa.array(row[:, 4] + sequence), "offset": pa.array(row[:, 5] + place * length)}
        yield pa.RecordBatch.from_pydict(out)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                   capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id, so a null or empty text is one
    token. Only longer documents are cut, every ``capacity`` tokens. One row per
    piece: id, piece, start, length, ids_crc32, sequence_id, offset, and the ids
    themselves (little-endian 32-bit) if ``keep_ids``. Repeated rows are packed
    as often as they occur.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    tokenizer = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = texts.mapInArrow(lambda b: _pieces(b, tokenizer.value, capacity, keep_ids), schema).checkpoint()
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))
    blocks = F.broadcast(spark.createDataFrame([(n, -(-c // BLOCK_PIECES)) for n, c in counts.items()], "length long, blocks long"))
    order = ["id", "piece", "ids_crc32"]
    pieces = pieces.join(blocks, "length").withColumn("block", F.pmod(F.xxhash64(*order), "blocks")).drop("blocks")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (pieces.groupBy("length", "block").agg(F.count("*").alias("held"))
              .select("length", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy(*order))
    numbered = (pieces.withColumn("within", within).join(starts, ["length", "block"])
                .withColumn("number", F.col("first") + F.col("within") - 1).select(*pieces.drop("block").columns, "number"))
    out = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    placed = numbered.mapInArrow(lambda b: _placed(b, plan.value), out)
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                         *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every text in ``documents`` lies in the packed sequences."""
    return pack_documents(load_table(spark, root, "documents"))
