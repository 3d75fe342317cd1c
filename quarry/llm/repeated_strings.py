"""Long strings of bytes that occur again, removed from all but their first place.

Every window of ``length`` bytes has an anchor: its short substring with the least
hash. Neighbouring windows with one anchor form a segment, and equal windows have
equal anchors, so only segments with equal anchors can repeat each other. Copies of
a whole segment are found by hash. The other segments that share an anchor are laid
under each other, anchor below anchor, and sorted column by column from the right:
each round puts one symbol in front of every segment and updates their order (the
positional Burrows-Wheeler transform) and the prefixes that neighbours have in
common. Shuffled, sorted partitions take the place of a suffix array's external files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import BASE, INVERSE, SLICE_BYTES, mixed, powers, text_bytes
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

LENGTH = 100
ANCHOR_BYTES = 32
# Segments that are sorted together; those of one anchor are never parted.
BLOCK = 1 << 15

SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))
PLACE = np.uint64((1 << 31) - 1)


def segments(data: np.ndarray, firsts: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with one anchor, in texts that start at ``firsts`` in ``data``.

    Each has its text's number (row), first byte in that text (start), number
    of windows, anchor's distance from the start, anchor hash (key) and the
    hash of all its bytes (content).
    """
    width = length - ANCHOR_BYTES + 1
    for low in range(0, len(data) - length + 1, SLICE_BYTES):
        count = min(SLICE_BYTES, len(data) - length + 1 - low)
        part = data[low:low + count + length - 1]
        inverse = powers(INVERSE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(SYMBOLS[part] * powers(BASE, len(part)), out=sums[1:])
        hashes = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[:len(part) - ANCHOR_BYTES + 1])
        # The place in the low bits makes the leftmost of equal hashes the least.
        least, span = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        anchor = (np.minimum(least[:count], least[width - span:][:count]) & PLACE).astype(np.int64)
        # Windows that a text's end cuts belong to no segment.
        ends = firsts[(firsts > low) & (firsts < low + len(part))] - low
        crossed = np.zeros(len(part) + 1, np.int32)
        np.add.at(crossed, np.maximum(ends - length + 1, 0), 1)
        np.add.at(crossed, ends, -1)
        whole = np.cumsum(crossed)[:count] == 0
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [count]])
        begin, end = begin[whole[begin]], end[whole[begin]]
        row = np.searchsorted(firsts, low + begin, "right") - 1
        content = mixed((sums[end - 1 + length] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        yield {"row": row, "start": low + begin - firsts[row], "windows": end - begin, "anchor": anchor[begin] - begin,
               "key": hashes[anchor[begin]].view(np.int64), "content": content.view(np.int64)}


def repeated_windows(texts: pa.Array, anchor: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each segment and column, whether the window that starts there stands in an earlier segment.

    Column ``length - ANCHOR_BYTES`` holds each segment's anchor.
    """
    width = length - ANCHOR_BYTES + 1
    count = len(texts)
    sizes = windows + length - 1
    left = width - 1 - anchor
    table = np.zeros((count, width + length - 1), np.uint8)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    places = np.arange(count) * table.shape[1] + left - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    table.reshape(-1)[np.repeat(places, sizes) + np.arange(len(data))] = data
    columns = np.ascontiguousarray(table.T)
    found = np.zeros((count, width), bool)
    order = np.arange(count)
    # common[i]: length of the prefix that the segments at i - 1 and i of the order share, up to ``length``.
    common = np.zeros(count + 1, np.int16)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        shared = common[moved]
        apart = np.flatnonzero(moved[1:] != moved[:-1] + 1) + 1
        if len(apart):
            ranges = np.stack([moved[apart - 1] + 1, moved[apart] + 1], 1).reshape(-1)
            shared[apart] = np.minimum.reduceat(common, ranges)[::2]
        symbols = symbols[moved]
        shared = np.minimum(shared + 1, length)
        shared[0] = 0
        shared[1:][symbols[1:] != symbols[:-1]] = 0
        common[:count] = shared
        order = order[moved]
        if column < width and (shared == length).any():
            new = shared < length
            own = (left[order] <= column) & (column < left[order] + windows[order])
            first = np.minimum.reduceat(np.where(own, order, count), np.flatnonzero(new))
            found[order, column] = own & (order != first[np.cumsum(new) - 1])
    return found


def packed_shapes(windows: np.ndarray, anchor: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """Three small columns of the segments as one, which takes less room in a shuffle."""
    return windows.astype(np.int64) << 32 | anchor.astype(np.int64) << 1 | copy


def unpacked_shapes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with windows, anchor and copy in place of ``shape``."""
    shape = batch.column("shape").to_numpy()
    columns = {n: batch.column(n) for n in batch.schema.names if n != "shape"}
    return pa.RecordBatch.from_pydict(columns | {"windows": pa.array(shape >> 32, pa.int32()),
                                                 "anchor": pa.array(shape >> 1 & 0x7FFFFFFF, pa.int32()), "copy": pa.array(shape & 1 == 1)})


def _segment_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All segments; their ``shape`` marks as copies those that stand earlier in the same batch.

    Such copies need no search. They get keys of their own, so a segment that
    very many documents share does not meet itself in one task.
    """
    for batch in batches:
        data, firsts = text_bytes(batch.column("text"))
        found = list(segments(data, firsts, length))
        if not found:
            continue
        row, start, windows, anchor, key, content = (
            np.concatenate([f[n] for f in found]) for n in ("row", "start", "windows", "anchor", "key", "content"))
        order = pc.sort_indices(batch.select(["id", "doc"]), [("id", "ascending"), ("doc", "ascending")],
                                null_placement="at_start").to_numpy()
        docs = batch.column("doc").to_numpy()[order]
        rank = np.empty(len(docs), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(docs[1:] != docs[:-1])])
        place = rank[row] << 32 | start
        by = np.lexsort((place, content, key))
        place, same = place[by], np.stack([key, content])[:, by]
        new = np.concatenate([[True], (same[:, 1:] != same[:, :-1]).any(0)])
        copy = np.empty(len(by), bool)
        copy[by] = place != place[np.flatnonzero(new)][np.cumsum(new) - 1]
        key = np.where(copy, mixed((content + by).view(np.uint64)).view(np.int64), key)
        row = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(row), batch.column("doc").take(row), pa.array(start, pa.int32()),
             pa.array(packed_shapes(windows, anchor, copy)), pa.array(key), pa.array(content)],
            ["id", "doc", "start", "shape", "key", "content"])


def _shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies of segments (``copy``), and first copies whose anchor other segments have too."""
    held, company, last = None, False, None
    names = ["id", "doc", "start", "windows", "anchor", "key"]

    def rows(batch, copy):
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.full(batch.num_rows, copy))],
                                          [*names, "copy"])

    for batch in map(unpacked_shapes, batches):
        yield rows(batch.filter(batch.column("copy")), True)
        batch = batch.filter(pc.invert(batch.column("copy")))
        if not batch.num_rows:
            continue
        key, content, doc, start = (batch.column(n).to_numpy() for n in ("key", "content", "doc", "start"))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
        new[0] = last is None or (key[0], content[0]) != last[:2]
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first_doc, first_start = doc[first], start[first]
        if not new[0]:
            first_doc[first < 0], first_start[first < 0] = last[2:]
        # A row of the table that occurs twice is one document, no copy of itself.
        yield rows(batch.filter(pa.array(~new & ((doc != first_doc) | (start != first_start)))), True)
        last = key[-1], content[-1], first_doc[-1], first_start[-1]
        if not new.any():
            continue
        heads = batch.filter(pa.array(new))
        if held is not None:
            heads = pa.Table.from_batches([held, heads]).combine_chunks().to_batches()[0]
        key = heads.column("key").to_numpy()
        same = key[1:] == key[:-1]
        shared = np.concatenate([[company], same]) | np.concatenate([same, [False]])
        held, company = heads.slice(len(key) - 1), bool(same[-1]) if len(same) else company
        yield rows(heads.slice(0, len(key) - 1).filter(pa.array(shared[:-1])), False)
    if held is not None and company:
        yield rows(held, False)


def _cut_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text = (batch.column("text")[i].as_py() or "").encode()
            wanted = batch.column("wanted")[i].values
            start, windows = wanted.field("start").to_numpy(), wanted.field("windows").to_numpy()
            cut = [text[a:a + n + length - 1] for a, n in zip(start.tolist(), windows.tolist(), strict=True)]
            same = pa.array(np.full(len(cut), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(same), batch.column("doc").take(same), wanted.field("start"),
                 wanted.field("windows"), wanted.field("anchor"), wanted.field("key"), pa.array(cut, pa.binary())],
                ["id", "doc", "start", "windows", "anchor", "key", "bytes"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in blocks of about BLOCK that part no key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
        if held and held[-1].column("key")[-1].as_py() != key[0]:
            cuts = np.concatenate([[0], cuts])
        begin = 0
        for cut in cuts:
            if count + cut - begin >= BLOCK:
                yield pa.Table.from_batches([*held, batch.slice(begin, cut - begin)])
                held, count, begin = [], 0, int(cut)
        held.append(batch.slice(begin))
        count += batch.num_rows - begin
    if held:
        yield pa.Table.from_batches(held)


def _compared_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        key, doc, start = (block.column(n).to_numpy() for n in ("key", "doc", "start"))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
        block = block.filter(pa.array(new)).combine_chunks()
        start, windows, anchor = (block.column(n).to_numpy() for n in ("start", "windows", "anchor"))
        found = repeated_windows(block.column("bytes"), anchor, windows, length)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        shift = start[row] + anchor[row] - (length - ANCHOR_BYTES)
        table = pa.table({"id": block.column("id").take(pa.array(row)), "doc": block.column("doc").take(pa.array(row)),
                          "start": pa.array(shift + begin, pa.int32()), "end": pa.array(shift + end - 1 + length, pa.int32())})
        yield from table.to_batches()


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            text = (text.as_py() or "").encode()
            sizes.append(len(text))
            if not found.is_valid:
                spans.append([])
                kept.append(text)
                continue
            start, end = found.values.field("start").to_numpy(), found.values.field("end").to_numpy()
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            apart = np.flatnonzero(start[1:] > end[:-1])
            start, end = start[np.concatenate([[0], apart + 1])].tolist(), end[np.concatenate([apart, [-1]])].tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(start, end, strict=True)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Each text without the strings of ``length`` bytes that start earlier too: id, n_bytes, spans, kept.

    Earlier means in a document with a smaller id or further left in the same
    one. ``spans`` are the removed byte ranges and ``kept`` is the rest, which
    may end inside a character. Null texts are empty. Rows equal in id and text
    are one document and come out alike; of rows that share only the id, a hash
    of the text says which is earlier. Null ids come first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    place = f"id {id_type}, doc long, start int"
    shared = (texts.mapInArrow(lambda b: _segment_rows(b, length), f"{place}, shape long, key long, content long")
              .repartition("key").sortWithinPartitions("key", "content", "id", "doc", "start")
              .mapInArrow(_shared_segments, f"{place}, windows int, anchor int, key long, copy boolean").checkpoint())

    def with_texts(rows: DataFrame, how: str) -> DataFrame:
        rows = rows.withColumnsRenamed({"id": "own_id", "doc": "own_doc"})
        return texts.join(rows, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("doc") == F.col("own_doc")), how)

    wanted = (shared.where("not copy").groupBy("id", "doc")
              .agg(F.collect_list(F.struct("start", "windows", "anchor", "key")).alias("wanted")))
    compared = (with_texts(wanted, "inner").select("id", "doc", "text", "wanted")
                .mapInArrow(lambda b: _cut_segments(b, length), f"{place}, windows int, anchor int, key long, bytes binary")
                .repartition("key").sortWithinPartitions("key", "id", "doc", "start")
                .mapInArrow(lambda b: _compared_segments(b, length), f"{place}, end int"))
    copies = shared.where("copy").select("id", "doc", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    spans = copies.unionByName(compared).groupBy("id", "doc").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return (with_texts(spans, "left").select("id", "text", "found")
            .mapInArrow(_without_spans, f"id {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What 100-byte repeats take from every text of ``documents``, with a digest of the rest."""
    found = remove_repeated_strings(load_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
