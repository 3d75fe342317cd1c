"""Exact nearest vectors by inner product, with one KD-tree per shard.

Vectors are dealt into shards of neighbouring vectors, and each shard becomes a
KD-tree: median splits, with the tight bounding box of every node. A box and a
query bound every inner product inside the box from above. Queries first search
the shard they lie in, then all others in waves of doubling size. Each wave starts
from the k-th score found so far, so later shards mostly end at their first boxes.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.streams import key_runs
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

SCALE = 64
NEIGHBOURS = 20
QUERY_EVERY = 20
SHARD_ROWS = 8192
LEAF_ROWS = 128

# The borders between shards are medians of a sample of about this many vectors.
SAMPLE_ROWS = 16_384
ROWS_PER_BORDER = 16

# Larger components count as this one, so that inner products stay exact integers.
LARGEST = 1 << 26

# What queries have found: the query's position in its shard, and the row's id and score.
FOUND = ("found_query", "found_id", "found_score")


def _pack(**arrays: np.ndarray) -> bytes:
    out = BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(BytesIO(data)))


def _matrix(vectors: pa.Array, scale: float = 1) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(1, lengths.max(initial=0))), np.int32)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _smallest(vectors: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    top = int(np.abs(vectors).max(initial=0))
    return vectors.astype(np.min_scalar_type(-top - 1))


def cell_borders(sample: np.ndarray, levels: int) -> np.ndarray:
    """(dimension, median) of each split of ``sample`` into ``2 ** levels`` cells, in heap order."""
    cells, borders = [sample], []
    for _ in range(2 ** levels - 1):
        own = cells.pop(0)
        spread = own.max(0) - own.min(0) if len(own) else np.zeros(sample.shape[1])
        dimension = int(spread.argmax())
        middle = int(np.median(own[:, dimension])) if len(own) else 0
        borders.append((dimension, middle))
        right = own[:, dimension] > middle
        cells += [own[~right], own[right]]
    return np.array(borders, np.int64).reshape(-1, 2)


def cells_of(vectors: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The cell of each vector, numbered from 0."""
    node = np.zeros(len(vectors), np.int64)
    for _ in range(len(borders).bit_length()):
        dimension, middle = borders[node].T
        inside = dimension < vectors.shape[1]
        value = np.where(inside, vectors[np.arange(len(vectors)), np.where(inside, dimension, 0)], 0)
        node = 2 * node + 1 + (value > middle)
    return node - len(borders)


def kd_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A complete tree over the rows: nodes in heap order with their boxes, and the rows in the order of its leaves."""
    rows, levels = len(ids), max(0, int(np.ceil(np.log2(len(ids) / LEAF_ROWS))))
    order, low, high = np.arange(rows), [], []
    for level in range(levels + 1):
        cuts = rows * np.arange(2 ** (level + 1) + 1) // 2 ** (level + 1)
        for a, middle, b in zip(cuts[:-2:2], cuts[1::2], cuts[2::2], strict=True):
            own = vectors[order[a:b]]
            low.append(own.min(0))
            high.append(own.max(0))
            if level < levels:
                widest = (high[-1] - low[-1]).argmax()
                order[a:b] = order[a:b][np.argpartition(own[:, widest], middle - a)]
    return {"ids": ids[order], "vectors": _smallest(vectors[order]), "low": _smallest(np.array(low)), "high": _smallest(np.array(high))}


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, best first; ties go to the smaller id, and repeats count once."""
    order = np.lexsort((ids, -scores, query))
    if len(order):
        order = order[np.append(True, np.diff([query[order], scores[order], ids[order]]).any(0))]
    own = query[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


def search_tree(tree: dict[str, np.ndarray], asked: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows for each query, out of this tree and those found before.

    All queries advance together, each in its own order: it takes its open node
    with the highest bound, goes down to a leaf on the better side, leaves the
    other sides open, and ends when no open node can reach its k-th score.
    """
    width = max(tree["vectors"].shape[1], asked["vectors"].shape[1])
    rows, low, high, queries = (_widened(x, width) for x in (tree["vectors"], tree["low"], tree["high"], asked["vectors"]))
    largest = width * int(np.abs(queries.astype(np.int64)).max(initial=0)) * int(np.abs(rows.astype(np.int64)).max())
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    rows, low, high, queries = (x.astype(exact) for x in (rows, low, high, queries))
    above, below = np.maximum(queries, 0), np.minimum(queries, 0)
    never = np.iinfo(np.int64).min

    def bounds(query: np.ndarray, node: np.ndarray) -> np.ndarray:
        return ((above[query] * high[node]).sum(1) + (below[query] * low[node]).sum(1)).astype(np.int64)

    found, ids, scores = (asked[c] for c in FOUND)

    def kth() -> np.ndarray:
        out = np.full(len(queries), never)
        count = np.bincount(found, minlength=len(queries))
        last = np.cumsum(count) - 1
        out[count == k] = scores[last[count == k]]
        return out

    floor, leaves = kth(), (len(low) + 1) // 2
    cuts = len(rows) * np.arange(leaves + 1) // leaves
    active = np.arange(len(queries))
    waiting = np.full((len(queries), len(low)), never)
    waiting[:, 0] = bounds(active, np.zeros(len(queries), np.int64))
    while True:
        node = waiting[active].argmax(1)
        bound = waiting[active, node]
        going = (bound >= floor[active]) & (bound > never)
        active, node = active[going], node[going]
        if not len(active):
            return asked | dict(zip(FOUND, (found, ids, scores), strict=True))
        waiting[active, node] = never
        while len(inner := np.flatnonzero(node < leaves - 1)):
            query, left = active[inner], 2 * node[inner] + 1
            one, other = bounds(query, left), bounds(query, left + 1)
            waiting[query, np.where(one >= other, left + 1, left)] = np.minimum(one, other)
            node[inner] = np.where(one >= other, left, left + 1)
        new = [(found, ids, scores)]
        order = np.argsort(node, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            leaf, query = node[own[0]] - leaves + 1, active[own]
            a, b = cuts[leaf], cuts[leaf + 1]
            score = (queries[query] @ rows[a:b].T).astype(np.int64)
            hit, row = np.nonzero((score >= floor[query][:, None]) & (tree["ids"][a:b] != asked["ids"][query][:, None]))
            new.append((query[hit], tree["ids"][a:b][row], score[hit, row]))
        found, ids, scores = map(np.concatenate, zip(*new, strict=True))
        keep = _best(found, ids, scores, k)
        found, ids, scores = found[keep], ids[keep], scores[keep]
        floor = kth()


def _dealt(batches: Iterator[pa.RecordBatch], scale: float, borders: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Integer vectors with the shard of each; a cell with many rows has several shards."""
    for batch in batches:
        vectors = _matrix(batch.column("vector"), scale)
        cell = cells_of(vectors, borders)
        shard = first[cell] + batch.column("spread").to_numpy() % (first[cell + 1] - first[cell])
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard), batch.column("id"), batch.column("asks"),
             pa.array([v.tobytes() for v in vectors], pa.binary())], ["shard", "id", "asks", "vector"])


def _planted(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each shard's tree, and its queries with what they find in it."""
    for shard, rows in key_runs(batches, "shard"):
        data = rows.column("vector").to_pylist()
        vectors = np.zeros((len(data), max(map(len, data)) // 4), np.int32)
        for i, v in enumerate(data):
            vectors[i, :len(v) // 4] = np.frombuffer(v, np.int32)
        ids, asks = rows.column("id").to_numpy(), rows.column("asks").to_numpy()
        order = np.lexsort((*vectors.T, ids))
        once = order[np.append(True, np.diff(ids[order]).astype(bool) | np.diff(vectors[order], axis=0).any(1))]
        ids, vectors, asks = ids[once], vectors[once], asks[once]
        tree = kd_tree(ids, vectors)
        asked = {"ids": ids[asks], "vectors": _smallest(vectors[asks])} | dict.fromkeys(FOUND, np.zeros(0, np.int64))
        yield pa.RecordBatch.from_pylist([{"shard": int(shard), "tree": _pack(**tree), "asked": _pack(**search_tree(tree, asked, k))}])


def _met(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """What the queries of one shard find in another's tree; shards without rows have none."""
    for batch in batches:
        for home, tree, asked in zip(*(batch.column(c) for c in ("home", "tree", "asked")), strict=True):
            found = asked.as_py()
            if tree.is_valid:
                found = _pack(**search_tree(_unpack(tree.as_py()), _unpack(found), k))
            yield pa.RecordBatch.from_pylist([{"shard": home.as_py(), "asked": found}])


def _merged(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """One row per shard again, with the best of all that its queries found; the sums grow row by row."""
    for shard, rows in key_runs(batches, "shard"):
        best: dict[str, np.ndarray] = {}
        for data in rows.column("asked"):
            other = _unpack(data.as_py())
            if not best:
                best = other
                continue
            both = np.concatenate([[x[c] for c in FOUND] for x in (best, other)], axis=1)
            best |= dict(zip(FOUND, both[:, _best(*both, k)], strict=True))
        yield pa.RecordBatch.from_pylist([{"shard": int(shard), "asked": _pack(**best)}])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("asked"):
            own = _unpack(data.as_py())
            query = own["found_query"]
            rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["ids"][query]), pa.array(rank, pa.int32()), pa.array(own["found_id"]), pa.array(own["found_score"])],
                ["query_id", "rank", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, asks: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS,
                    scale: float = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row where ``asks`` holds.

    Components count as ``floor(scale * x)``, so scores are exact integers. Rows:
    query_id, rank (from 1), vec_id, score; equal scores go by the smaller id.
    Ids are integers. A row takes no part if its id or vector is null or a
    component is null or not finite. Missing components of shorter vectors count
    as zero. A repeated row counts once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
              .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                      F.coalesce(asks, F.lit(False)).alias("asks"))
              .withColumn("spread", F.xxhash64("id").bitwiseAND((1 << 40) - 1)))
    rows = points.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = _matrix(points.where(F.col("spread") % max(1, rows // SAMPLE_ROWS) == 0).select("vector").toArrow()
                     .column("vector").combine_chunks(), scale)
    levels = min(rows // shard_rows, len(sample) // ROWS_PER_BORDER).bit_length()
    borders = cell_borders(sample, levels)
    share = np.bincount(cells_of(sample, borders), minlength=2 ** levels) / max(1, len(sample))
    first = np.append(0, np.cumsum(np.maximum(1, np.ceil(share * rows / shard_rows).astype(np.int64))))
    shards = int(first[-1])

    planted = (points.mapInArrow(lambda b: _dealt(b, scale, borders, first), "shard long, id long, asks boolean, vector binary")
               .repartition(shards, "shard").sortWithinPartitions("shard")
               .mapInArrow(lambda b: _planted(b, k), "shard long, tree binary, asked binary").checkpoint())
    trees, asked = planted.select("shard", "tree"), planted.select("shard", "asked")
    step = 1
    while step < shards:
        steps = F.explode(F.sequence(F.lit(step), F.lit(min(2 * step, shards) - 1)))
        visits = (asked.select(F.col("shard").alias("home"), "asked", steps.alias("step"))
                  .select("home", "asked", F.pmod(F.col("home") + F.col("step"), F.lit(shards)).alias("shard")))
        asked = (visits.repartition(shards, "shard").join(trees, "shard", "left").select("home", "tree", "asked")
                 .mapInArrow(lambda b: _met(b, k), "shard long, asked binary")
                 .repartition(shards, "shard").sortWithinPartitions("shard")
                 .mapInArrow(lambda b: _merged(b, k), "shard long, asked binary").checkpoint())
        step *= 2
    return asked.select("asked").mapInArrow(_answers, "query_id long, rank int, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector in ``embeddings``."""
    return nearest_vectors(load_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
