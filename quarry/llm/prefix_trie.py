"""Trie of the turns that conversations share from their start.

A conversation may be rebuilt from the first turns of a base conversation and its
own later ones. Its prefixes are never written out. Every run of turns has a
fingerprint, a power of one base and a sum, and fingerprints of neighbouring runs
combine to that of both: (p, x) and (q, y) give (p q, x + p y). So the prefixes of
a rebuilt conversation follow from sums over the stored turns. Equal fingerprints
form the trie's nodes. Each node keeps references to the stored turns it ends with,
and where these differ their texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.streams import key_runs
from quarry.llm.words import BASE, INVERSE, powers
from quarry.session import ensure_checkpoint_dir, state_dir
from quarry.sources.tables import load_table

GROUP = 20
MAX_HEAD = 3

# Ids of the members that end at one node are joined to texts of up to this many ids before they are hashed.
IDS_AT_ONCE = 50_000

SUMS = np.dtype("<u8")
NONE = bytes(2 * SUMS.itemsize)


def _sums(column: pa.Array) -> np.ndarray:
    """Both 64-bit sums of each fingerprint."""
    return np.frombuffer(b"".join(column.to_pylist()), SUMS).reshape(-1, 2)


def _stored(sums: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(sums, SUMS).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(NONE)), len(sums), [None, data]).cast(pa.binary())


def _power(exponents: np.ndarray) -> np.ndarray:
    """The base to each exponent, as a column; exponents may be negative."""
    up, down = np.maximum(exponents, 0), np.maximum(-exponents, 0)
    return (powers(BASE, int(up.max(initial=0)) + 1)[up] * powers(INVERSE, int(down.max(initial=0)) + 1)[down])[:, None]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and fingerprint sums of each turn within its conversation's part of this partition."""
    last, turns, held, row = None, 0, np.zeros(2, SUMS), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        index = np.arange(len(conv))
        starts = np.append(True, conv[1:] != conv[:-1])
        starts[0] = conv[0] != last
        begin = np.maximum.accumulate(np.where(starts, index, -1))
        at = np.where(begin < 0, index + turns, index - begin)
        terms = np.stack([batch.column(c).to_numpy() for c in ("first_hash", "second_hash")], axis=1).view(SUMS) * _power(at)
        total = np.concatenate([np.zeros((1, 2), SUMS), np.cumsum(terms, axis=0, dtype=SUMS)])
        offset = np.where(begin[:, None] < 0, held, -total[np.maximum(begin, 0)])
        before, after = total[:-1] + offset, total[1:] + offset
        part = batch.column("part").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part << 40 | row + index), batch.column("part"), batch.column("conv_id"), pa.array(at), _stored(before),
             _stored(after), *(batch.column(c) for c in ("words", "role", "text"))],
            ["ref", "part", "conv_id", "at", "before", "after", "words", "role", "text"])
        last, turns, held, row = conv[-1], int(at[-1]) + 1, after[-1], row + len(conv)


def _carried(batches: Iterator[pa.RecordBatch], carries: dict[tuple[int, int], tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Positions and sums within whole conversations, for those that lie in several partitions."""
    long = np.array(sorted({conv for _, conv in carries}), np.int64)
    for batch in batches:
        at, before, after = batch.column("at").to_numpy().copy(), _sums(batch.column("before")).copy(), _sums(batch.column("after")).copy()
        conv, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
        for i in np.flatnonzero(np.isin(conv, long)):
            turns, sums = carries.get((part[i], conv[i]), (0, NONE))
            power = _power(np.array([turns]))[0]
            at[i] += turns
            before[i], after[i] = (np.frombuffer(sums, SUMS) + power * x[i] for x in (before, after))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("ref", "conv_id", "words")), pa.array(at), _stored(before), _stored(after)],
            ["ref", "conv_id", "words", "at", "before", "after"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes that end in a conversation's own later turns: the base's head, then the own turns after the head."""
    for batch in batches:
        head, shift = _sums(batch.column("base_sums")), batch.column("shift").to_numpy()
        power, own = _power(shift), _sums(batch.column("own_sums"))
        node, parent = (_stored(head + power * (_sums(batch.column(c)) - own)) for c in ("after", "before"))
        depth = batch.column("at").to_numpy() + shift + 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depth), node, parent, *(batch.column(c) for c in ("words", "ref", "length"))],
            ["conv_id", "depth", "node", "parent", "words", "ref", "length"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, rows in key_runs(iter([batch]), "node"):
            ids = rows.column("conv_id").to_pylist()
            for i in range(0, len(ids), IDS_AT_ONCE):
                own = ids[i:i + IDS_AT_ONCE]
                yield pa.RecordBatch.from_pylist([{"node": node, "first": own[0], "ids": ",".join(map(str, own))}])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over all id texts of each node, in order; only one text is held at a time."""
    last, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node == last:
                digest.update(b",")
            else:
                if last is not None:
                    done.append({"node": last, "ends_sha256": digest.hexdigest()})
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
            done = []
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"node": last, "ends_sha256": digest.hexdigest()}])


def _store_turns(conversations: DataFrame, seed: int, path: str) -> DataFrame:
    """All turns in order with their sums, written to ``path``."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
             .select("*", words.alias("words"), F.xxhash64(F.lit(seed), "role", "text").alias("first_hash"),
                     F.xxhash64("text", "role", F.lit(seed)).alias("second_hash"))
             .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
             .withColumn("part", F.spark_partition_id()))
    schema = "ref long, part int, conv_id long, at long, before binary, after binary, words long, role string, text string"
    turns.mapInArrow(_summed, schema).write.parquet(path)
    return conversations.sparkSession.read.parquet(path)


def _carries(store: DataFrame) -> dict[tuple[int, int], tuple[int, bytes]]:
    """Turns and sums before each partition's part of a conversation that began in an earlier one.

    A partition starts with at most one such part, so no more rows than twice
    the partitions reach the driver.
    """
    parts = (store.groupBy("conv_id", "part").agg(F.count("*").alias("turns"), F.max_by("after", "at").alias("sums"))
             .withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1").orderBy("conv_id", "part"))
    out: dict[tuple[int, int], tuple[int, bytes]] = {}
    conv, turns, sums = None, 0, np.frombuffer(NONE, SUMS)
    for r in parts.collect():
        if r["conv_id"] != conv:
            conv, turns, sums = r["conv_id"], 0, np.frombuffer(NONE, SUMS)
        out[r["part"], conv] = turns, sums.tobytes()
        sums = sums + _power(np.array([turns]))[0] * np.frombuffer(bytes(r["sums"]), SUMS)
        turns += r["turns"]
    return out


def _prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation: conv_id, depth, node, parent, words, ref, length."""
    first = F.when(F.col("at") < MAX_HEAD, F.struct("at", "before", "after", "words", "ref"))
    convs = turns.groupBy("conv_id").agg(F.max("at").alias("last"), F.sort_array(F.collect_list(first)).alias("first"))
    bases = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    none = F.lit(NONE)

    def sums(turns: str, number: Column) -> Column:
        return F.when(number > 0, F.try_element_at(turns, number.cast("int"))["after"]).otherwise(none)

    taken = F.least("head", F.coalesce(F.size("base_first"), F.lit(0)))
    convs = (convs.select("*", base.alias("base"), head.cast("int").alias("head")).join(bases, "base", "left")
             .withColumn("taken", F.when(F.col("base_first").isNull(), 0).otherwise(taken))
             .withColumn("length", F.col("taken") + F.greatest(F.col("last") + 1 - F.col("head"), F.lit(0)))
             .withColumn("base_sums", sums("base_first", F.col("taken")))
             .withColumn("own_sums", sums("first", F.least("head", F.size("first")))).checkpoint())
    columns = ["conv_id", "depth", "node", "parent", "words", "ref", "length"]
    root = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("node"), F.lit(None).cast("binary").alias("parent"),
                        F.lit(0).cast("long").alias("words"), F.lit(None).cast("long").alias("ref"), "length")
    heads = (convs.where("taken > 0").select("conv_id", "length", F.explode(F.slice("base_first", F.lit(1), F.col("taken"))).alias("turn"))
             .select("conv_id", (F.col("turn.at") + 1).alias("depth"), F.col("turn.after").alias("node"),
                     F.col("turn.before").alias("parent"), "turn.words", "turn.ref", "length"))
    own = (turns.join(convs.where("last >= head").select("conv_id", "head", "taken", "length", "base_sums", "own_sums"), "conv_id")
           .where("at >= head").withColumn("shift", (F.col("taken") - F.col("head")).cast("long"))
           .mapInArrow(_combined, "conv_id long, depth long, node binary, parent binary, words long, ref long, length long"))
    return root.unionByName(heads.select(columns)).unionByName(own.select(columns))


def _differ(prefixes: DataFrame, nodes: DataFrame, store: DataFrame) -> bool:
    """Whether a node holds different turns or parents."""
    if not nodes.where("parent <> other_parent").isEmpty():
        return True
    several = nodes.where("ref <> other_ref").select("node", "depth")
    refs = prefixes.join(several, ["node", "depth"], "left_semi").select("node", "depth", "ref").distinct()
    turn = F.struct("role", "text")
    texts = refs.join(store.select("ref", turn.alias("turn")), "ref").groupBy("node", "depth")
    return not texts.agg(F.min("turn").alias("a"), F.max("turn").alias("b")).where("a <> b").isEmpty()


def _subtree_sums(nodes: DataFrame, depth: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node summed over its subtree.

    Each round adds the sums of the nodes that lie a step below and doubles the
    step, so rounds grow with the logarithm of the depth.
    """
    step = 1
    while step <= depth:
        gains = (nodes.where(F.col("depth") >= step).groupBy(F.col("above").alias("conv_id"), (F.col("depth") - step).alias("depth"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")))
        further = (nodes.where(F.col("depth") >= step)
                   .select(F.col("conv_id").alias("above"), (F.col("depth") + step).alias("depth"), F.col("above").alias("further")))
        deep = nodes.where(F.col("depth") >= 2 * step).join(further, ["above", "depth"]).withColumn("above", F.col("further")).drop("further")
        nodes = (nodes.where(F.col("depth") < 2 * step).unionByName(deep).join(gains, ["conv_id", "depth"], "left")
                 .withColumns({"n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                               "saved_tokens": F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))})
                 .drop("more_leaves", "more_tokens").checkpoint())
        step *= 2
    return nodes


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None, seed: int = 0) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``conversations`` has conv_id, turn, role and text. Conversation ``conv_id``
    is rebuilt from the first ``head`` turns (at most three) of conversation
    ``base`` and its own turns after as many; both are expressions of
    ``conv_id``, by default the first of each twenty ids and the id's CRC-32
    modulo 4. Turns are ordered by number, null first, then by role and text. A
    null role or text is empty, rows without conv_id take no part, repeated rows
    are turns of their own, and an empty table gives no rows.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that members need not store again,
    over the subtree) and ends_sha256 (hash of the ids that end here).
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    base = F.col("conv_id") - F.col("conv_id") % GROUP if base is None else base
    head = F.crc32(F.col("conv_id").cast("string")) % (MAX_HEAD + 1) if head is None else head
    store = _store_turns(conversations, seed, f"{state_dir(spark, 'prefix-trie')}/turns")
    carries = _carries(store)
    turns = (store.select("ref", "part", "conv_id", "at", "before", "after", "words")
             .mapInArrow(partial(_carried, carries=carries), "ref long, conv_id long, words long, at long, before binary, after binary"))
    prefixes = _prefixes(turns, base, head).checkpoint()
    nodes = prefixes.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("parent").alias("parent"), F.max("parent").alias("other_parent"), F.min("ref").alias("ref"), F.max("ref").alias("other_ref"),
    ).checkpoint()
    if _differ(prefixes, nodes, store):
        return prefix_trie(conversations, base, head, seed + 1)

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    ends = (prefixes.where("depth = length").select("node", "conv_id").repartitionByRange("node", "conv_id")
            .sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed_ids, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, ["node", "depth"], "left").join(ends, "node", "left").join(parents, ["parent", "depth"], "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                     F.col("n_children").isNull().cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                     F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(nodes.select("conv_id", "depth", F.col("parent_conv_id").alias("above"), "n_leaves", "saved_tokens"), depth)
    return (nodes.drop("n_leaves", "saved_tokens").join(sums.drop("above"), ["conv_id", "depth"])
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of rebuilt ``conversations``."""
    return prefix_trie(load_table(spark, root, "conversations"))
