"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with equal shingle sets fall into one class first, so copies cost one
row each. Classes that agree on a band of minimum hashes meet in a tile. A tile
holds a bounded number of sets, ordered and banded by size; for each pair the
bits that one hashed bitmap has and the other lacks bound the overlap from
above, and only pairs that could still reach the threshold are intersected as
sorted arrays. A tile returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import component_labels
from quarry.llm.streams import key_runs
from quarry.llm.words import SPACED, batch_words, mixed, runs_of
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Two sets at 75 % similarity agree on a band of 3 with probability 0.42, and on none of 30 in 1 case of 13 million.
BAND_ROWS = 3
BANDS = 30

# Bits of the filter that finds the texts whose sets are compared.
FILTER_BITS = 1 << 26

# Sets compared in one tile: at most two blocks of this many.
BLOCK = 400


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for a, b, _, _, found in batch_words(texts, SPACED):
        hashes = runs_of(found.hashes, words)
        for start, end in zip(found.first[:b - a], found.first[1:], strict=True):
            if end - start >= words:
                yield np.unique(hashes[start:end - words + 1])
            else:
                yield runs_of(found.hashes[start:end], end - start) if end > start else hashes[:0]


def set_key(values: np.ndarray) -> bytes | None:
    """128 bits that identify a set of hashes; none for the empty set."""
    if not len(values):
        return None
    return np.array([mixed(values).sum(), mixed(values ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    order = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for values in shingle_sets(batch.column(1), words):
            sizes.append(len(values))
            keys.append(set_key(values))
            if not len(values):
                bands.append(None)
                continue
            least = np.full(len(factors), ~np.uint64(0))
            for i in range(0, len(values), 512):
                np.minimum(least, (values[i:i + 512, None] * factors).min(0), out=least)
            rows = least.reshape(BANDS, BAND_ROWS)
            band = order
            for i in range(BAND_ROWS):
                band = mixed(band ^ rows[:, i])
            bands.append(band.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "key", "bands"])


def _marked_places(places: DataFrame) -> np.ndarray:
    """A bit for each number below FILTER_BITS in column ``place``; FILTER_BITS / 8 bytes, whatever the input."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    number = F.col("place") + 1  # Spark's bitmaps count from 1
    parts = places.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    for part in parts.toLocalIterator():
        start = (part["part"] - 1) * len(part["bits"])
        bits[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bits


def _class_sets(batches: Iterator[pa.RecordBatch], words: int, marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.column(1).to_numpy()
        batch = batch.filter(pa.array(marked[place >> 3] >> (place & 7) & 1 == 1))
        sets = list(shingle_sets(batch.column(0), words))
        yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()),
                                          pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "members"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect every pair of ``sets`` with at least ``percent`` similarity.

    Pairs that earlier links connect already are passed over.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(9, min(17, int(8 * np.median(sizes)).bit_length()))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, values in enumerate(sets):
        places = mixed(values) & np.uint64(bits - 1)
        np.bitwise_or.at(maps[i], (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63)))
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100)))
        others = low + np.flatnonzero(root[low:i] != root[i])
        if not len(others):
            continue
        missing = np.bitwise_count(maps[others] & ~maps[i]).sum(1).astype(np.int64)
        most = sizes[others] - missing
        others = others[100 * most >= percent * (sizes[others] + sizes[i] - most)]
        for j in others[::-1]:
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                root[root == root[j]] = root[i]
                yield order[i], order[j]


def _tile_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for _, tile in key_runs(batches, "tile"):
        keys = tile.column("key").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in tile.column("members").to_pylist()]
        if pairs := list(linked_pairs(sets, percent)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i, _ in pairs], pa.binary()), pa.array([keys[j] for _, j in pairs], pa.binary())],
                ["a", "b"])


def _shared_bands(classes: DataFrame) -> DataFrame:
    """(key, n_shingles, band, members) for each band that several classes share."""
    # Both uses below read one shuffle of these rows, which needs the same columns in both.
    rows = classes.select("key", "n_shingles", F.explode("bands").alias("band")).repartition("band")
    groups = (rows.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("key")).alias("mix"),
                                       F.bit_xor(F.xxhash64("key", F.lit(1))).alias("mix2"), F.sum("n_shingles").alias("size"))
              .where("members > 1"))
    # Bands that hold the same classes would compare the same pairs: one of them is enough.
    groups = groups.groupBy("members", "mix", "mix2", "size").agg(F.min("band").alias("band")).select("band", "members")
    return rows.join(groups, "band")


def _first_tiles(shared: DataFrame) -> DataFrame:
    """(tile, key): small groups whole, and each class of large groups in one block of its largest group.

    All blocks of a group hold its pivot, one of its classes. Near copies mostly
    link to the pivot or to a neighbour in their block, so a large group costs in
    proportion to its classes.
    """
    small = shared.where(F.col("members") <= 2 * BLOCK).select(F.xxhash64("band").alias("tile"), "key")
    large = (shared.where(F.col("members") > 2 * BLOCK).groupBy("key").agg(F.max(F.struct("members", "band")).alias("group"))
             .select("key", "group.band", F.ceil(F.col("group.members") / BLOCK).cast("int").alias("blocks")))
    pivots = (large.groupBy("band", "blocks").agg(F.min("key").alias("key"))
              .select("band", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    large = large.select("band", "key", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block")).unionByName(pivots)
    return small.unionByName(large.select(F.xxhash64("band", "block").alias("tile"), "key")).distinct()


def _second_tiles(shared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """(tile, key): classes of large groups meet all that earlier links did not connect them with.

    Groups with the same most frequent component are taken together, as they
    hold much the same classes. Those of that component need not meet each
    other. The others meet everything of a size that could be similar: a group is
    cut by size, in steps of the threshold, so only equal or adjacent steps can
    hold links; a step is cut into blocks by hash, and blocks meet in pairs.
    """
    step = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    large = (shared.where(F.col("members") > 2 * BLOCK).join(labels.withColumnRenamed("node", "key"), "key", "left")
             .select("band", "key", step.alias("step"), F.coalesce("label", "key").alias("component")))
    most = (large.groupBy("band", "component").agg(F.count("*").alias("held")).groupBy("band")
            .agg(F.max_by("component", F.struct("held", "component")).alias("most")))
    large = (large.join(most, "band").select(F.col("most").alias("group"), "key", "step", (F.col("component") == F.col("most")).alias("linked"))
             .distinct())
    blocks = (large.groupBy("group", "step", "linked").agg(F.count("*").alias("held"))
              .select("group", "step", "linked", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks")))
    near = (blocks.select("group", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)).alias("step"),
                          F.struct("step", "linked", "blocks").alias("other"))
            .groupBy("group", "step").agg(F.collect_list("other").alias("others")))
    own = F.struct("step", "linked", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"))
    open_others = F.filter("others", lambda o: ~(o["linked"] & F.col("linked")))
    other = F.explode(F.flatten(F.transform(open_others, lambda o: F.transform(
        F.sequence(F.lit(0), o["blocks"] - 1), lambda i: F.struct(o["step"].alias("step"), o["linked"].alias("linked"), i.alias("block"))))))
    return (large.join(blocks, ["group", "step", "linked"]).join(near, ["group", "step"])
            .select("group", "key", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "key").distinct())


def _links(texts: DataFrame, classes: DataFrame, tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the classes that meet in a tile."""
    # One document of each class that has company brings the class's set.
    # A hashed filter of fixed size picks them, so no text is shuffled; a few others pass and meet no tile.
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("place")
    wanted = classes.join(tiles, "key", "left_semi").select(F.col("least_id").alias("id")).select(place)
    marked = texts.sparkSession.sparkContext.broadcast(_marked_places(wanted))
    sets = (texts.select("text", place).mapInArrow(lambda b: _class_sets(b, words, marked.value), "key binary, members binary")
            .where("key is not null").dropDuplicates(["key"]))
    return (tiles.join(sets, "key").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(lambda b: _tile_links(b, percent), "a binary, b binary"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Shingle count and group of each document, as (id, n_shingles, component_id).

    Two documents link when their sets of ``words``-word shingles overlap by at
    least ``percent`` of their union; ``component_id`` is the smallest id that
    links reach. A text shorter than a shingle is one shingle; a null text or
    one without words has none and stays alone. Each input row gives one row,
    repeated ids and null ids included; a null id never names a group of others.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(lambda b: _signatures(b, words),
                              f"id {id_type}, n_shingles long, key binary, bands array<long>").checkpoint()
    classes = (signed.where("key is not null").groupBy("key")
               .agg(F.min("id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    shared = _shared_bands(classes).checkpoint()
    links = _links(texts, classes, _first_tiles(shared).checkpoint(), words, percent).checkpoint()
    labels = component_labels(links)
    left = _second_tiles(shared, labels, percent).checkpoint()
    if not left.isEmpty():
        labels = component_labels(links.unionByName(_links(texts, classes, left, words, percent)))
    groups = (classes.select("key", "least_id").join(labels.withColumnRenamed("node", "key"), "key")
              .select("key", "label", "least_id"))
    heads = groups.groupBy("label").agg(F.min("least_id").alias("component"))
    named = (classes.select("key", "least_id")
             .join(groups.join(heads, "label").select("key", "component"), "key", "left")
             .select("key", F.coalesce("component", "least_id").alias("component")))
    return (signed.drop("bands").join(named, "key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document in ``documents``."""
    return near_duplicate_groups(load_table(spark, root, "documents"))
