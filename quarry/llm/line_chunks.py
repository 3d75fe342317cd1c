"""Repeated passages of lines, removed from all but their first document.

A rolling hash over neighbouring lines chooses where a text is cut into chunks,
so a passage is cut alike wherever it stands and inserted lines shift no later
cut. Chunks that occur again, byte for byte, go first. A repeated passage can
begin or end inside a chunk, though. So the shortest passages that no such chunk
holds are compared by the hashes of their lines. They cover the longer ones, so
a repeated passage goes as a whole, whatever stands around it. All of it is
Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

# On average a chunk ends at every eighth line with text.
LINES_PER_CHUNK = 8
# Lines with text are a passage if they are so many, or have so many characters together.
PASSAGE_LINES = 3
PASSAGE_CHARS = 250
# A word counts as so many characters at least, so 50 short words are a passage too.
WORD_CHARS = 5
# Bits of the filter that finds passages whose hash occurs again.
FILTER_BITS = 1 << 26


def _maybe_repeated(passages: DataFrame) -> DataFrame:
    """Passages that may occur again: those with a repeated hash, and few others.

    The repeated hashes become a bitmap of FILTER_BITS bits, so what is
    broadcast has the same size for any input, and passages that occur once are
    shuffled as counts of their hashes only.
    """
    place = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    again = passages.groupBy("hash").count().where("count > 1")
    bits = again.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (passages.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "part")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("part", "bits"))


def _word_count(line: Column) -> Column:
    """Number of words in a line. Where single spaces part them, counting the spaces is much faster than matching the words."""
    edges = F.startswith(line, F.lit(" ")) | F.endswith(line, F.lit(" ")) | (F.length(line) == 0)
    other = [F.contains(line, F.lit(gap)) for gap in ("  ", "\t", "\n", "\v", "\f", "\r")]
    return (F.when(reduce(Column.__or__, other, edges), F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")))
            .otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1))


def _size(line: Column) -> Column:
    return F.greatest(line["chars"], WORD_CHARS * line["words"])


def _cut(docs: DataFrame, held: Callable[[Column, Column], list[Column]]) -> DataFrame:
    """(id, digest, n_lines, start, end, ...) of the chunks of ``lines``.

    ``held`` makes the other columns from the places in ``filled``, the lines with
    text, of a chunk's first line and of the first one behind it. Lines without
    text are not compared. They go with the line before them, at the top of a text
    with the first one.
    """
    numbered = F.transform("lines", lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("hash2"), F.length(line).alias("chars"),
        _word_count(line).alias("words")))
    filled = docs.select("id", "digest", "lines", F.size("lines").alias("n_lines"), F.filter(numbered, lambda x: x["words"] > 0).alias("filled"))

    def ends(i: Column) -> Column:
        rolled = F.xxhash64(F.get("filled", i - 1)["hash"], F.get("filled", i)["hash"])
        return (i == F.size("filled")) | (F.pmod(rolled, F.lit(LINES_PER_CHUNK)) == 0)

    def chunk(end: Column, i: Column) -> Column:
        first = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return F.struct(F.when(first == 0, 0).otherwise(F.get("filled", first)["at"]).alias("start"),
                        (F.coalesce(F.get("filled", end)["at"], F.col("n_lines")) - 1).alias("end"), *held(first, end))

    return (filled.withColumn("ends", F.when(F.size("filled") > 0, F.filter(F.sequence(F.lit(1), F.size("filled")), ends)))
            .select("id", "digest", "n_lines", F.explode(F.transform("ends", chunk)).alias("chunk")).select("id", "digest", "n_lines", "chunk.*"))


def long_chunks(docs: DataFrame) -> DataFrame:
    """(id, digest, start, end, text, hash) of the chunks of ``lines`` that are long enough for a passage."""
    def held(first: Column, end: Column) -> list[Column]:
        own = F.slice("filled", first + 1, end - first)
        long = (end - first >= PASSAGE_LINES) | (F.aggregate(own, F.lit(0), lambda size, x: size + _size(x)) >= PASSAGE_CHARS)
        return [F.when(long, F.array_join(F.transform(own, lambda x: F.get("lines", x["at"])), "\n")).alias("text")]

    return _cut(docs, held).where("text is not null").select("id", "digest", "start", "end", "text", F.xxhash64("text").alias("hash"))


def _shortest_passages(docs: DataFrame) -> DataFrame:
    """(id, digest, hash, hash2, start, end, chunk) of the shortest passages from and up to each line of ``lines``.

    ``chunk`` is the start of the chunk that holds the whole passage, if one does.
    """
    def held(first: Column, end: Column) -> list[Column]:
        # A passage can reach over the next lines, and ends before the one behind them.
        return [(end - first).alias("own"), F.slice("filled", first + 1, end - first + PASSAGE_LINES).alias("held")]

    def counts(k: Column, n: int) -> Column:
        if n == PASSAGE_LINES:
            return F.lit(True)
        return sum((_size(F.get("held", k + i)) for i in range(n)), F.lit(0)) >= PASSAGE_CHARS

    def passage(k: Column, n: int) -> Column:
        lines = [F.get("held", k + i) for i in range(n)]
        shorter = counts(k, n - 1) & counts(k + 1, n - 1) if n > 1 else F.lit(False)
        return F.when((k + n <= F.size("held")) & counts(k, n) & ~shorter, F.struct(
            F.xxhash64(*[x["hash"] for x in lines]).alias("hash"), F.xxhash64(*[x["hash2"] for x in lines]).alias("hash2"),
            F.when(k == 0, F.col("start")).otherwise(lines[0]["at"]).alias("start"),
            (F.coalesce(F.get("held", k + n)["at"], F.col("n_lines")) - 1).alias("end"),
            F.when(k + n <= F.col("own"), F.col("start")).alias("chunk")))

    found = F.flatten(F.transform(F.sequence(F.lit(0), F.col("own") - 1),
                                  lambda k: F.array_compact(F.array(*[passage(k, n + 1) for n in range(PASSAGE_LINES)]))))
    return _cut(docs, held).select("id", "digest", F.explode(found).alias("passage")).select("id", "digest", "passage.*")


def _later_copies(passages: DataFrame, same: list[str]) -> DataFrame:
    """(id, digest, start, end) of the passages that equal an earlier one in the columns ``same``."""
    place = F.struct("id", "digest", "start")
    repeated = (passages.groupBy(*same).agg(F.count("*").alias("times"), F.min(place).alias("first"))
                .where("times > 1").select(*same, "first"))
    return passages.join(repeated, same).where(~place.eqNullSafe(F.col("first"))).select("id", "digest", "start", "end")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with ``text`` (what is left), ``n_lines`` and ``n_removed`` lines.

    A passage has at least PASSAGE_LINES lines with text, or PASSAGE_CHARS
    characters. It is removed if the same lines stand in a document with a
    smaller id or earlier in the same one. Rows equal in id and text are one
    document and come out alike. Null ids come first; a null text stays null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("digest"))
    lines = F.split(F.col(f"row.{text_col}"), "\n").alias("lines")
    texts = keyed.select("id", "digest", lines)
    chunks = _later_copies(_maybe_repeated(long_chunks(texts)).checkpoint(), ["text"]).checkpoint()
    # What a removed chunk holds stands in the earlier copy too, so its passages need no comparison.
    passages = _maybe_repeated(_shortest_passages(texts)).checkpoint().alias("p").join(
        chunks.alias("c"), F.col("p.id").eqNullSafe(F.col("c.id")) & (F.col("p.digest") == F.col("c.digest"))
        & (F.col("p.chunk") == F.col("c.start")), "left_anti")
    extra = (chunks.unionByName(_later_copies(passages, ["hash", "hash2"]))
             .groupBy("id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("removed")))
    joined = (keyed.alias("k").join(extra.alias("e"), F.col("k.id").eqNullSafe(F.col("e.id"))
                                    & (F.col("k.digest") == F.col("e.digest")), "left").select("row", lines, "removed"))
    gone = F.array_distinct(F.flatten(F.transform("removed", lambda s: F.sequence(s["start"], s["end"]))))
    marked = joined.withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.when(F.size("gone") < F.size("lines"), F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")).otherwise("")
    return marked.select("row", F.when(F.size("gone") > 0, left).otherwise(F.col(f"row.{text_col}")).alias("text"),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without passages that an earlier document holds."""
    found = remove_repeated_chunks(load_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", "text")
