"""Benchmark passages in training texts, found with an FM-index per shard.

Texts become symbols of the benchmark's vocabulary. Only runs of known words
that are as long as the shortest phrase can hold one, so these runs are all that
a shard indexes: suffix order, Burrows-Wheeler transform, wavelet matrix for
ranks and sampled suffix positions. All phrases are searched backwards at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, batch_words
from quarry.sources.tables import load_table

WINDOW_WORDS = 10

# Benchmark text that one pass searches for; more text takes more passes.
BLOCK_BYTES = 4 << 20

# Every 8th symbol of a shard keeps its position.
SAMPLE_EVERY = 8

_HITS = np.dtype([("word", "<i8"), ("word_end", "<i8"), ("byte", "<i8"), ("byte_end", "<i8")])


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((level, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(ends), ends
        for level, before, zeros in self.levels:
            one = (symbols >> level) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class PhraseIndex:
    """FM-index of runs of symbols, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray, size: int):
        n = len(symbols)
        rank = np.where(symbols == 0, np.cumsum(symbols == 0) - 1, symbols + n)
        step = 1
        while True:  # ends are all different, so this stops at the longest run
            follow = np.zeros(n, np.int64)
            follow[:-step or n] = rank[step:] + 1 if step < n else 0
            order = np.lexsort((follow, rank))
            fresh = np.ones(n, np.int64)
            fresh[1:] = (rank[order][1:] != rank[order][:-1]) | (follow[order][1:] != follow[order][:-1])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh) - 1
            if fresh.all():
                break
            step *= 2
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, size.bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size + 1))])
        self.places = np.where((order % SAMPLE_EVERY == 0) | (self.last == 0), order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; ``phrases`` has a row per phrase, filled up with 0."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbols = phrases[live, column]
            low[live] = self.before[symbols] + self.ranks.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.ranks.rank(symbols, high[live])
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps = np.zeros(len(row), np.int64)
        while len(open_rows := np.flatnonzero(self.places[row] < 0)):
            symbols = self.last[row[open_rows]]
            row[open_rows] = self.before[symbols] + self.ranks.rank(symbols, row[open_rows])
            steps[open_rows] += 1
        return phrase, self.places[row] + steps


@dataclass
class Phrases:
    """Windows of benchmark items as rows of vocabulary symbols."""

    vocabulary: np.ndarray
    known: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    window_of: np.ndarray
    items: list[str]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """1-based place of each word in the vocabulary; 0 for other words."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.known[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out[maybe] = np.where(self.vocabulary[place] == hashes[maybe], place + 1, 0)
        return out


def benchmark_phrases(items: pa.Table, window: int) -> Phrases | None:
    """Distinct windows of all items, and which items hold them; none if no item has a word."""
    texts, owners, rows = items.column(1).combine_chunks(), items.column(0).to_pylist(), []
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    for a, b, _, _, found in batch_words(texts, ALPHANUMERIC):
        for i in range(b - a):
            own = found.hashes[found.first[i]:found.first[i + 1]]
            rows += [(own[k:k + window], owners[a + i]) for k in range(max(len(own) - window, 0) + 1) if len(own)]
    if not rows:
        return None
    vocabulary = np.unique(np.concatenate([words for words, _ in rows]))
    windows = np.zeros((len(rows), window), np.int64)
    for row, (words, _) in zip(windows, rows, strict=True):
        row[:len(words)] = np.searchsorted(vocabulary, words) + 1
    distinct, place = np.unique(windows, axis=0, return_inverse=True)
    order = np.argsort(place.reshape(-1), kind="stable")
    known = np.zeros(1 << 20, bool)
    known[(vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return Phrases(vocabulary, known, distinct, (distinct > 0).sum(1),
                   np.searchsorted(place.reshape(-1)[order], np.arange(len(distinct) + 1)),
                   [str(rows[i][1]) for i in order])


def phrase_hits(symbols: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word) of every occurrence in texts whose words start at ``first``."""
    known = symbols > 0
    cut = np.zeros(len(symbols) + 1, bool)
    cut[first] = True
    begin = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
    end = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = end - begin >= phrases.lengths.min()
    begin, end = begin[long], end[long]
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = end - begin + 1
    starts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) + np.repeat(begin - starts, sizes)
    text = np.where(place == np.repeat(end, sizes), 0, symbols[np.minimum(place, len(symbols) - 1)])
    phrase, found = PhraseIndex(text, len(phrases.vocabulary)).search(phrases.windows, phrases.lengths)
    return phrase, place[found]


def _merged(hits: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs of overlapping or touching hits."""
    out: list[list[int]] = []
    for word, word_end, byte, byte_end in sorted(hits.tolist()):
        if out and word <= out[-1][1]:
            if word_end > out[-1][1]:
                out[-1][1], out[-1][3] = word_end, byte_end
        else:
            out.append([word, word_end, byte, byte_end])
    return out


def _searched(batches: Iterator[pa.RecordBatch], phrases: Phrases | None) -> Iterator[pa.RecordBatch]:
    """Add this block's hits and items to the columns (row, text, n_words, hits, items)."""
    for batch in batches:
        counts, hits, items = [], batch.column("hits").to_pylist(), batch.column("items").to_pylist()
        for a, _, _, starts, found in batch_words(batch.column("text"), ALPHANUMERIC):
            counts += np.diff(found.first).tolist()
            if phrases is None:
                continue
            phrase, word = phrase_hits(phrases.symbols(found.hashes), found.first, phrases)
            doc = np.searchsorted(found.first, word, "right") - 1
            order = np.argsort(doc, kind="stable")
            cuts = np.flatnonzero(np.diff(doc[order])) + 1
            for own in np.split(order, cuts) if len(order) else []:
                i = int(doc[own[0]])
                new = np.empty(len(own), _HITS)
                last = word[own] + phrases.lengths[phrase[own]]
                new["word"], new["word_end"] = word[own] - found.first[i], last - found.first[i]
                new["byte"] = found.starts[word[own]] - starts[i]
                new["byte_end"] = found.ends[last - 1] - starts[i]
                hits[a + i] = hits[a + i] + np.unique(new).tobytes()
                held = {x for p in set(phrase[own].tolist()) for x in phrases.items[phrases.window_of[p]:phrases.window_of[p + 1]]}
                items[a + i] = sorted(held.union(items[a + i]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(hits, pa.binary()),
             pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "hits", "items"])


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's hits into spans and cut these out."""
    for batch in batches:
        counts, spans, clean = [], [], []
        for text, hits in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist(), strict=True):
            runs = _merged(np.frombuffer(hits, _HITS))
            counts.append(sum(b - a for a, b, _, _ in runs))
            spans.append([{"start": a, "end": b} for _, _, a, b in runs])
            if runs:
                data, ends = text.encode(), [0, *(b for *_, b in runs)]
                text = b"".join(data[a:b] for a, b in zip(ends, [*(a for *_, a, _ in runs), len(data)], strict=True)).decode()
            clean.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("n_words"), pa.array(counts, pa.int64()), batch.column("items"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(clean, pa.string())], ["row", "n_words", "n_hit", "items", "spans", "clean_text"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages of each document, and the text without them.

    A passage is ``window`` consecutive words of a benchmark text, or all words
    of a shorter one; A-Z equal a-z. ``docs`` keeps all its columns inside the
    struct ``row``; added are ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (ids, sorted as strings, whose passages occur; a null id is
    "None"), ``spans`` (byte ranges removed) and ``clean_text``. Null texts have
    no words and stay null. The benchmark is read in blocks of ``block_bytes``,
    so memory does not grow with it; each block takes one pass over ``docs``.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = sc.broadcast(benchmark_phrases(part.toArrow(), window))
        found = found.mapInArrow(lambda b, phrases=phrases: _searched(b, phrases.value), schema)
    kept = schema["row"].dataType.simpleString()
    return found.mapInArrow(_finished, f"row {kept}, n_words long, n_hit long, items array<string>, "
                                       "spans array<struct<start:int,end:int>>, clean_text string")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which texts in ``documents`` hold passages of ``benchmark``, and of which items."""
    found = find_benchmark_text(load_table(spark, root, "documents").select("doc_id", "text"),
                                load_table(spark, root, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
