"""Which tokens of two tokenizers cover the same bytes, and how often they do.

Both tokenizers cut a text into tokens; the byte offsets where both end a token
cut it into groups. Neither tokenizer joins a word with the white space behind it,
so each distinct word is aligned once per block of documents. Token ends come from
the spans that the tokenizers report; inside characters that several tokens share
they come from the decoded bytes. Links are counted over all documents: blocks send
their distinct id pairs, and get each pair's count back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.tokens import tokenizer_json
from quarry.session import state_dir
from quarry.sources.tables import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# A block of documents holds about this many characters.
BLOCK_CHARS = 8_000_000
WORDS_AT_ONCE = 1000
ROWS_AT_ONCE = 1000
DOCUMENT_WORDS_AT_ONCE = 300_000

SPACE_MARK = "▁"
WORD_START = re.compile(rf"(?<=[^\s{SPACE_MARK}])(?=[ \n])")

TOTALS = ("n_a", "n_b", "n_groups", "n_links")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the characters from
    256 on for the other bytes in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _lookup(data: list[bytes]) -> np.ndarray:
    out = np.empty(len(data), object)
    out[:] = data
    return out


class Aligner:
    """Aligns words of a byte-level BPE tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet, vocabulary = byte_alphabet(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.fallback = np.array([self.b.is_byte(i) for i in range(len(names))])
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if byte else name.replace(SPACE_MARK, " ").encode()
                        for name, byte in zip(names, self.fallback, strict=True)]
        self.a_length, self.b_length = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(names)))
        self.within, self.a_last, self.b_last = (_lookup([b"%d%s" % (i, end) for i in ids]) for end in (b",", b"|", b";"))

    def ends(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Token ids and their end bytes, of A and of B; none if a tokenizer changes the text."""
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        a_ids = a.ids
        b_ids, b_ends = zip(*[(p.id, p.end) for p in self.b.encode(f"x{text}", return_type="proto").pieces][1:], strict=True)
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != data or b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return None
        a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        byte_at = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        spans = np.array(a.offsets, np.int64).reshape(-1, 2)
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        a_ends = np.where(shared, np.cumsum(self.a_length[a_ids]), byte_at[spans[:, 1]])
        b_ends = np.where(self.fallback[b_ids], np.cumsum(self.b_length[b_ids]), np.array(b_ends, np.int64) - 1)
        return a_ids, a_ends, b_ids, b_ends

    def group_texts(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], word: np.ndarray, words: int) -> list[bytes]:
        """``a1,a2|b1;`` for each group of each word, from the ids and groups of A's and B's tokens."""
        texts, order = [], []
        for side, ((ids, group), last) in enumerate(((a, self.a_last), (b, self.b_last))):
            texts.append(np.where(np.append(group[1:] != group[:-1], True), last[ids], self.within[ids]))
            order.append(2 * group + side)
        order = np.argsort(np.concatenate(order), kind="stable")
        cuts = np.searchsorted(np.concatenate([word[a[1]], word[b[1]]])[order], np.arange(words + 1))
        tokens = np.concatenate(texts)[order].tolist()
        return [b"".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]

    def align(self, words: list[str]) -> Iterator[tuple[list[str], tuple[np.ndarray, ...] | None]]:
        """The words again in runs, with the tokens of each run.

        Runs are encoded as one text. Words that could grow together with the
        next one, and those that a tokenizer changes, stand alone.
        """
        alone = [w for w in words if w[-1].isspace() or SPACE_MARK in w]
        joined = [w for w in words if not (w[-1].isspace() or SPACE_MARK in w)]
        for run in [joined[i:i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)] + [[w] for w in alone]:
            found = self.ends("".join(run))
            if found or len(run) == 1:
                yield run, found
            else:
                yield from (([w], self.ends(w)) for w in run)


@lru_cache(1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _once(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _distinct(groups: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, how often each occurs there, and how many each group has."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=count)


@dataclass
class Words:
    """The distinct words of a block: token, group and link counts, groups as text, and links.

    Links are id pairs (A's id in the upper half), each with the times it occurs in
    the word; ``links`` says how many pairs each word has.
    """

    totals: np.ndarray
    changed: np.ndarray
    groups: list[bytes]
    pairs: np.ndarray
    times: np.ndarray
    links: np.ndarray


def align_words(words: dict[str, int], model: Aligner) -> Words:
    totals, changed, groups = np.zeros((len(words), len(TOTALS)), np.int64), np.zeros(len(words), bool), [b""] * len(words)
    found_links = [np.zeros((3, 0), np.int64)]
    for run, found in model.align(list(words)):
        own = np.array([words[w] for w in run], np.int64)
        if found is None:
            changed[own] = True
            continue
        a_ids, a_ends, b_ids, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        word = np.searchsorted(np.cumsum([len(w.encode()) for w in run]), cuts)
        for i, text in zip(own, model.group_texts((a_ids, of_a), (b_ids, of_b), word, len(run)), strict=True):
            groups[i] = text
        a, a_times, a_count = _distinct(of_a, a_ids, len(cuts))
        b, b_times, b_count = _distinct(of_b, b_ids, len(cuts))
        partners = np.repeat(b_count, a_count)
        other = _spread(np.repeat(np.cumsum(b_count) - b_count, a_count), partners)
        times, of_link = np.repeat(a_times, partners) * b_times[other], np.repeat(np.repeat(word, a_count), partners)
        found_links.append(np.array([own[of_link], np.repeat(a, partners) << 32 | b[other], times]))
        counted = ((word[of_a], None), (word[of_b], None), (word, None), (of_link, times))
        totals[own] = np.stack([np.bincount(x, weights, len(own)) for x, weights in counted], axis=1)
    word, pairs, times = np.concatenate(found_links, axis=1)
    order = np.argsort(word, kind="stable")
    return Words(totals, changed, groups, pairs[order], times[order], np.bincount(word, minlength=len(words)))


def _row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``lengths`` values."""
    total, ends = np.append(0, np.cumsum(values)), np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _documents_with(link: np.ndarray, links: np.ndarray, pairs: int, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many documents hold each pair, some documents at a time."""
    out, first, start = np.zeros(pairs, np.int64), np.cumsum(links) - links, np.append(0, np.cumsum(lengths))
    a = 0
    while a < len(lengths):
        b = max(a + 1, int(np.searchsorted(start, start[a] + DOCUMENT_WORDS_AT_ONCE, "right")) - 1)
        document = np.repeat(np.arange(b - a), lengths[a:b])
        once = _once(document << 32 | words[start[a]:start[b]])
        document, word = once >> 32, once & 0xFFFFFFFF
        held = np.repeat(document, links[word]) * pairs + link[_spread(first[word], links[word])]
        out += np.bincount(_once(held) % max(1, pairs), minlength=pairs)
        a = b
    return out


def _packed(**arrays: np.ndarray) -> bytes:
    out = BytesIO()
    np.savez(out, **{k: v.astype(np.min_scalar_type(int(v.max(initial=0)))) for k, v in arrays.items()})
    return zstandard.compress(out.getvalue())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents of about ``BLOCK_CHARS`` characters at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            held.append(batch.slice(i, ROWS_AT_ONCE))
            if sum(x.nbytes for x in held) > BLOCK_CHARS:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _aligned(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    """One row per block: what is known of its documents, their words' links, and in how many documents each pair occurs."""
    model = aligner(byte_level, pieces)
    for number, table in enumerate(_blocks(batches)):
        known: dict[str, int] = {}
        found = []
        for part in table.column("text").chunks:
            found += [np.array([known.setdefault(w, len(known)) for w in WORD_START.split(f" {text}")] if text else [], np.int64)
                      for text in part.to_pylist()]
        own = align_words(known, model)
        found = [words if not own.changed[words].any() else words[:0] for words in found]
        hashes = [hashlib.sha256(b"".join(map(own.groups.__getitem__, words))[:-1]).hexdigest() if len(words) else "" for words in found]
        lengths, words = np.array(list(map(len, found))), np.concatenate(found)
        pairs, link = np.unique(own.pairs, return_inverse=True)
        documents = _documents_with(link, own.links, len(pairs), words, lengths)
        totals = {c: _row_sums(own.totals[words, i], lengths) for i, c in enumerate(TOTALS)}
        yield pa.RecordBatch.from_pydict({
            "block": [TaskContext.get().partitionId() << 24 | number], "ids": pa.ListArray.from_arrays([0, len(lengths)], table.column("id").combine_chunks()), "hashes": [hashes],
            "totals": [_packed(**totals)], "pairs": [pairs], "documents": [documents],
            "words": [_packed(words=words, lengths=lengths, link=link, times=own.times, links=own.links)]})


def _counted(block: pa.Table, counts: pa.Table) -> pa.Table:
    """One row per document of a block, given its pairs' counts over all documents."""
    known = {}
    for c in ("words", "totals"):
        known |= {k: v.astype(np.int64) for k, v in np.load(BytesIO(zstandard.decompress(block.column(c)[0].as_py()))).items()}
    order = np.argsort(counts.column("at").to_numpy())
    out = {"id": block.column("ids").combine_chunks().flatten(), **{c: pa.array(known[c]) for c in TOTALS}}
    for c in ("best", "count"):
        of_word = _row_sums(counts.column(c).to_numpy()[order][known["link"]] * known["times"], known["links"])
        out[c] = pa.array(_row_sums(of_word[known["words"]], known["lengths"]))
    return pa.table(out | {"hash": block.column("hashes").combine_chunks().flatten()})


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_tokenizer: str | None = None,
                 piece_model: str | None = None) -> DataFrame:
    """How the tokens of each whole text line up between a byte-level BPE tokenizer (A) and a sentencepiece model (B).

    A text is encoded with one space before it. Per document: tokens of A and of
    B (n_a, n_b), groups between common ends, links (pairs of an A and a B token
    in one group), n_best (links whose pair is in more documents than any other
    pair of its A id, or as many), count_sum (documents that hold the pair,
    summed over links) and the SHA-256 of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty hash. Repeated rows count as often as they occur. The
    tokenizers are files in ``TOKENIZER_DIR`` unless their paths are given.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = spark.sparkContext.broadcast(tokenizer_json(byte_tokenizer or str(Path(folder, BYTE_TOKENIZER))))
    pieces = spark.sparkContext.broadcast(Path(piece_model or Path(folder, PIECE_TOKENIZER)).read_bytes())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    path = f"{state_dir(spark, 'token-alignment')}/blocks"
    schema = (f"block long, ids array<{id_type}>, hashes array<string>, totals binary, pairs array<long>, "
              "documents array<long>, words binary")
    texts.mapInArrow(lambda b: _aligned(b, byte_level.value, pieces.value), schema).write.parquet(path)
    blocks = spark.read.parquet(path)
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
              .agg(F.sum("x.documents").alias("count")))
    # One row per id of A's vocabulary.
    a_id = F.shiftright("pair", 32)
    highest = F.broadcast(counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest")))
    counts = counts.join(highest, a_id == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    answers = (blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").select("of", "at", "count", "best"))
    out = f"id {id_type}, {', '.join(f'{c} long' for c in TOTALS)}, best long, count long, hash string"
    return (blocks.select("block", "ids", "hashes", "totals", "words").groupBy("block").cogroup(answers.groupBy("of"))
            .applyInArrow(_counted, out)
            .select(F.col("id").alias(id_col), *TOTALS, F.col("best").alias("n_best"), F.col("count").alias("count_sum"),
                    F.col("hash").alias("groups_sha256")))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Token alignments of every text in ``documents``."""
    return align_tokens(load_table(spark, root, "documents"))
