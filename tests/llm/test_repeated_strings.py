"""Repeated strings against a search of every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.repeated_strings import packed_shapes, remove_repeated_strings, unpacked_shapes


def expected(rows, length):
    """Spans and remaining bytes per row, from a set of all windows seen."""
    seen, found = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            window = data[a:a + length]
            if window in seen:
                gone[a:a + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.pad(gone, 1).astype(int)))
        found[i] = len(data), edges.reshape(-1, 2).tolist(), bytes(np.frombuffer(data, np.uint8)[~gone])
    return found


def removed(spark, rows, length=100):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, found string")
    return {r.doc_id: (r.n_bytes, [list(s) for s in r.spans], bytes(r.kept))
            for r in remove_repeated_strings(docs.repartition(4), length=length).collect()}


@pytest.mark.parametrize("length", [40, 100])
def test_every_repeated_window_is_found(spark, length):
    """Made-up texts: shared passages in changing surroundings, copies, edits, periodic and short texts."""
    draw = random.Random(5)

    def letters(n, of="abcdefgh é\n\0"):
        return "".join(draw.choice(of) for _ in range(n))

    passages = [letters(n) for n in (length - 1, length, length + 1, 150, 400, 900)]
    texts = [letters(draw.randrange(60)) + draw.choice(passages) + letters(draw.randrange(200)) + draw.choice(passages)
             for _ in range(60)]
    texts += texts[:5] + [t[:300] + "#" + t[300:] for t in texts[5:15]]
    texts += ["a" * 350, "ab" * 200, "abc" * 120, "b" + "a" * 250, "", None, "short", passages[4] * 3]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert removed(spark, rows, length) == expected(rows, length)


def test_texts_longer_than_a_slice(spark):
    draw = random.Random(6)
    text = "".join(draw.choice("abcdefghijklmnop ") for _ in range(1_300_000))
    rows = [(1, text), (2, "x" + text[1_000_000:1_200_000] + "y"), (3, text[1_048_000:1_049_500])]
    found = removed(spark, rows)
    assert found[1][1] == [] and found[2][1:] == ([[1, 200_001]], b"xy") and found[3][1:] == ([[0, 1500]], b"")


def test_equal_rows_are_one_document(spark):
    text = " ".join(str(i * i) for i in range(99))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.kept), len(r.spans)) for r in remove_repeated_strings(docs).collect())
    assert found == [(0, 0, 0), (1, len(text), 0), (1, len(text), 0), (2, 0, 1)]


def test_null_ids_come_first(spark):
    assert removed(spark, [(0, "ab" * 20 + "c" * 80), (None, "ab" * 20 + "c" * 80)])[0][1] == [[0, 120]]


def test_empty_table(spark):
    assert removed(spark, []) == {}


def test_shapes_survive_packing():
    windows, anchor, copy = np.array([1, 69, 2**31 - 1]), np.array([0, 68, 2**31 - 1]), np.array([True, False, True])
    batch = pa.RecordBatch.from_pydict({"start": pa.array([5, 6, 7]), "shape": pa.array(packed_shapes(windows, anchor, copy))})
    assert unpacked_shapes(batch).to_pydict() == {"start": [5, 6, 7], "windows": windows.tolist(), "anchor": anchor.tolist(), "copy": copy.tolist()}
