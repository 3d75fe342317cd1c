"""Repeated passages of lines."""

import random

from pyspark.sql import functions as F

from quarry.llm.line_chunks import _word_count, long_chunks, remove_repeated_chunks

SCHEMA = "doc_id long, text string, start int, lines string"


def cleaned(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    return {(r.row.doc_id, r.row.text): (r.text, r.n_lines, r.n_removed) for r in remove_repeated_chunks(docs).collect()}


def test_shared_passages_stay_in_their_first_document(spark):
    """Made-up lines; a passage of twelve lines is put into several documents at different places."""
    draw = random.Random(3)

    def lines(n):
        return [" ".join(str(draw.randrange(10**6)) for _ in range(4)) for _ in range(n)]

    passage = lines(12)
    own = {i: (lines(6), lines(draw.randrange(1, 9))) for i in range(6)}
    found = cleaned(spark, [(i, "\n".join([*a, *passage, *b])) for i, (a, b) in own.items()])
    for (i, text), (left, n_lines, n_removed) in found.items():
        kept = left.split("\n")
        assert n_lines == text.count("\n") + 1 == len(kept) + n_removed
        assert set(own[i][0][:-1] + own[i][1][1:]) <= set(kept)
        assert n_removed == 0 if i == 0 else n_removed >= 5


def test_repeated_passages_go_as_a_whole(spark):
    """Made-up lines; passages of several shapes stand between other lines in two documents each."""
    draw = random.Random(4)

    def line(words):
        return " ".join(str(draw.randrange(10**5, 10**6)) for _ in range(words))

    shapes = [[3] * 3, [2] * 5, [20, 20], [30, 1, 1], [1, 1, 40], [36, 2], [2, 36], [5] * 40]
    passages = [[line(n) for n in shape] for shape in shapes] + [["a b " * 26], [line(2), "", line(2), "", line(2)]]
    rows, expected = [], {}
    for i, passage in enumerate(passages):
        for copy in (0, 100):
            before, after = [line(3), line(4)], [line(5), line(2)]
            rows.append((i + copy, "\n".join([*before, *passage, *after])))
            expected[rows[-1]] = "\n".join([*before, *([] if copy else passage), *after])
    assert {key: left for key, (left, _, _) in cleaned(spark, rows).items()} == expected


def test_copies_of_several_lines_leave_nothing(spark):
    text = "\n\nA title\n\n" + "\n".join(f"Line {i} of the text." for i in range(9)) + "\n\nThe end\n"
    found = cleaned(spark, [(1, text), (2, text), (3, f"{text}{text}")])
    assert found[1, text][0] == text and found[2, text][0] == found[3, f"{text}{text}"][0] == ""


def test_inserted_lines_shift_no_later_cut(spark):
    """Made-up lines; the second text has other lines on top and one more in the middle."""
    lines = [f"line {i} {i * i}" for i in range(200)]
    texts = [(1, 1, lines), (2, 2, ["other", "", "lines", *lines[:100], "inserted", *lines[100:]])]
    chunks = long_chunks(spark.createDataFrame(texts, "id long, digest long, lines array<string>"))
    own = {r.id: set(r.texts) for r in chunks.groupBy("id").agg(F.collect_list("text").alias("texts")).collect()}
    assert len(own[1]) > 10 and len(own[1] - own[2]) <= 2 and len(own[2] - own[1]) <= 3


def test_words_are_counted_whatever_parts_them(spark):
    lines = ["", " ", "one", "one two", " one", "one ", "one  two", "one\ttwo three", "a\rb", "a\vb\fc", "é\u00a0è ü"]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", _word_count(F.col("line")).alias("n"))
    assert [r.n for r in found.collect()] == [0, 0, 1, 2, 1, 1, 2, 3, 2, 3, 2]


def test_long_lines_and_copies(spark):
    long = "word " * 80
    found = cleaned(spark, [(1, f"first\n{long}\nlast"), (2, f"other\n{long}"), (3, f"{long}\n{long}"), (4, "same\nshort"),
                            (5, None), (6, ""), (7, "\n\n\n"), (None, "null id"), (8, "single"), (9, "single")])
    assert found[1, f"first\n{long}\nlast"][2] == 0
    assert found[2, f"other\n{long}"] == ("other", 2, 1)
    assert found[3, f"{long}\n{long}"] == ("", 2, 2)
    assert found[5, None] == (None, 0, 0)
    assert found[6, ""] == ("", 1, 0) and found[7, "\n\n\n"] == ("\n\n\n", 4, 0)
    assert found[None, "null id"][0] == "null id" and found[9, "single"][2] == 0


def test_equal_rows_come_out_alike(spark):
    text = "\n".join(f"line {i} {i * i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = sorted((r.row.doc_id, r.n_removed) for r in remove_repeated_chunks(docs).collect())
    assert found[0] == found[1] == (1, 0) and found[2][1] >= 15


def test_empty_table(spark):
    assert cleaned(spark, []) == {}
