"""Copies of texts on their way through the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates, drop_repeated_lines


def test_exact_and_near_copies_leave_no_fragments(spark, scratch_dir):
    """Made-up texts of several lines; copies are exact, or differ in one word of one or two lines."""
    draw = random.Random(7)

    def text():
        return [[f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(3, 40))] for _ in range(12)]

    def changed(lines, places):
        return [["other", *line[1:]] if i in places else line for i, line in enumerate(lines)]

    originals = [text() for _ in range(6)]
    shared = text()[:4]
    copies = [*originals, *[changed(t, {5}) for t in originals], *[changed(t, {0, 11}) for t in originals]]
    # Two different texts that share a passage both stay, the second one without it.
    mixed = [[*shared, *text()], [*text(), *shared]]
    texts = ["\n".join(map(" ".join, t)) for t in [*originals, *copies, *mixed]]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    drop_repeated_lines(spark, docs, "").write.parquet(f"{scratch_dir}/lines")
    left = drop_near_duplicates(spark, spark.read.parquet(f"{scratch_dir}/lines"), "")
    assert left.columns == docs.columns
    last = "\n".join(map(" ".join, mixed[1][:-4]))
    n = len(texts)
    assert {r.doc_id: r.text for r in left.collect()} == {**dict(enumerate(texts[:6])), n - 2: texts[-2], n - 1: last}


def test_stopped_run_goes_on_from_its_last_finished_stage(spark, scratch_dir, monkeypatch):
    """Three made-up stages; the second one fails once, after the first has finished."""
    spark.range(5).write.parquet(f"{scratch_dir}/documents.parquet")
    calls = []

    def stage(name, fails=0):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            if calls.count(name) <= fails:
                raise RuntimeError("stopped")
            return docs.selectExpr("id + 1 as id")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=1), stage("last one")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run")
    for _ in range(2):
        assert sorted(r.id for r in corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run").collect()) == [3, 4, 5, 6, 7]
    assert calls == ["first", "second", "second", "last one"]


def test_all_stages_on_an_empty_table(spark, scratch_dir, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    schema = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").schema
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
