"""Nearest vectors against a comparison with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def compared_with_all(rows, k, every):
    known = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            known[i] = np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)
    out = set()
    for q in known:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(known[q].tolist(), v.tolist(), strict=False)), i) for i, v in known.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows, k, every, shard_rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = nearest_vectors(table, F.col("vec_id") % every == 0, k=k, shard_rows=shard_rows).collect()
    assert len(result) == len(set(result))
    return {tuple(r) for r in result}


@pytest.mark.parametrize("spread", [0.0, 0.3, 2.0])
def test_equals_a_comparison_with_every_row(spark, spread):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(9, 12))
    vectors = centres[draw.integers(0, 9, 1500)] + spread * draw.normal(size=(1500, 12))
    vectors[:500] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors.astype(np.float32))]
    assert found(spark, rows, 20, 15, 200) == compared_with_all(rows, 20, 15)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0], None), (0, [1.0, 2.0], None), (1, None, None), (None, [1.0, 1.0], None), (2, [float("nan"), 1.0], None),
            (3, [None, 1.0], None), (4, [], None), (5, [3e30, -1.0], None), (6, [0.5], None), (7, [-1.0, 0.0, 9.0], None)]
    assert found(spark, rows[:5] + rows[6:7] + rows[8:], 3, 2, 100) == compared_with_all(rows[:5] + rows[6:7] + rows[8:], 3, 2)
    assert {r[2] for r in found(spark, rows, 9, 2, 2) if r[0] == 0} == {4, 5, 6, 7}


def test_few_or_no_rows(spark):
    assert not found(spark, [], 3, 1, 10)
    assert not found(spark, [(0, [1.0], None)], 3, 1, 10)
